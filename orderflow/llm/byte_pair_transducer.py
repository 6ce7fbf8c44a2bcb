"""Byte-level BPE as a finite-state transducer that is followed one path at a time.

A sequence of tokens is what the merges make of a text exactly if no merge would
join two neighbours across their border. So a match can be read from left to
right: a path is the last complete token plus the start of the next one, and a
path may complete a token only where that token can follow the one before it.
Only one path leads to the end of each byte, so the paths are tried one after the
other, longer tokens first, and no place is come to twice. Which tokens can be
neighbours is remembered.

Decoding looks up each id's bytes; a small state machine turns bytes into
characters as they come, also when a character is split between two calls.

Null and empty texts have no ids. Every text comes back byte for byte.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import map_batches, read_table
from orderflow.llm.pieces import PieceEncoder

#: What a text is split by before the merges: the pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of tokens that are remembered before they are forgotten.
NEIGHBOURS = 1_000_000
#: Matches whose ids are kept before they are forgotten, and the length from which none is.
WORDS, LONG_WORD = 150_000, 64
NEVER = 1 << 60


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of base64 and number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines()) if token}


class Merges:
    """Which tokens can stand next to each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.edges: dict[bytes, tuple[list, list]] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes this one."""
        parts = [token[i: i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], NEVER))
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def borders(self, token: bytes) -> tuple[list, list]:
        """Tokens that were at the left and at the right end while this one was merged.

        Each comes with the rank of the merge that took it in.
        """
        found = self.edges.get(token)
        if found is None:
            left, right = [(token, NEVER)], [(token, NEVER)]
            if len(token) > 1:
                first, last = self.halves(token)
                rank = self.ranks[token]
                left += [(t, min(r, rank)) for t, r in self.borders(first)[0]]
                right += [(t, min(r, rank)) for t, r in self.borders(last)[1]]
            found = self.edges[token] = left, right
        return found

    def can_follow(self, before: bytes, after: bytes) -> bool:
        """Whether no merge joins the two tokens across their border."""
        for a, until_a in self.borders(before)[1]:
            for b, until_b in self.borders(after)[0]:
                rank = self.ranks.get(a + b, NEVER)
                # At equal ranks, the merge further left comes first.
                if rank < until_a and rank <= until_b and rank < NEVER:
                    return False
        return True


class Transducer:
    """Encodes single matches of the split pattern."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.neighbours: dict[int, bool] = {}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.lengths.values())
        # The tokens' bytes as a tree: a node holds the nodes after it and the longest token that ends in it or before.
        self.tree: tuple[dict, int] = {}, -1
        # The longest token that each token begins with.
        self.shorter: dict[int, int] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: len(item[0])):
            after, longest = self.tree
            for byte in token[:-1]:
                after, longest = after.setdefault(byte, ({}, longest))
            after[token[-1]] = {}, rank
            self.shorter[rank] = longest

    def encode(self, match: bytes) -> list[int]:
        """The ids of one match."""
        neighbours, lengths, shorter, tree, longest = self.neighbours, self.lengths, self.shorter, self.tree, self.longest
        if len(neighbours) > NEIGHBOURS:
            neighbours.clear()
        path, before, at, end = [], -1, 0, len(match)
        while at < end:
            after, token = tree
            for byte in match[at:at + longest]:
                node = after.get(byte)
                if node is None:
                    break
                after, token = node
            while before >= 0:
                if token < 0:
                    # No token can follow here, so the one before was wrong.
                    token = path.pop()
                    at -= lengths[token]
                    before = path[-1] if path else -1
                else:
                    fits = neighbours.get(before << 32 | token)
                    if self._can_follow(before, token) if fits is None else fits:
                        break
                token = shorter[token]
            path.append(token)
            at += lengths[token]
            before = token
        return path

    def _can_follow(self, before: int, after: int) -> bool:
        found = self.merges.can_follow(self.tokens[before], self.tokens[after])
        self.neighbours[before << 32 | after] = found
        return found


class StreamDecoder:
    """Turns ids into text as they come; a character split between two calls waits for its rest."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        """The characters that these ids complete."""
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


class ByteCodec:
    """Encodes and decodes whole texts by a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        transducer, matches = Transducer(ranks), regex.compile(pattern)
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, rank in ranks.items():
            self.tokens[rank] = token

        self.digits = [b"%d" % rank for rank in range(len(self.tokens))]
        words: dict[str, bytes] = {}
        older: dict[str, bytes] = {}

        def encode(texts: list[str]) -> list[bytes]:
            nonlocal words, older
            if len(words) > WORDS // 2:
                words, older = {}, words
            out = []
            for text in texts:
                found = []
                for match in matches.findall(text):
                    ids = words.get(match)
                    if ids is None:
                        ids = older.get(match) or array("I", transducer.encode(match.encode())).tobytes()
                        if len(match) < LONG_WORD:
                            words[match] = ids
                    found.append(ids)
                out.append(b"".join(found))
            return out

        self.pieces = PieceEncoder(encode, np.array([len(token) for token in self.tokens]))

    def encode(self, texts: list[str]) -> list[array]:
        """The ids of each text."""
        return [array("I", ids) for ids in self.pieces(texts)]

    def decode(self, ids: array) -> bytes:
        """The bytes of the ids."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def worker_codec(ranks: bytes) -> ByteCodec:
    """The codec that the tasks of a worker share, and so what it remembers."""
    gc.disable()  # the tables hold no cycles, and going through them again and again is slow
    return ByteCodec(read_ranks(ranks))


def map_ids(frame: DataFrame, ranks: bytes, function, schema: str) -> DataFrame:
    """Apply a function of (codec, batch) to the frame, with one codec for each worker."""
    shared = frame.sparkSession.sparkContext.broadcast(ranks)

    def mapped(batch: pa.RecordBatch) -> pa.RecordBatch:
        return function(worker_codec(shared.value), batch)

    return map_batches(frame, mapped, schema)


def encode_column(documents: DataFrame, ranks: bytes, *, text: str = "text", to: str = "token_ids") -> DataFrame:
    """The documents with the ids of their texts as an array column."""
    def encode(codec: ByteCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [value or "" for value in batch.column(text).to_pylist()]
        at = batch.schema.names.index(to)
        return batch.set_column(at, to, pa.array([memoryview(x) for x in codec.encode(texts)], pa.list_(pa.int32())))

    out = documents.withColumn(to, F.array().cast("array<int>"))
    return map_ids(out, ranks, encode, out.schema)


def round_trip_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and digest both."""
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = file.read()

    def digest(codec: ByteCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = codec.encode([value or "" for value in batch.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(ids) for ids in encoded], pa.int64()),
            pa.array([hashlib.sha256(b" ".join(map(codec.digits.__getitem__, ids))).hexdigest() for ids in encoded]),
            pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in encoded])],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_ids(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary, digest,
                   "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
