"""Token-id files compressed with an asymmetric numeral system, and their parallel reader.

A file holds one frequency table, counted over all its ids, and independent
blocks coded with that table. In a block, many coders run side by side over
interleaved ids, so that both directions work on whole arrays. Each block holds
whole documents and a checksum of its ids; the file ends with the places of its
blocks, which are the points where parallel readers start.

Layout (little-endian): ``TOKANS01``; table: count, ids, frequencies; blocks;
footer: offset and size of each block, their number, ``TOKANS01``.

Texts are encoded whole; null and empty texts hold only the end id. Documents
are written in ascending order of id, missing ids first, repeated ids by text.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm.batches import read_table, short_batches
from orderflow.llm.files import new_file, open_storage, read_range
from orderflow.llm.pieces import PieceEncoder
from orderflow.session import run_root

MAGIC = b"TOKANS01"
#: Frequencies of a table add up to this power of two.
SCALE_BITS = 20
#: States stay at or above this bound; a coder below it takes in 32 more bits.
LOWEST = 1 << 31
LANES = 4096
BLOCK_IDS = 1 << 20
FILE_IDS = 1 << 24
END_ID = 2
NO_ID = -(1 << 63)
#: Distinct pieces of text whose ids a worker remembers.
REMEMBERED = 800_000
PLACES = "part int, file int, block int, path string, offset long, size long, n_tokens long"


class FrequencyTable:
    """Scaled frequencies of the ids that occur, each at least one."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.ids, self.frequencies = ids, frequencies
        self.starts = np.concatenate(([0], np.cumsum(frequencies)[:-1])).astype(np.uint64)

    @classmethod
    def count(cls, parts: list[np.ndarray]) -> FrequencyTable:
        """The table of all ids in the parts."""
        counts = np.zeros(1 + max(int(part.max()) for part in parts), np.int64)
        for part in parts:
            counts += np.bincount(part, minlength=len(counts))
        ids = np.flatnonzero(counts)
        counts = counts[ids]
        if len(ids) > 1 << SCALE_BITS:
            raise ValueError("more distinct ids than the scale of the table allows")
        spare = (1 << SCALE_BITS) - len(ids)
        scaled = 1 + (counts * (spare / counts.sum())).astype(np.int64)
        scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
        return cls(ids.astype(np.uint32), scaled.astype(np.uint64))

    def pack(self) -> bytes:
        return struct.pack("<I", len(self.ids)) + self.ids.astype("<u4").tobytes() + self.frequencies.astype("<u4").tobytes()

    @classmethod
    def unpack(cls, raw: bytes) -> FrequencyTable:
        (count,) = struct.unpack_from("<I", raw)
        ids, frequencies = np.frombuffer(raw, "<u4", 2 * count, 4).reshape(2, count)
        return cls(ids, frequencies.astype(np.uint64))


def encode_ids(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """The ids as interleaved states and the 32-bit words that the coders gave out."""
    lanes = max(1, min(LANES, len(ids) // 64))
    symbols = np.zeros(-(-len(ids) // lanes) * lanes, np.int64)  # the last row is filled up
    places = np.zeros(int(table.ids.max()) + 1, np.int64)
    places[table.ids] = np.arange(len(table.ids))
    symbols[: len(ids)] = places[ids]
    state = np.full(lanes, LOWEST, np.uint64)
    given = []
    limit = np.uint64(63 - SCALE_BITS)
    for row in symbols.reshape(-1, lanes)[::-1]:
        frequency = table.frequencies[row]
        full = state >= frequency << limit
        given.append(state[full].astype(np.uint32))
        state = np.where(full, state >> np.uint64(32), state)
        quotient = state // frequency
        state = (quotient << np.uint64(SCALE_BITS)) + table.starts[row] + (state - quotient * frequency)
    words = np.concatenate(given[::-1])
    return struct.pack("<II", lanes, len(words)) + state.astype("<u8").tobytes() + words.astype("<u4").tobytes()


def decode_ids(raw: bytes, count: int, table: FrequencyTable) -> np.ndarray:
    """The first ``count`` ids of what ``encode_ids`` returned."""
    lanes, taken = struct.unpack_from("<II", raw)
    state = np.frombuffer(raw, "<u8", lanes, 8).copy()
    words = np.frombuffer(raw, "<u4", taken, 8 + 8 * lanes)
    symbol_of = np.repeat(np.arange(len(table.ids)), table.frequencies.astype(np.int64))
    out = np.empty((-(-count // lanes), lanes), np.int64)
    mask, bits, at = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), 0
    for row in out:
        slot = state & mask
        row[:] = symbol = symbol_of[slot]
        state = table.frequencies[symbol] * (state >> bits) + slot - table.starts[symbol]
        low = np.flatnonzero(state < LOWEST)
        state[low] = state[low] << np.uint64(32) | words[at: at + len(low)]
        at += len(low)
    return table.ids[out.reshape(-1)[:count]]


class TokenFileWriter:
    """Gathers encoded documents and writes them as files of about ``FILE_IDS`` ids."""

    def __init__(self, folder: str):
        self.folder, self.files = folder, 0
        self._empty()

    def _empty(self) -> None:
        self.blocks: list[tuple[list[int], list[bytes]]] = []
        self.held = self.in_block = 0

    def add(self, doc_id: int | None, ids: bytes) -> list[tuple]:
        """Take in a document; returns the places of blocks if this completed a file."""
        if not self.blocks or self.in_block >= BLOCK_IDS:
            self.blocks.append(([], []))
            self.in_block = 0
        names, parts = self.blocks[-1]
        names.append(NO_ID if doc_id is None else doc_id)
        parts.append(ids)
        self.held += len(ids) // 4
        self.in_block += len(ids) // 4
        return self.close() if self.held >= FILE_IDS else []

    def close(self) -> list[tuple]:
        """Write what is held; returns (file number, block number, path, offset, size, ids)."""
        if not self.blocks:
            return []
        arrays = [np.frombuffer(b"".join(parts), "<u4") for _, parts in self.blocks]
        table = FrequencyTable.count(arrays)
        address = new_file(self.folder, ".tok")
        storage, path = open_storage(address)
        storage.create_dir(os.path.dirname(path), recursive=True)
        places, footer = [], b""
        with storage.open_output_stream(path, compression=None) as file:
            file.write(MAGIC + table.pack())
            for number, ((names, parts), ids) in enumerate(zip(self.blocks, arrays, strict=True)):
                lengths = np.array([len(part) // 4 for part in parts], "<i8")
                block = struct.pack("<QQI", len(names), len(ids), zlib.crc32(ids)) + np.array(
                    names, "<i8").tobytes() + lengths.tobytes() + encode_ids(ids, table)
                places.append((self.files, number, address, file.tell(), len(block), len(ids)))
                footer += struct.pack("<QQ", file.tell(), len(block))
                file.write(block)
            file.write(footer + struct.pack("<Q", len(places)) + MAGIC)
        self.files += 1
        self._empty()
        return places


def read_places(address: str) -> list[tuple[int, int]]:
    """Offset and size of each block of a file, from its footer."""
    storage, path = open_storage(address)
    end = storage.get_file_info(path).size
    count, magic = struct.unpack("<Q8s", read_range(storage, path, end - 16, 16))
    if magic != MAGIC:
        raise ValueError(f"{address} is not a complete token file")
    return list(struct.iter_unpack("<QQ", read_range(storage, path, end - 16 - 16 * count, 16 * count)))


def read_block(address: str, offset: int, size: int,
               table: FrequencyTable | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids of a block."""
    storage, path = open_storage(address)
    table = table or read_table_of(address)
    raw = read_range(storage, path, offset, size)
    documents, count, checksum = struct.unpack_from("<QQI", raw)
    names, lengths = np.frombuffer(raw, "<i8", 2 * documents, 20).reshape(2, documents)
    ids = decode_ids(raw[20 + 16 * documents:], count, table)
    if zlib.crc32(ids) != checksum:
        raise ValueError(f"checksum of the block at {offset} of {address} is wrong")
    return names, lengths, ids


def read_table_of(address: str) -> FrequencyTable:
    """The frequency table at the start of a file."""
    storage, path = open_storage(address)
    (count,) = struct.unpack("<I", read_range(storage, path, len(MAGIC), 4))
    return FrequencyTable.unpack(read_range(storage, path, len(MAGIC), 4 + 8 * count))


def token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Number of bytes of each id: the vocabulary spells a byte as one character, special tokens as they are."""
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        lengths[number] = len(token)
    for number, token in tokenizer.get_added_tokens_decoder().items():
        lengths[number] = len(token.content.encode())
    return lengths


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> PieceEncoder:
    """Encodes texts by a tokenizer definition (the JSON text of the tokenizers library).

    The tasks of a worker share it, and so what it remembers.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)

    def encode(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in found]

    return PieceEncoder(encode, token_lengths(tokenizer), REMEMBERED)


def write_token_files(documents: DataFrame, definition: str, folder: str, *,
                      doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write the documents' token ids to files in the folder; returns the places of all blocks.

    The places (part, file, block, path, offset, size, n_tokens) sort as the
    documents do. They are stored in the folder too, so reading them again
    doesn't write again.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = library_encoder(shared.value), TokenFileWriter(f"{folder}/tokens")
        part, schema = TaskContext.get().partitionId(), pa.schema([
            ("part", pa.int32()), ("file", pa.int32()), ("block", pa.int32()), ("path", pa.string()),
            ("offset", pa.int64()), ("size", pa.int64()), ("n_tokens", pa.int64())])

        def rows(places: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (part, *x), strict=True)) for x in places], schema)

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder(batch.column(1).to_pylist()), strict=True):
                if places := writer.add(name, ids + end):
                    yield rows(places)
        if places := writer.close():
            yield rows(places)

    ordered = (documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    short_batches(ordered).mapInArrow(write, PLACES).write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places")


def read_token_files(places: DataFrame) -> DataFrame:
    """Documents of the blocks at the places: doc_id, start, n_tokens and ids as bytes.

    ``start`` counts the ids of all documents before it. Only one row per
    written part is summed in one task; blocks decode in parallel.
    """
    in_part = Window.partitionBy("part").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    parts = places.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).withColumn(
        "base", F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    starts = places.withColumn("within", F.sum("n_tokens").over(in_part)).join(
        parts.select("part", "base"), "part").select(
        "path", "offset", "size", (F.coalesce("base", F.lit(0)) + F.coalesce("within", F.lit(0))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                names, lengths, ids = read_block(place["path"], place["offset"], place["size"])
                ends = np.cumsum(lengths)
                raw, offsets = ids.astype("<u4").tobytes(), np.concatenate(([0], ends * 4))
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, mask=names == NO_ID), pa.array(place["start"] + ends - lengths),
                    pa.array(lengths), pa.array([raw[a:b] for a, b in zip(offsets, offsets[1:], strict=False)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = starts.repartition(_readers(places), "path", "offset")
    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents to token files and read them back: place, length and checksum of each."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    places = write_token_files(read_table(spark, folder, "documents"), definition, run_root(spark, "tokens"))
    return read_token_files(places).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _readers(places: DataFrame) -> int:
    """One reader task for every few blocks."""
    return max(1, min(places.count(), 100_000))
