"""Find and remove benchmark passages in training documents with a generalised suffix automaton.

The benchmark items are normalised to words and put into one suffix automaton.
Each document's words then stream through it, which gives at every word the
longest stretch of benchmark text that ends there. A stretch that covers a
window (13 consecutive words of an item, or a whole shorter item) marks its
words as hit. A document is contaminated when at least a twentieth of its
words are hit.

Null and empty texts have no words and are never contaminated. Repeated rows are
judged one by one. Items without words match nothing, and items without an id
mark words but are not listed.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import map_batches, number_columns, read_table, text_bytes

#: Words in a window of a benchmark item.
WINDOW = 13
#: A document is contaminated when hit words times this reach its words.
COVERAGE = 20
#: Benchmark words in one automaton. Larger benchmarks are matched block by block.
BLOCK_WORDS = 400_000

#: Maps ASCII letters to lower case and every other ASCII byte but digits to a space.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32
                   for b in range(128)) + bytes(range(128, 256))
WORD = re.compile(rb"[^ ]+")


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All word stretches of a set of items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: dict[int, set[tuple[int, str | None]]] = {}
        self.shortest = window
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in split_words(text)]
            if words:
                self._add(words)
        for item, text in items:
            words = [self.vocabulary[w] for w in split_words(text)]
            if words:
                self._mark(words, min(window, len(words)), item)
        # The nearest state on the way to the root, itself included, in which a window ends.
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            if state in self.ends:
                self.nearest[state] = state
            elif self.link[state] >= 0:
                self.nearest[state] = self.nearest[self.link[state]]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """A copy of the state for its stretches of up to ``before`` plus the word."""
        copy = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = copy
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                exact = self.length[known] == self.length[last] + 1
                last = known if exact else self._split(last, word, known)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            before = last
            while before >= 0 and word not in self.next[before]:
                self.next[before][word] = new
                before = self.link[before]
            if before >= 0:
                known = self.next[before][word]
                exact = self.length[known] == self.length[before] + 1
                self.link[new] = known if exact else self._split(before, word, known)
            last = new

    def _mark(self, words: list[int], window: int, item: str | None) -> None:
        """Note in the automaton's states where each window of an item ends."""
        self.shortest = min(self.shortest, window)
        state = 0
        for position, word in enumerate(words, 1):
            state = self.next[state][word]
            if position >= window:
                holder = state
                while self.length[self.link[holder]] >= window:
                    holder = self.link[holder]
                self.ends.setdefault(holder, set()).add((window, item))

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans covered by windows, merged and in order, and the items they belong to."""
        known = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        # Only a run of known words that is as long as the shortest window can hold one.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known >= 0, [False]))))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start >= self.shortest:
                self._match_run(known[start:end].tolist(), start, spans, items)
        return spans, items

    def _match_run(self, words: list[int], start: int, spans: list, items: set) -> None:
        following, link, length, nearest = self.next, self.link, self.length, self.nearest
        state = matched = 0
        for position, word in enumerate(words, start + 1):
            while word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][word]
            matched += 1
            holder = nearest[state]
            longest = 0
            while holder >= 0:
                for window, item in self.ends[holder]:
                    if window <= matched:
                        longest = max(longest, window)
                        if item is not None:
                            items.add(item)
                holder = nearest[link[holder]]
            if longest:
                begin = position - longest
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, position))


def _item_blocks(items: DataFrame, item: str, text: str, block_words: int) -> list[DataFrame]:
    """The items in blocks of about ``block_words`` words, so that each fits a broadcast."""
    sized = items.select(F.col(item).cast("string").alias("item"), text_bytes(text).alias("text"))
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // (6 * block_words)) + 1  # a word and its space take six bytes or more
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    return [sized.where(block == number) for number in range(blocks)]


def find_spans(documents: DataFrame, items: DataFrame, *, text: str = "text",
               item: str = "item_id", item_text: str = "text", window: int = WINDOW,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents with ``_words`` (number of words), ``_spans`` and ``_items``.

    ``_spans`` are the word spans [start, end) that windows of benchmark items
    cover; ``_items`` are the ids of those items. Other columns stay as they are.
    """
    spark = documents.sparkSession
    out = documents.withColumns({
        "_words": F.lit(0).cast("long"), "_spans": F.array().cast("array<array<long>>"),
        "_items": F.array().cast("array<string>")})
    blocks = _item_blocks(items, item, item_text, block_words)
    for number, block in enumerate(blocks):
        rows = spark.sparkContext.broadcast([(r.item, bytes(r.text)) for r in block.distinct().collect()])
        out = map_batches(out, _matcher(rows, window, text), out.schema)
        if number + 1 < len(blocks):
            out = out.checkpoint()  # one automaton at a time in memory
    return out


def _matcher(rows, window: int, text: str):
    automaton = None

    def matched(batch: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal automaton
        if automaton is None:
            automaton = SuffixAutomaton(rows.value, window)
        counts, spans, items = [], [], []
        before = zip(batch.column("_spans").to_pylist(), batch.column("_items").to_pylist(), strict=True)
        for value, (old_spans, old_items) in zip(batch.column(text), before, strict=True):
            words = split_words(_buffer(value))
            found, names = automaton.match(words)
            counts.append(len(words))
            spans.append(merge_spans([*map(tuple, old_spans), *found]) if old_spans else found)
            items.append(sorted({*old_items, *names}))
        names = batch.schema.names
        for name, values in (("_words", counts), ("_spans", spans), ("_items", items)):
            at = names.index(name)
            batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
        return batch

    return matched


def _buffer(value: pa.Scalar) -> bytes:
    return value.as_buffer().to_pybytes() if value.is_valid else b""


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in WORD.finditer(text.translate(WORD_BYTES))]
    cuts = [0, *(x for start, end in spans for x in (places[start][0], places[end - 1][1])), len(text)]
    return b"".join(text[a:b] for a, b in list(pairwise(cuts))[::2])


def cut_contaminated(documents: DataFrame, items: DataFrame, *, text: str = "text") -> DataFrame:
    """All documents, their texts without the passages of benchmark items; columns of any name stay."""
    names, text = documents.columns, f"c{documents.columns.index(text)}"

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.names.index(text)
        spans = batch.column("_spans").to_pylist()
        values = [remove_words(_buffer(value), found).decode() if found else value.as_py()
                  for value, found in zip(batch.column(text), spans, strict=True)]
        return batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))

    marked = find_spans(number_columns(documents), items, text=text)
    return map_batches(marked, cut, marked.schema).drop("_words", "_spans", "_items").toDF(*names)


def drop_contaminated(documents: DataFrame, items: DataFrame, *, text: str = "text",
                      coverage: int = COVERAGE) -> DataFrame:
    """The documents whose share of benchmark words stays below one in ``coverage``; columns of any name stay."""
    marked = find_spans(number_columns(documents), items, text=f"c{documents.columns.index(text)}")
    hit = _hit_words()
    return marked.where(~((hit > 0) & (hit * coverage >= F.col("_words")))).drop(
        "_words", "_spans", "_items").toDF(*documents.columns)


def _hit_words():
    return F.aggregate("_spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words hit, benchmark items found, and whether it is contaminated."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = find_spans(documents, read_table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", F.col("_words").alias("n_words"), _hit_words().alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        F.to_json("_spans").alias("spans"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (COVERAGE * F.col("n_hit") >= F.col("n_words")))

