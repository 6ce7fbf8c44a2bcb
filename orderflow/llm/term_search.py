"""Rank documents for many short texts by the terms they share, without an index of the documents.

The terms of all items go into one Aho-Corasick automaton, each with a space on
either side so that it matches whole words only. It scans every document once and
counts each term where it stands. Every match leads to the items that hold the
term. A document's score for an item grows with how often the item's terms occur
in it and how rare they are, and falls with its length. Scores are whole numbers,
so they don't depend on the order of adding.

Null and empty texts have no terms: such documents match nothing, and such items
get no documents. Repeated documents are ranked one by one. Items with the same id,
null included, count as one item with all their terms. Only the named columns are
read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import map_batches, read_table, short_batches, text_bytes
from orderflow.llm.contamination import WORD_BYTES, split_words
from orderflow.llm.stored import stored
from orderflow.session import run_root

#: Documents kept for each item.
BEST = 10
#: Bytes of item texts in one automaton. Larger sets of items are searched block by block.
BLOCK_BYTES = 2_000_000
#: Scores worked out at once, which bounds a task's memory.
SCORES = 1 << 22


def _count_terms(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document with terms: its id, number of terms, and the numbers and counts of the given ones."""
    automaton = None

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal automaton
        if automaton is None:
            automaton = ahocorasick.Automaton()
            for number, term in enumerate(terms):
                automaton.add_word(f" {term.decode()} ", number)
            automaton.make_automaton()
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = text.translate(WORD_BYTES)
            length = len(words.split())
            if length:
                found = Counter(map(itemgetter(1), automaton.iter(f" {words.decode()} "))) if terms else {}
                rows.append((doc_id, length, list(found.keys()), list(found.values())))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["doc_id", "length", "terms", "times"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), text_bytes("text").alias("text")), counted,
                       "doc_id long, length long, terms array<int>, times array<long>")


class _Ranking:
    """The best documents of each item among those seen so far."""

    def __init__(self, items: list[list[int]], weights: np.ndarray, documents: int, total: int, best: int):
        self.documents, self.total, self.best, self.weights = documents, total, best, weights
        # The items of each term, one term after another.
        pairs = np.array([(term, item) for item, terms in enumerate(items) for term in terms], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.holders = pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(weights) + 1))
        self.scores = np.zeros((0, len(items)), np.int64)
        self.ids = np.zeros((0, len(items)), np.int64)

    def add(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Score some documents for all items; ``sizes`` are their numbers of different terms."""
        items = self.scores.shape[1]
        rows = np.repeat(np.arange(len(ids)), sizes)
        longer = 10 + 90 * lengths * self.documents // self.total
        values = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * longer[rows]))
        counts = self.first[terms + 1] - self.first[terms]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        cells = np.repeat(rows, counts) * items + self.holders[np.repeat(self.first[terms], counts) + within]
        scores = np.zeros(len(ids) * items, np.int64)
        np.add.at(scores, cells, np.repeat(values, counts))
        all_scores = np.concatenate((self.scores, scores.reshape(-1, items)))
        all_ids = np.concatenate((self.ids, np.repeat(ids[:, None], items, 1)))
        order = np.lexsort((all_ids, -all_scores), axis=0)[: self.best]
        self.scores, self.ids = (np.take_along_axis(x, order, 0) for x in (all_scores, all_ids))


def _best_in_tasks(counts: DataFrame, items: list[list[int]], weights: np.ndarray, documents: int, total: int,
                   best: int) -> DataFrame:
    """The best documents of each item in each task: (item, doc_id, score)."""
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = _Ranking(items, weights, documents, total, best)
        step = max(1, SCORES // max(1, len(items)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids, lengths, terms, times = (part.column(name) for name in ("doc_id", "length", "terms", "times"))
                ranking.add(ids.to_numpy(), lengths.to_numpy(), terms.value_lengths().to_numpy(),
                            terms.flatten().to_numpy(), times.flatten().to_numpy())
        place, item = np.nonzero(ranking.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(ranking.ids[place, item]), pa.array(ranking.scores[place, item])],
            ["item", "doc_id", "score"])

    return short_batches(counts).mapInArrow(ranked, "item long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, folder: str, *, best: int = BEST,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The best documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Documents with a score of zero are left out; equal scores go by document id.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id IS NOT NULL")
    texts = items.select("item_id", text_bytes("text").alias("text")).distinct()
    blocks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    found = None
    for block in range(blocks):
        terms_of: dict = {}
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms_of.setdefault(row.item_id, set()).update(split_words(bytes(row.text)))
        numbers = {term: number for number, term in enumerate(sorted(set().union(*terms_of.values())))}
        counts = stored(_count_terms(documents, list(numbers)), folder, f"terms-{block}")
        with_terms, total = counts.agg(F.count("*"), F.sum("length")).first()
        # How many documents hold each term of the block; the terms fit the automaton, so they fit here.
        holders = np.zeros(len(numbers), np.int64)
        for term, count in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        in_tasks = _best_in_tasks(counts, [[numbers[t] for t in terms] for terms in terms_of.values()], weights,
                                  with_terms, total or 1, best)
        names = spark.createDataFrame(list(enumerate(terms_of)), f"item long, item_id {texts.schema['item_id'].dataType.simpleString()}")
        ranked = in_tasks.selectExpr("*", "row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id) AS rank")
        ranked = ranked.where(f"rank <= {best}").join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                          run_root(spark, "search"))
