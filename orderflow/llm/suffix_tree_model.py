"""Language-model scores from a probabilistic suffix tree over words.

The tree holds contexts of up to three words. It grows from the root: where a
context is kept, its frequent extensions by one more word before it are looked at
next. An extension is kept if what follows it differs enough from what follows
the shorter context. A context's distribution is smoothed with that of its
suffix, down to the single words' discounted shares. A word is scored in the
longest kept suffix of what stands before it.

Words are lower-case and end at white space; every text has an end after it.
Words that training texts don't hold are one symbol, in the model as in the
score of single words by counts that stands beside it. Counts cover all training
texts. Only words and word runs above a fixed share of the corpus enter the tree
or are sent to all tasks, so both stay bounded at any size; other words are
joined.

Null and empty texts are one end. Repeated rows are scored one by one. Without
training texts, a word and the end are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import id_remainder, read_table, short_batches, text_bytes
from orderflow.llm.stored import stored
from orderflow.llm.word_hashes import hash_words
from orderflow.session import run_root

CONTEXT = 3
#: Words as frequent as one in so many can stand in the tree, word runs as frequent as one in so many are counted for it.
TREE_WORDS, RUNS = 50_000, 1_000_000
#: Counts of words as frequent as one in so many are sent to all tasks.
FREQUENT = 1_000_000
#: A context is kept if its followers differ by so many nats over all its occurrences, and so many in each.
DIVERGENCE, LEAST_DIVERGENCE = 20.0, 0.05
#: Weight of the suffix's distribution, in occurrences.
SMOOTHING = 2.0
#: Number of the border between texts; words of the tree have higher ones, other words none (0).
BORDER = 1
BITS = np.uint64(16)
SPACES = bytes(32 if b in range(9, 14) else ord(chr(b).lower()) if b < 128 else b for b in range(256))
GATHERED = 3_000_000


class Counter:
    """Counts of 64-bit keys, gathered in sorted arrays."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray) -> None:
        """Count each key once for each time it stands in the array."""
        self.parts.append(np.unique(keys, return_counts=True))
        self.held += len(self.parts[-1][0])
        if self.held > GATHERED:
            self.parts = [self.total()]
            self.held = 0  # so that the next sum waits for as many new keys

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys in order and their counts."""
        keys = np.concatenate([k for k, _ in self.parts] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([c for _, c in self.parts] or [np.zeros(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
        return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys in the sorted ones, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """Kept contexts of one length: what is left for words not listed, and the words listed after them."""

    contexts: np.ndarray
    left: np.ndarray
    runs: np.ndarray
    scores: np.ndarray

    def refine(self, score: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Scores of words in these contexts, from those in the contexts' suffixes."""
        at, kept = _find(self.contexts, context)
        if not kept.any():
            return score
        place, listed = _find(self.runs, context << BITS | word)
        return np.where(kept & listed & (word > 0), self.scores[place] if len(self.runs) else 0.0,
                        np.where(kept, score + self.left[at], score))


class SuffixTree:
    """Numbers of the tree's words, their scores without context, and the levels of contexts."""

    def __init__(self, keys: np.ndarray, words: np.ndarray, levels: list[Level]):
        self.keys, self.words, self.levels = keys, words, levels
        self.order = np.argsort(keys)
        self.sorted = keys[self.order]

    def number(self, keys: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Word numbers of a batch of texts, with a border before each text and after the last."""
        at, found = _find(self.sorted, keys)
        numbers = np.where(found, self.order[at] + BORDER + 1 if len(self.order) else 0, 0)
        return np.insert(numbers, borders, BORDER).astype(np.uint64)

    @staticmethod
    def contexts(numbers: np.ndarray, length: int) -> np.ndarray:
        """The words before each place as one number; 0 where one isn't in the tree or belongs to another text."""
        found = np.zeros(len(numbers), np.uint64)
        whole = np.ones(len(numbers), bool)
        for back in range(length, 0, -1):
            before = np.concatenate((np.zeros(min(back, len(numbers)), np.uint64), numbers[:-back]))
            whole &= (before > 0) & ((before != BORDER) | (back == length))
            found = found << BITS | before
        return np.where(whole, found, 0)

    def score(self, numbers: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Scores of all places in context, from those without."""
        for length, level in enumerate(self.levels, 1):
            score = level.refine(score, self.contexts(numbers, length), numbers)
        return score

    def runs(self, numbers: np.ndarray) -> np.ndarray:
        """Runs that end at each place and could extend a kept context by a word before it."""
        context = self.contexts(numbers, len(self.levels) + 1)
        grows = (context > 0) & (numbers > 0)
        if self.levels:
            grows &= _find(self.levels[-1].contexts, self.contexts(numbers, len(self.levels)))[1]
        return (context << BITS | numbers)[grows]

    def grow(self, runs: np.ndarray, times: np.ndarray, shorter: tuple[np.ndarray, np.ndarray]) -> None:
        """Add a level from counted runs; ``shorter`` are the runs one word shorter, and their counts."""
        length = len(self.levels) + 1
        contexts, row = np.unique(runs >> BITS, return_inverse=True)
        word = runs & np.uint64(0xFFFF)
        below = self.words[word.astype(np.int64)]
        for size, level in enumerate(self.levels, 1):
            below = level.refine(below, runs >> BITS & np.uint64((1 << 16 * size) - 1), word)
        listed = np.bincount(row, times, len(contexts))
        at, found = _find(shorter[0], contexts)
        total = np.maximum(np.where(found, shorter[1][at] if len(shorter[1]) else 0, 0), listed)
        share = (total - listed + SMOOTHING) / (total + SMOOTHING)
        chance = times / (total + SMOOTHING)[row] + share[row] * 10 ** below
        rest, rest_below = (np.clip(1 - np.bincount(row, x, len(contexts)), 1e-9, 1) for x in (chance, 10 ** below))
        differs = np.bincount(row, chance * np.log(chance / 10 ** below), len(contexts)) + rest * np.log(rest / rest_below)
        keep = (differs * total >= DIVERGENCE) & (differs >= LEAST_DIVERGENCE) & (length <= CONTEXT)
        self.levels.append(Level(contexts[keep], np.log10(share[keep]), runs[keep[row]], np.log10(chance[keep[row]])))


def _read_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the batch's texts, and the number of words before each text and in all."""
    plain = [value.as_buffer().to_pybytes().translate(SPACES) for value in batch.column("text")]
    sizes = [len(text.split()) for text in plain]
    return hash_words(b" ".join(plain), SPACES), np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def _count_keys(texts: DataFrame, keys, folder: str, name: str) -> DataFrame:
    """Counts of the keys that a function finds in each batch of texts: (key, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in batches:
            if batch.num_rows:
                counter.add(keys(*_read_words(batch)))
        found, counts = counter.total()
        for start in range(0, len(found), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(found[start: start + 100_000].view(np.int64)),
                                              pa.array(counts[start: start + 100_000])], ["key", "n"])

    counted = short_batches(texts).mapInArrow(count, "key long, n long")
    return stored(counted.groupBy("key").agg(F.sum("n").alias("n")), folder, name)


def _collect_above(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys with at least so many occurrences, in order, and their counts."""
    rows = counts.where(F.col("n") >= least).select("key", "n").toArrow()
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["n"].to_numpy()[order].astype(float)


def learn_tree(texts: DataFrame, words: tuple[np.ndarray, np.ndarray], total: int, ends: int, discount: float,
               folder: str) -> SuffixTree:
    """Grow the tree level by level, with a pass over the training texts for each."""
    frequent = words[1] >= total / TREE_WORDS
    keys, times = words[0][frequent], words[1][frequent]
    scores = np.log10(np.concatenate(([1.0, max(ends, 1)], times - discount)) / total)
    tree = SuffixTree(keys, scores, [])
    shorter = np.arange(1, len(keys) + 2).astype(np.uint64), np.concatenate(([ends], times))
    for length in range(1, CONTEXT + 1):
        shared = texts.sparkSession.sparkContext.broadcast((tree.keys, tree.words, tree.levels))

        def runs(hashes: np.ndarray, borders: np.ndarray, shared=shared) -> np.ndarray:
            tree = SuffixTree(*shared.value)
            return tree.runs(tree.number(hashes, borders))

        found = _collect_above(_count_keys(texts, runs, folder, f"runs-{length}"), max(2.0, total / RUNS))
        tree.grow(*found, shorter)
        if not len(tree.levels[-1].contexts):
            break
        shorter = found
    return tree


def score_texts(documents: DataFrame, learn: Column, folder: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all texts by a model of those that ``learn`` holds for.

    Returns doc_id, learned, n_tokens, n_known, train_tokens, base_score and score.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"), text_bytes(text).alias("text"))
    texts = rows.where("learned").select("text")
    counts = _count_keys(texts, lambda hashes, _: hashes, folder, "words")
    ends = texts.count()
    words, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    total = words + ends
    discount = (once + 1) / (once + 2 * twice + 2)  # what a word's count is too high by, from words seen once and twice
    frequent = _collect_above(counts, total / FREQUENT)
    tree = learn_tree(texts, frequent, max(total, 2), ends, discount, folder)
    shared = spark.sparkContext.broadcast(((tree.keys, tree.words, tree.levels), *frequent))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, known, times = shared.value
        tree, row = SuffixTree(*parts), TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, borders = _read_words(batch)
            at, found = _find(known, hashes)
            n = np.where(found, times[at] if len(times) else 1.0, 1.0)
            numbers = tree.number(hashes, borders)
            alone = np.insert(np.where(found, np.log10((n - discount) / max(total, 2)), 0.0), borders, tree.words[BORDER])
            scores = tree.score(numbers, alone)[1:]  # the border before the first text is not scored
            sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (scores, np.where(found, np.log10(n + 1), 0.0), found)]
            ends_at = borders + np.arange(len(borders))  # each text has an end of its own
            left = np.flatnonzero(~found)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(left, borders), pa.int32()), pa.array(hashes[left].view(np.int64)))
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(batch.num_rows)), batch.column("doc_id"), batch.column("learned"),
                pa.array(np.diff(borders) + 1), pa.array(np.diff(sums[2][borders]).astype(np.int64)),
                pa.array(np.diff(sums[1][borders])), pa.array(np.diff(sums[0][ends_at])), lists],
                ["row", "doc_id", "learned", "n_tokens", "n_frequent", "frequent_log", "frequent_score", "others"])
            row += batch.num_rows

    scored = stored(short_batches(rows).mapInArrow(
        score, "row long, doc_id long, learned boolean, n_tokens long, n_frequent long, frequent_log double, "
               "frequent_score double, others array<long>"), folder, "scores")
    unknown = discount * max(distinct, 1)  # the discounts of all words are left for unknown ones
    others = scored.select("row", F.explode("others").alias("key")).join(counts, "key", "left").groupBy("row").agg(
        F.count("n").alias("n_others"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("others_log"),
        F.sum(F.log10(F.coalesce(F.col("n") - discount, F.lit(unknown)) / max(total, 2))).alias("others_score"))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "learned", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_others", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + F.coalesce("others_log", F.lit(0.0)) + float(np.log10(ends + 1))
         - F.col("n_tokens") * float(np.log10(total + distinct + (ends > 0) + 1))).alias("base_score"),
        (F.col("frequent_score") + F.coalesce("others_score", F.lit(0.0))).alias("score"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model that a seventh of them is held out from."""
    found = score_texts(read_table(spark, folder, "documents"), id_remainder("doc_id", 7) != 2, run_root(spark, "language-model"))
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
