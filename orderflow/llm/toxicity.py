"""Toxicity by multiple-instance learning: document labels train a score for each sentence.

A document is a bag of sentences. Each sentence has a probability of being
offensive, and the document is toxic if any is: one minus the product of the
sentences' chances of being harmless (noisy-or). Trained from document labels
alone, the weights of words and of their beginnings then point to the sentences
that offend.

The weights are fitted on a bounded sample of labelled documents; everything
else works on all rows and whole texts. Null and empty texts get the score of a
text without sentences, 0. Documents with conflicting labels count as toxic.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import id_remainder, map_batches, number_columns, read_table

#: Scores from here on mean toxic.
THRESHOLD = 0.7
#: Labelled documents that the weights are fitted on at most, and the longest text among them.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_CHARS = 8_000
#: Sentences with fewer words go on to the next end mark.
SENTENCE_WORDS = 4
#: Features are hashed to so many weights.
WEIGHTS = 1 << 18
#: Features in fewer sentences of the sample get no weight.
LEAST_SENTENCES = 4
#: Besides the word itself, its beginnings of these lengths are features.
BEGINNINGS = (4, 5, 6, 7)
#: Words that a worker remembers before it starts anew.
REMEMBERED = 500_000
STRIP = ".,;:!?\"'()[]{}<>*#%$&|-_"


def features(word: str) -> list[int]:
    """Hashed features of a word."""
    word = word.strip(STRIP)
    parts = {word, *(f"{word[:n]}~" for n in BEGINNINGS if len(word) > n)} if word else ()
    return [zlib.crc32(part.encode()) % WEIGHTS for part in parts]


class Sentences:
    """Splits texts into sentences of lower-case words, as spans of word numbers."""

    @staticmethod
    def split(text: str) -> tuple[list[str], np.ndarray]:
        """The words of a text, and the number of words before each sentence."""
        words, starts = [], []
        for line in text.lower().split("\n"):
            first = True
            for word in line.split():
                if first:
                    starts.append(len(words))
                words.append(word)
                first = word[-1] in ".!?" and len(words) - starts[-1] >= SENTENCE_WORDS
        return words, np.array(starts, np.int64)


class SentenceModel:
    """Word weights, and the score of a sentence without any."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.telling = {int(i): float(weights[i]) for i in np.flatnonzero(weights)}
        self.known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = sum(self.telling.get(i, 0.0) for i in features(word))
        return found

    def score(self, text: str) -> tuple[float, str | None]:
        """The document's probability of being toxic, and its most offensive sentence if that is likely one."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words, starts = Sentences.split(text)
        if not words:
            return 0.0, None
        weights = np.fromiter(map(self._weight, words), np.float64, len(words))
        harmless = -np.logaddexp(0, np.add.reduceat(weights, starts) + self.bias)
        worst = int(harmless.argmin())
        sentence = None
        if harmless[worst] < np.log(0.5):
            end = starts[worst + 1] if worst + 1 < len(starts) else len(words)
            sentence = " ".join(words[starts[worst]:end])
        return float(-np.expm1(harmless.sum())), sentence


def fit(texts: list[str], toxic: list[int], *, steps: int = 150, rate: float = 0.1,
        shrink: float = 2e-4, start: float = -7.0) -> SentenceModel:
    """Fit the weights to the documents' labels by gradient steps on the noisy-or likelihood."""
    weights, bias = np.zeros(WEIGHTS), start
    known: dict[str, list[int]] = {}
    ids, words_in, sentences_in = [], [], []
    for text in texts:
        words, starts = Sentences.split(text)
        ends = np.append(starts[1:], len(words))
        for a, b in zip(starts, ends, strict=True):
            found = [i for word in set(words[a:b]) for i in known.setdefault(word, features(word))]
            ids += found
            words_in.append(len(found))
        sentences_in.append(len(starts))
    if not ids or not any(toxic):
        return SentenceModel(weights, -50.0)
    ids, sentence = np.array(ids), np.repeat(np.arange(len(words_in)), words_in)
    frequent = np.bincount(ids, minlength=WEIGHTS)[ids] >= LEAST_SENTENCES
    names, ids = np.unique(ids[frequent], return_inverse=True)
    sentence = sentence[frequent]
    document = np.repeat(np.arange(len(texts)), sentences_in)
    label = np.array(toxic, float)
    value = np.zeros(len(names) + 1)
    value[-1] = bias
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        logit = np.bincount(sentence, value[ids], len(words_in)) + value[-1]
        offends = 1 / (1 + np.exp(-logit))
        harmless = np.bincount(document, -np.logaddexp(0, logit), len(texts))
        missed = np.clip(np.exp(harmless), 1e-12, 1 - 1e-12)
        # Likelihood of harmless documents falls with every sentence, that of toxic ones rises with the unlikeliest.
        pull = label * missed / (1 - missed) - (1 - label)
        by_sentence = pull[document] * offends
        gradient = np.append(np.bincount(ids, by_sentence[sentence], len(names)), by_sentence.sum())
        gradient = gradient / len(texts) - np.append(shrink * np.sign(value[:-1]), 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        value += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    value[:-1][np.abs(value[:-1]) < 0.05] = 0
    weights[names] = value[:-1]
    return SentenceModel(weights, float(value[-1]))


def sample_labelled(documents: DataFrame, labels: DataFrame, learn=None, size: int = SAMPLE_DOCUMENTS) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``size`` labelled documents, the same ones each time."""
    toxic = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    if learn is not None:
        toxic = toxic.where(learn)
    toxic = toxic.orderBy(F.xxhash64("doc_id")).limit(size)
    rows = (documents.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(toxic), "doc_id").select("text", "_toxic").limit(2 * size).collect())
    return [row.text for row in rows], [int(row["_toxic"] > 0) for row in rows]


def score_column(documents: DataFrame, model: SentenceModel, *, text: str = "text") -> DataFrame:
    """The documents with ``_score`` and ``_sentence``, the most offensive sentence if any."""
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    found = None

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal found
        found = found or SentenceModel(*shared.value)
        scores = [found.score(value or "") for value in batch.column(text).to_pylist()]
        columns = [pa.array([s for s, _ in scores], pa.float64()), pa.array([s for _, s in scores], pa.string())]
        keep = [name for name in batch.schema.names if name not in ("_score", "_sentence")]
        return pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), *columns], [*keep, "_score", "_sentence"])

    rest = documents.drop("_score", "_sentence")
    out = rest.withColumns({"_score": F.lit(0.0), "_sentence": F.lit("")})
    schema = out.schema
    for name in ("_score", "_sentence"):
        schema[name].nullable = True
    return map_batches(rest, score, schema)


def drop_toxic(documents: DataFrame, model: SentenceModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns, whatever their names."""
    scored = score_column(number_columns(documents), model, text=f"c{documents.columns.index('text')}")
    return scored.where(F.col("_score") < threshold).drop("_score", "_sentence").toDF(*documents.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model that a third of the labels is held out from."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 3) == 1
    model = fit(*sample_labelled(documents, read_table(spark, folder, "labels"), ~held_out))
    return score_column(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("_score").alias("score"),
        (F.col("_score") >= THRESHOLD).cast("int").alias("predicted"), F.col("_sentence").alias("offending_sentence"))
