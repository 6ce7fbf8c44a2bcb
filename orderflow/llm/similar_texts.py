"""Near-duplicate texts by weighted min-wise hashing of their word shingles.

A text is the bag of its runs of five words. Each shingle, with its number of
occurrences as weight, throws points of a Poisson process over time and weight,
split into weight intervals that double in width. A slot of the signature keeps
the earliest point below the weight, and two texts agree in a slot with the
probability of their weighted Jaccard similarity. Points are drawn in order of
time, so most shingles are done after one. Bands of slots bring candidates
together, signatures pick the strongest links among them, and these are verified
on the whole texts' shingles. Where one of them fails, the texts of its bucket meet
again, and all candidates that are not in one class by then are verified there. Only
links that join classes leave a bucket, so there are never more of them than texts.

Texts with fewer than five words are one shingle. Texts without words (null,
empty, only signs) are classes of their own. A repeated document id with equal
text is the same document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import map_batches, read_table, text_bytes
from orderflow.llm.bucket_blocks import compare_in_buckets
from orderflow.llm.components import connected_components
from orderflow.llm.stored import stored
from orderflow.llm.word_hashes import mix, shingles
from orderflow.session import run_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Slots of the signature: bands of so many slots each.
BANDS, BAND_SLOTS = 25, 5
#: Signatures that agree less are not verified: five standard errors below the threshold.
CANDIDATE = 0.62
#: Bytes before the text where candidates are verified in their bucket: the signature and the text's class.
HEAD = 2 * BANDS * BAND_SLOTS + 8
STEP = np.uint64(0x9E3779B97F4A7C15)


def signature(names: np.ndarray, weights: np.ndarray, slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """The earliest point of each slot, as 64-bit values, for a bag of hashed elements."""
    levels = np.ceil(np.log2(weights)).astype(np.int64)  # weight intervals [0, 1), [1, 2), [2, 4), [4, 8) ...
    element = np.repeat(np.arange(len(names)), levels + 1)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels + 1) - levels - 1, levels + 1)
    low = np.where(level, 2.0 ** (level - 1), 0.0)
    width = np.where(level, low, 1.0)
    seed = mix(names[element] + level.astype(np.uint64) * STEP)
    weight = weights[element]
    time = np.zeros(len(element))
    earliest = np.full(slots, np.inf)
    while len(time):
        seed = mix(seed + STEP)
        time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / (slots * width)
        place = mix(seed ^ STEP)
        inside = low + width * ((place & np.uint64(0xFFFFFFFF)) * 2.0 ** -32) < weight
        np.minimum.at(earliest, ((place >> np.uint64(32)) % np.uint64(slots))[inside].astype(np.int64), time[inside])
        on = np.flatnonzero(time < earliest.max())
        seed, time, low, width, weight = seed[on], time[on], low[on], width[on], weight[on]
    return earliest.view(np.uint64)


def similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of (elements in order, counts)."""
    _, a, b = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][a], right[1][b]).sum()
    return float(shared / (left[1].sum() + right[1].sum() - shared))


def bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text in order, and their counts."""
    return np.unique(shingles(text, SHINGLE_WORDS), return_counts=True)


def _sign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    known: dict[int, tuple] = {}
    for node, text in zip(batch.column("node").to_pylist(), batch.column("text"), strict=True):
        if node not in known:
            names, counts = bag(text.as_buffer())
            if len(names):
                found = mix(signature(names, counts.astype(float)))
                bands = (found.reshape(BANDS, BAND_SLOTS) * np.arange(1, 2 * BAND_SLOTS, 2, dtype=np.uint64)).sum(1)
                known[node] = (mix(bands) >> np.uint64(32)).astype(np.uint32).view(np.int32), found.astype(np.uint16).tobytes()
            else:
                known[node] = None, None
    rows = [known[node] for node in batch.column("node").to_pylist()]
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id"), batch.column("node"), pa.array([keys for keys, _ in rows], pa.list_(pa.int32())),
        pa.array([payload for _, payload in rows], pa.binary())], ["doc_id", "node", "keys", "payload"])


def _agreement(signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Share of equal slots for a symmetric matrix of pairs, 0 for those that are no candidates."""
    agree = np.zeros(pairs.shape, np.float32)
    left, right = np.nonzero(np.triu(pairs))
    for start in range(0, len(left), 100_000):
        a, b = left[start: start + 100_000], right[start: start + 100_000]
        agree[a, b] = (signatures[a] == signatures[b]).mean(1)
    agree = np.maximum(agree, agree.T)
    agree[agree < CANDIDATE] = 0
    return agree


def _strongest_links(nodes: np.ndarray, payload: np.ndarray, new: np.ndarray) -> list[np.ndarray]:
    """Links that hold the candidates of a group together, each time the most similar one, and a number of the group."""
    agree = _agreement(payload.view(np.uint16), new)
    free = agree.any(1)
    best, link = np.zeros(len(nodes), np.float32), np.zeros(len(nodes), np.int64)
    found = []
    for _ in range(int(free.sum())):
        at = int(np.argmax(np.where(free, best, -1)))
        if best[at] > 0:
            found.append((at, link[at]))
        free[at] = False
        closer = agree[at] > best
        best[closer], link[closer] = agree[at][closer], at
    ends = np.array(found, np.int64).reshape(-1, 2)
    group = np.bitwise_xor.reduce(mix(nodes.view(np.uint64))).view(np.int64)
    return [nodes[ends[:, 0]], nodes[ends[:, 1]], np.full(len(ends), group)]


def _links_between_classes(nodes: np.ndarray, payload: list[np.ndarray], new: np.ndarray, least: float) -> list[np.ndarray]:
    """Verified links that join the classes of a group, fewer than its texts; every candidate they leave apart failed."""
    heads = np.stack([row[:HEAD] for row in payload])
    classes = np.unique(np.ascontiguousarray(heads[:, -8:]).view(np.int64)[:, 0], return_inverse=True)[1]
    signatures = np.ascontiguousarray(heads[:, :-8]).view(np.uint16)
    candidates = _agreement(signatures, new & (classes[:, None] != classes)) > 0
    some = np.flatnonzero(candidates.any(1))
    bags = {at: bag(payload[at][HEAD:]) for at in some.tolist()}
    names = np.unique(np.concatenate([own for own, _ in bags.values()])) if bags else None
    elements = {at: np.searchsorted(names, own) for at, (own, _) in bags.items()}
    sizes = np.array([bags[at][1].sum() if at in bags else 0 for at in range(len(nodes))])
    weight = np.zeros(len(names) if bags else 0, np.int64)
    links = []
    for at in some.tolist():
        others = np.flatnonzero(candidates[at] & (classes != classes[at]))
        others = others[others > at]
        if not len(others):
            continue
        weight[elements[at]] = bags[at][1]
        starts = np.cumsum([0, *(len(elements[other]) for other in others[:-1].tolist())])
        shared = np.add.reduceat(np.minimum(weight[np.concatenate([elements[other] for other in others.tolist()])],
                                            np.concatenate([bags[other][1] for other in others.tolist()])), starts)
        weight[elements[at]] = 0
        for other in others[shared / (sizes[at] + sizes[others] - shared) >= least].tolist():
            if classes[other] != classes[at]:
                links.append((at, other))
                classes[classes == classes[other]] = classes[at]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return [nodes[ends[:, 0]], nodes[ends[:, 1]]]


def _verify(links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The links (a, b, group), and whether their texts are near-duplicates."""
    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags: dict[int, tuple] = {}
        near = []
        for a, b, left, right in zip(*(batch.column(name) for name in ("a", "b", "left", "right")), strict=True):
            for node, value in ((a.as_py(), left), (b.as_py(), right)):
                if node not in bags:
                    bags[node] = bag(value.as_buffer())
            near.append(similarity(bags[a.as_py()], bags[b.as_py()]) >= least)
        return batch.select(["a", "b", "group"]).append_column("near", pa.array(near, pa.bool_()))

    pairs = links.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return map_batches(pairs, verify, "a long, b long, group long, near boolean")


def _connect(signed: DataFrame, texts: DataFrame, checked: DataFrame, least: float, folder: str) -> DataFrame:
    """Classes (node, root) by the checked links and by all candidates that could still join two classes."""
    roots = connected_components(checked.where("near"), f"{folder}/classes-0")
    failed = checked.where("not near").select("group").distinct()
    ends = checked.join(failed, "group", "left_semi").select(F.explode(F.array("a", "b")).alias("node")).distinct()
    root = F.unhex(F.lpad(F.hex(F.coalesce("root", "node")), 16, "0"))
    unsettled = stored(signed.join(ends, "node", "left_semi").join(texts, "node").join(roots, "node", "left").select(
        "node", "keys", F.concat("payload", root, "text").alias("payload")), folder, "unsettled")
    if unsettled.isEmpty():
        return roots
    links = stored(compare_in_buckets(unsettled, partial(_links_between_classes, least=least), "a long, b long", varying=True),
                   folder, "links-between-classes")
    return connected_components(roots.toDF("a", "b").union(links), f"{folder}/classes-1")


def text_node(text: str) -> Column:
    """One number for equal texts."""
    return F.xxhash64(text_bytes(text))


def group_texts(documents: DataFrame, folder: str, *, doc_id: str = "doc_id", text: str = "text",
                least: float = SIMILARITY) -> DataFrame:
    """Per row: doc_id, node (its text's number) and class_id, the smallest id among its near-duplicates."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), text_node(text).alias("node"), text_bytes(text).alias("text"))
    signed = stored(map_batches(rows, _sign_batch, "doc_id long, node long, keys array<int>, payload binary").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.first("keys").alias("keys"), F.first("payload").alias("payload")), folder, "signatures")
    links = stored(compare_in_buckets(signed.where("keys is not null"), _strongest_links, "a long, b long, group long").selectExpr(
        "least(a, b) as a", "greatest(a, b) as b", "group"), folder, "candidates")
    linked = links.select("a").union(links.select("b")).distinct().withColumnRenamed("a", "node").join(
        signed.select("node", F.col("first").alias("doc_id")), "node")
    texts = stored(rows.join(linked, ["node", "doc_id"], "left_semi").dropDuplicates(["node"]).select("node", "text"),
                   folder, "linked-texts")
    checked = stored(_verify(links, texts, least), folder, "checked")
    roots = _connect(signed, texts, checked, least, folder)
    classes = signed.select("node", "first", F.col("keys").isNotNull().alias("worded")).join(roots, "node", "left")
    classes = classes.withColumn("root", F.coalesce("root", "node"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("class_id"))
    named = classes.where("worded").join(smallest, "root").select("node", "class_id")
    return rows.select("doc_id", "node").join(named, "node", "left").select(
        "doc_id", "node", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(documents: DataFrame, folder: str) -> DataFrame:
    """The documents that have the smallest id of their class."""
    found = group_texts(documents, folder)
    extra = found.where("doc_id <> class_id").select(F.col("doc_id").alias("_doc_id"), F.col("node").alias("_node")).distinct()
    return documents.join(extra, (documents["doc_id"] == extra["_doc_id"]) & (text_node("text") == extra["_node"]), "left_anti")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document, and whether it is the one to keep."""
    found = group_texts(read_table(spark, folder, "documents"), run_root(spark, "texts"))
    return found.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
