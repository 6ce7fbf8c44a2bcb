"""Near-duplicate embeddings by Euclidean hashing and exact cosine checks.

Vectors are scaled to length one, projected on random directions, shifted and cut
into intervals. The intervals of several projections form a vector's bucket in a
table. Close vectors share a bucket in some table with high probability, and all
vectors that do are compared exactly, in double precision. The number of
projections grows with the logarithm of the number of vectors, so that chance
meetings stay rare at any size. The number of tables grows with it, so that close
vectors are found at any size, too.

Null vectors, zero vectors and those with missing, infinite or undefined
components link with nothing. Equal vectors are hashed once and counted.
Vectors of different lengths in one table never link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import map_batches, read_table
from orderflow.llm.bucket_blocks import compare_in_buckets, roots
from orderflow.llm.components import connected_components
from orderflow.llm.stored import stored
from orderflow.session import run_root

COSINE = 0.95
#: Width of an interval of a projection.
WIDTH = 2.0
#: Highest chance that two vectors just close enough to link share no bucket.
MISSED = 0.001
#: Chance that two unrelated vectors fall into the same interval of this width.
UNRELATED = 0.49


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, also very long and very short ones."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def same_interval(cosine: float, width: float = WIDTH) -> float:
    """Chance that two vectors of length one with this cosine fall into the same interval of a projection."""
    ratio = width / math.sqrt(max(2 - 2 * cosine, 1e-12))
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def plan_tables(vectors: int, cosine: float = COSINE) -> tuple[int, int]:
    """Projections of a table, and tables, for so many different vectors."""
    projections = max(4, math.ceil(math.log(10 * max(vectors, 1)) / -math.log(UNRELATED)))
    return projections, math.ceil(math.log(MISSED) / math.log1p(-same_interval(cosine) ** projections))


def bucket_keys(vectors: np.ndarray, projections: int, tables: int, width: float = WIDTH) -> np.ndarray:
    """A bucket of each table for each vector of length one."""
    random = np.random.default_rng(vectors.shape[1])
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    shifts = random.uniform(0, width, tables * projections)
    factors = random.integers(1, 1 << 62, projections) * 2 + 1
    cells = np.floor((vectors @ directions + shifts) / width).astype(np.int64)
    mixed = (cells.reshape(len(vectors), tables, projections) * factors).sum(2)
    return (mixed ^ mixed >> 29).astype(np.int32)


def link_vectors(table: DataFrame, folder: str, *, vec_id: str = "vec_id", vector: str = "embedding",
                 cosine: float = COSINE) -> DataFrame:
    """Per row: its id, the number of others it links with, and the smallest id it is connected with."""
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    fit = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(
        "vector", lambda x: x != 0)
    rows = rows.select("vec_id", F.when(fit, F.xxhash64("vector")).alias("node"), F.when(fit, F.col("vector")).alias("vector"))
    classes = stored(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("vector").alias("vector")), folder, "classes")
    projections, tables = plan_tables(classes.count(), cosine)
    hashed = stored(map_batches(classes, lambda batch: _hash_batch(batch, projections, tables),
                                "node long, keys array<int>, payload binary"), folder, "hashed")

    def compare(nodes: np.ndarray, payload: np.ndarray, new: np.ndarray) -> list[np.ndarray]:
        values = payload.view(np.float64)
        copies, vectors = values[:, 0], values[:, 1:]
        linked = new & (vectors @ vectors.T >= cosine)
        some = linked.any(1)
        return [nodes[some], (linked @ copies)[some].astype(np.int64), nodes[roots(linked)][some]]

    found = stored(compare_in_buckets(hashed, compare, "node long, links long, root long"), folder, "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    connected = connected_components(found.selectExpr("node as a", "root as b"), folder)
    own = rows.join(classes.select("node", "copies"), "node", "left").join(links, "node", "left").join(connected, "node", "left")
    marked = own.select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("root", "node").alias("component"))
    smallest = marked.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return marked.join(smallest, "component", "left").select(
        "vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))


def _hash_batch(batch: pa.RecordBatch, projections: int, tables: int) -> pa.RecordBatch | None:
    parts = []
    vectors = batch.column("vector").to_pylist()
    for size in {len(vector) for vector in vectors}:
        at = [i for i, vector in enumerate(vectors) if len(vector) == size]
        scaled = unit(np.array([vectors[i] for i in at]))
        copies = batch.column("copies").to_numpy()[at]
        payload = np.column_stack([copies.astype(np.float64), scaled])
        parts.append(pa.RecordBatch.from_arrays([
            batch.column("node").take(pa.array(at)), pa.array(list(bucket_keys(scaled, projections, tables) + np.int32(size)), pa.list_(pa.int32())),
            pa.array([row.tobytes() for row in payload], pa.binary())], ["node", "keys", "payload"]))
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if parts else None


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one to keep."""
    found = link_vectors(read_table(spark, folder, "embeddings"), run_root(spark, "vectors"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
