"""Connected components of a graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.stored import stored


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """For each node of the edges (a, b), the smallest node it is connected with: (node, root).

    Each step hangs every node's neighbours on the smallest of them, first the
    larger neighbours and then the smaller ones. Edges only get fewer or shorter,
    and in a number of steps that grows with the logarithm of a component's size
    each component is a star around its smallest node.
    """
    edges = edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct()
    edges, before, step = stored(edges, folder, "edges-0"), None, 0
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.selectExpr("a as node", "b as root").union(
                edges.selectExpr("b as node", "b as root")).distinct()
        before, step = now, step + 1
        both = edges.union(edges.selectExpr("b as a", "a as b"))
        edges = stored(_small_star(_large_star(both)), folder, f"edges-{step}")


def _large_star(both: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on its smallest neighbour or itself."""
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    hung = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hung.union(least.select("a", F.col("root").alias("b"))).distinct()
