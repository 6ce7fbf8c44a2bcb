"""Compare the rows that share a hash bucket, block by block, without listing their pairs.

Rows are hashed into a bucket of each of several tables. Only buckets with two
rows or more are looked at. A large bucket is cut into blocks, and each two blocks
meet in a group of their own, so that no task holds more than two blocks at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import short_batches

#: Rows of a bucket that are compared with each other at once.
BLOCK = 1024
#: A payload of varying length counts as one row for each so many bytes.
ROW_BYTES = 16_384


def compare_in_buckets(rows: DataFrame, compare: Callable[..., list[np.ndarray]], schema: str,
                       block: int = BLOCK, *, varying: bool = False) -> DataFrame:
    """Apply ``compare`` to all groups of rows (node long, keys array<int>, payload binary).

    It gets the nodes, a matrix of payload bytes and a matrix of the pairs of the
    group that no group of an earlier table holds, and returns the output columns.
    Payloads of ``varying`` length come as a list, and blocks are sized by their bytes, too.
    """
    weight = F.ceil(F.length("payload") / ROW_BYTES) if varying else F.lit(1)
    placed = rows.select("node", weight.alias("weight"), F.posexplode("keys").alias("table", "key"))
    shared = placed.groupBy("table", "key").agg(F.count("*").alias("rows"), F.sum("weight").alias("size")).where("rows > 1")
    tables = placed.join(shared, ["table", "key"]).groupBy("node").agg(
        F.collect_list(F.struct("table", "key", "size")).alias("places"))
    members = rows.join(tables, "node").select("node", "keys", "payload", F.explode("places").alias("place"))
    blocks = F.ceil(F.col("place.size") / block).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), blocks).cast("int")
    groups = members.select(
        "node", "keys", "payload", F.col("place.table").alias("table"), F.col("place.key").alias("key"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
        "node", "keys", "payload")
    border = ["table", "key", "low", "high"]
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = groups.repartition(count, *border).sortWithinPartitions(*border)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        for group in _groups(batches, border):
            table = group["table"][0].as_py()
            keys = np.stack(group["keys"].to_numpy(zero_copy_only=False))
            nodes, own = group["node"].to_numpy(), group["own"].to_numpy()
            new = _new_pairs(keys, own, table, group["low"][0] != group["high"][0])
            payload = [np.frombuffer(x, np.uint8) for x in group["payload"].to_pylist()]
            if varying:
                out = compare(nodes, payload, new)
                if len(out[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names)
                continue
            lengths = np.array([len(x) for x in payload])
            # Rows with payloads of different lengths can share a bucket by chance, but have nothing in common.
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                out = compare(nodes[at], np.stack([payload[i] for i in at]), new[np.ix_(at, at)])
                if len(out[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names)

    return short_batches(dealt).mapInArrow(compared, schema)


def _groups(batches: Iterator[pa.RecordBatch], border: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal border columns, also where a run goes on in the next batch."""
    open_rows: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(name).to_numpy() for name in border], 1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), len(values)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            key = tuple(values[start].tolist())
            if key != last and open_rows:
                yield pa.concat_tables(open_rows).combine_chunks()
                open_rows = []
            open_rows.append(pa.Table.from_batches([batch.slice(start, end - start)]))
            last = key
    if open_rows:
        yield pa.concat_tables(open_rows).combine_chunks()


def _new_pairs(keys: np.ndarray, own: np.ndarray, table: int, two_blocks: bool) -> np.ndarray:
    """Pairs that meet here for the first time: in two blocks, only rows of different ones."""
    new = own[:, None] != own if two_blocks else ~np.eye(len(own), dtype=bool)
    for earlier in keys.T[:table]:
        new &= earlier[:, None] != earlier
    return new


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(1))
        least = least[least]
        if (least == label).all():
            return label
        label = least
