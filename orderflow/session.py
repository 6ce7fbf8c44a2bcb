"""Session settings and the shared storage root that jobs write to."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on.

    Event times are UTC, so the session zone is UTC for rendering and minute
    truncation. Adaptive execution coalesces small shuffles and splits skewed
    join partitions at run time (a hot merchant or order must not stall one task).
    Folders are listed by a few tasks per core: by default Spark starts one task for
    each of up to 10,000 folders, which takes longer than listing small ones.
    A task reads 16 MB of files: events take up to thirty times more memory than in
    Parquet, and some steps sort all rows that a task reads. Small files count as less
    than by default, so that a task still reads as many of them.
    """
    log = logging.getLogger("orderflow")
    if not log.hasHandlers():
        # Counts after each merge are part of a job's output, so they show unless logging is set up otherwise.
        log.addHandler(logging.StreamHandler())
        log.setLevel(logging.INFO)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(4 * spark.sparkContext.defaultParallelism))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    spark.conf.set("spark.sql.files.openCostInBytes", "512k")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running session. Only a local session without one gets a
    fresh temporary folder, since a machine-local folder is not shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    root = tempfile.mkdtemp(prefix="orderflow-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_root(spark: SparkSession, label: str = "run") -> str:
    """A new folder under the checkpoint root for one job run's tables."""
    return f"{checkpoint_root(spark)}/orderflow/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """``path`` without a ``file:`` scheme, for local file access."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
