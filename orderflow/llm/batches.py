"""Helpers shared by the training-data operators: reading tables and mapping text in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows in one Arrow batch. Texts run from one word to whole books, so batches are kept short.
BATCH_ROWS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """Apply a function to each Arrow batch of the frame; None leaves the batch out."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            if out is not None:
                yield out

    return short_batches(frame).mapInArrow(mapped, schema)


def short_batches(frame: DataFrame) -> DataFrame:
    """The same frame, with its session set to send Python short batches."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return frame


def number_columns(frame: DataFrame) -> DataFrame:
    """The same rows with columns named c0, c1, ..., so that helper columns can't clash with them."""
    return frame.toDF(*(f"c{at}" for at in range(len(frame.columns))))


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def id_remainder(column: str, divisor: int) -> Column:
    """Remainder of the crc32 of an id written as text; a missing id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor
