"""Intermediate tables in the shared folder, so that a lost executor costs only its own tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the frame as a table of the run's folder and read it back."""
    path = f"{folder}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
