"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linefold.session import new_run_id, work_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet and read again: computed once, and of a size that Spark knows."""
    path = work_path(frame.sparkSession, name, new_run_id())
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
