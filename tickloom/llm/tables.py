"""Intermediate tables of known size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.session import fresh_run_path


def sized(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder and continue from there.  Spark knows the
    size of stored files: it sends a small table to all tasks of a join, and shuffles
    both sides when the table is large."""
    path = fresh_run_path(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
