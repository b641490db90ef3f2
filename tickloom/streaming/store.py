"""Keyed tables fed by a stream.

Every micro-batch is stored in a folder of its own, so that writing one never touches
rows already stored, and a batch repeated after a crash replaces only its own rows.
Readers keep one row per key.  No key or month is gathered in one task by a write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.feed import first_delivery


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one micro-batch; an empty one leaves the schema only."""
    batch.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/batch={batch_id}")


def current_rows(table: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key of a stored table: the smallest by ``order``, or that of
    the newest batch when there is no order."""
    values = [c for c in table.columns if c not in (*keys, "batch")]
    return first_delivery(table.withColumn("_age", -F.col("batch")), keys, values, order or ("_age",))


def compact(spark: SparkSession, path: str, new_path: str, keys: Sequence[str], order: Sequence[str] = ()) -> None:
    """Copy the current rows to ``new_path`` as one batch older than all others.
    A stopped stream can go on there with its checkpoint as it is."""
    write_batch(current_rows(spark.read.parquet(path), keys, order), new_path, -1)
