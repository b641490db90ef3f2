"""Writing and reading stored tables: partitioned Parquet with per-partition
replacement, and dated CSV reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger("tickloom")


def clustered(df: DataFrame, column: str) -> DataFrame:
    """``df`` clustered by ``column`` for a write partitioned by it.  With
    adaptive execution on, the rebalance hint writes a small partition value
    as one file and splits a skewed one over several tasks.  Without it (as
    in streaming micro-batches, where Spark turns adaptive execution off) the
    hint does not cluster rows, so a plain repartition by the column is used."""
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    return df.hint("rebalance", column) if adaptive else df.repartition(column)


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> None:
    """Write Parquet partitioned by ``partition_col``, rows clustered by that
    column (see :func:`clustered`) and sorted by time within each file.
    With ``overwrite`` only partitions present in ``df`` are replaced
    (dynamic overwrite)."""
    (
        clustered(df, partition_col)
        .sortWithinPartitions(partition_col, *[c for c in ("ts",) if c in df.columns])
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table under an explicit schema (partition values
    such as ``007`` stay strings) with columns in schema order."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


def replace_partition(batch: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions of the batch's key values and keep all others;
    an empty batch leaves the table unchanged.  Writing the same batch again
    gives the same table."""
    write_partitioned(batch, path, partition_col, mode="overwrite")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; other faults are raised."""
    try:
        spark.read.text(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def write_dated_csv(df: DataFrame, path: str, date: str, date_col: str = "report_date", order: Sequence[Column] = ()) -> None:
    """The report of one date as UTF-8 CSV with a header, in a folder of its own; a
    rerun replaces it, also when the new report has no rows.  A report is written as one file sorted by ``order`` unless
    it is large, when adaptive execution splits it over several tasks
    (see :func:`clustered`) rather than funnel it through one."""
    rows = clustered(df.withColumn(date_col, F.lit(date)), date_col)
    rows = rows.sortWithinPartitions(*order) if order else rows
    (
        rows.drop(date_col)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(f"{path}/{date_col}={date}")
    )


def read_latest_csv(spark: SparkSession, path: str, schema: StructType, date_col: str = "report_date") -> DataFrame:
    """Rows of the newest report date only.  The newest date is taken from
    the partition folders of the listed files (no report is read to find
    it), then the filter on the date prunes the scan to that folder.  Raises
    ``ValueError`` when no report is stored."""
    reports = spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").csv(path)
    prefix = f"{date_col}="
    dates = {unquote(part[len(prefix):]) for f in reports.inputFiles() for part in f.split("/") if part.startswith(prefix)}
    if not dates:
        raise ValueError(f"no report under {path}")
    return reports.where(F.col(date_col) == max(dates))
