"""Bar tables kept in the session's catalog.

A table bucketed by symbol is read with its rows already dealt by symbol and sorted by
time, so that windows per symbol need no shuffle.  A table partitioned by symbol lets one
symbol's rows be replaced while all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.sinks import clustered


def save_bucketed(bars: DataFrame, table: str, buckets: int) -> DataFrame:
    """Store ``bars`` as catalog table ``table`` in ``buckets`` files by symbol.  Choose as
    many as tasks should read it; a symbol is never split."""
    bars.repartition(buckets, "symbol").write.mode("overwrite").bucketBy(buckets, "symbol").sortBy("symbol", "ts").saveAsTable(table)
    return bars.sparkSession.table(table)


def save_by_symbol(bars: DataFrame, table: str) -> DataFrame:
    """Store ``bars`` as catalog table ``table`` partitioned by symbol."""
    columns = [c for c in bars.columns if c != "symbol"]
    clustered(bars.select(*columns, "symbol"), "symbol").write.mode("overwrite").partitionBy("symbol").saveAsTable(table)
    return bars.sparkSession.table(table)


def replace_symbols(batch: DataFrame, table: str) -> DataFrame:
    """Replace the rows of all symbols in ``batch`` in a table of :func:`save_by_symbol`.
    An empty batch changes nothing."""
    spark: SparkSession = batch.sparkSession
    rows = clustered(batch.select(*spark.table(table).columns), "symbol")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    return spark.table(table)
