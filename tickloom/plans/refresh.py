"""Keeping the stored feature table up to date as bars arrive.

Each refresh finds the symbols that gained a complete bar, computes their features anew
and stores them as a version of its own, so that the files of all other symbols stay as
they are.  The list of refreshed symbols is written last: until then readers see the
table as it was, and a refresh that broke off leaves nothing behind that they read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.columns import all_not_null
from tickloom.operators.features import FEATURE_TABLE_COLUMNS, feature_table
from tickloom.plans.storage import materialize
from tickloom.sources.feed import DAILY_VALUES, daily_deliveries, first_delivery
from tickloom.sources.schemas import OHLCV
from tickloom.sources.sinks import path_exists, read_partitioned

REFRESH_COLUMNS = ("symbol", "new_bars", "first_new_ts", "rows_before", "rows_after")
_ROWS = ", ".join(["symbol string", "ts timestamp_ntz", *[f"{c} double" for c in FEATURE_TABLE_COLUMNS[2:]], "version string"])
_LOG = (
    "symbol string, new_bars long, first_new_ts timestamp_ntz, rows_before long, rows_after long, "
    "version string, taken struct<arrival: timestamp_ntz, row_id: long>"
)


def _log(spark: SparkSession, path: str) -> DataFrame:
    """Every symbol of every refresh, with the version that holds its rows and the last
    delivery taken in."""
    folder = f"{path}/refreshes"
    return spark.read.schema(_LOG).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], _LOG)


def _current(log: DataFrame) -> DataFrame:
    return log.groupBy("symbol").agg(F.max_by(F.struct("version", "rows_after"), "taken").alias("_now")).select("symbol", "_now.*")


def stored_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table kept at ``path``."""
    rows = read_partitioned(spark, f"{path}/rows", StructType.fromDDL(_ROWS))
    return rows.join(_current(_log(spark, path)), ["symbol", "version"], "left_semi").select(*FEATURE_TABLE_COLUMNS)


def refresh_features(feed: DataFrame, panel: DataFrame, path: str) -> DataFrame:
    """Bring the feature table at ``path`` up to date with ``feed``, the landed bars, and
    return one row per symbol that gained a complete bar: REFRESH_COLUMNS.

    The first call builds the table.  Late bars count too, and change later rows.  A bar
    delivered again changes nothing, since its first delivery counts."""
    spark = feed.sparkSession
    log = materialize(spark, _log(spark, path))
    deliveries, delivery = daily_deliveries(feed), F.struct("arrival", "row_id")
    is_new = F.coalesce(delivery > log.agg(F.max("taken")).scalar(), F.lit(True))
    touched = deliveries.where(is_new).select("symbol").distinct()
    bars = first_delivery(deliveries.join(touched, "symbol", "left_semi"), ("symbol", "ts"), ("arrival", "row_id", *DAILY_VALUES))
    bars = materialize(spark, bars.where(all_not_null(*OHLCV)))
    gained = bars.where(is_new).groupBy("symbol").agg(F.count(F.lit(1)).alias("new_bars"), F.min("ts").alias("first_new_ts"))
    gained = materialize(spark, gained)
    if gained.isEmpty():
        return spark.createDataFrame([], _LOG).select(*REFRESH_COLUMNS)
    version = uuid.uuid4().hex
    rows = feature_table(bars.join(gained, "symbol", "left_semi"), panel).sortWithinPartitions("symbol", "ts")
    rows.write.parquet(f"{path}/rows/version={version}")
    after = spark.read.schema("symbol string").parquet(f"{path}/rows/version={version}").groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_after"))
    before = _current(log).select("symbol", F.col("rows_after").alias("rows_before"))
    report = gained.join(before, "symbol", "left").join(after, "symbol", "left").na.fill(0, ["rows_before", "rows_after"])
    newest = deliveries.agg(F.max(delivery)).scalar()
    report = materialize(spark, report.select(*REFRESH_COLUMNS, F.lit(version).alias("version"), newest.alias("taken")))
    # One file, so that readers see all of the refresh or nothing.
    report.coalesce(1).write.mode("append").parquet(f"{path}/refreshes")
    return report.select(*REFRESH_COLUMNS)
