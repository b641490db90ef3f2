"""Bar tables: landing, resampling, calendars, scans and feed quality."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import nan_to_null
from tickloom.operators import clean, resample
from tickloom.operators.scan import newest_rows
from tickloom.operators.symbols import distinct_periods
from tickloom.plans import inputs
from tickloom.plans.storage import new_table_dir
from tickloom.sources.catalog import save_bucketed
from tickloom.sources.feed import DAILY_COLUMNS, DAILY_VALUES, complete_bars, daily_bars as land_daily
from tickloom.sources.schemas import BAR_FEED, DAILY_BARS, OHLCV
from tickloom.sources.sinks import read_partitioned, replace_partition, write_partitioned

BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume")


def store_daily_bars(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Land the vendor's daily bars into a Parquet table partitioned by
    symbol and return the stored table."""
    write_partitioned(inputs.daily(spark, tables_dir), path, "symbol")
    return read_partitioned(spark, path, DAILY_BARS)


def store_bucketed_bars(spark: SparkSession, tables_dir: str, table: str, buckets: int) -> DataFrame:
    """Land the complete daily bars once as catalog table ``table``, dealt by symbol into
    ``buckets`` files: indicators over it need neither landing nor a shuffle."""
    return save_bucketed(inputs.complete(spark, tables_dir), table, buckets)


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars keyed by (symbol, ts), first delivery of each bar kept."""
    return store_daily_bars(spark, tables_dir, new_table_dir(spark, tables_dir, "daily_bars"))


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday-to-Sunday OHLCV bars labelled by the Sunday."""
    return resample.weekly(inputs.daily(spark, tables_dir))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month OHLCV bars labelled by the month's last day."""
    return resample.monthly(inputs.daily(spark, tables_dir))


def hot_pair_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars of the 24/7 pair resampled into calendar-day bars."""
    return resample.calendar_days(inputs.minutes(spark, tables_dir))


def clean_calendar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol on a Monday-to-Friday grid with gaps filled."""
    return clean.business_day_calendar(inputs.daily(spark, tables_dir))


def range_scan(daily: DataFrame, symbols: DataFrame | Sequence[str], start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Bars of the given symbols with ``start <= ts < end``.  The time bounds
    are on the grouping key of the landing aggregate, so they are pushed to
    the Parquet scan; a symbol table is applied as a semi join."""
    rows = daily.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    if isinstance(symbols, DataFrame):
        return rows.join(symbols.select("symbol").distinct(), "symbol", "left_semi").select(*DAILY_COLUMNS)
    return rows.where(F.col("symbol").isin(list(symbols))).select(*DAILY_COLUMNS)


def bars_range_scan(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None = None,
                    start: dt.datetime = dt.datetime(2024, 1, 1), end: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Stored daily bars of chosen symbols (default: all US instruments) in [start, end)."""
    chosen = symbols
    if chosen is None:
        chosen = inputs.table(spark, tables_dir, "instruments").where(F.col("market") == "US").select("symbol")
    return range_scan(inputs.daily(spark, tables_dir), chosen, start, end)


def lookback_scan(daily: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Bars from ``as_of - days`` to ``as_of``, both inclusive; the wall
    clock is never read."""
    start = as_of - dt.timedelta(days=days)
    return daily.where((F.col("ts") >= F.lit(start)) & (F.col("ts") <= F.lit(as_of)))


def bars_lookback_scan(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 12, 31),
                       days: int = 100) -> DataFrame:
    """The trailing window of daily bars ending at an explicit as-of date."""
    return lookback_scan(inputs.daily(spark, tables_dir), as_of, days).select(*DAILY_COLUMNS)


def most_bars_symbol(daily: DataFrame) -> DataFrame:
    """One-row frame: the symbol with the most daily bars, ties by symbol."""
    counts = daily.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("symbol")).limit(1).select("symbol")


def replace_symbol_rows(spark: SparkSession, tables_dir: str, symbol: str | None = None,
                        batch_size: int = 100) -> DataFrame:
    """Store all daily bars, then replace one symbol's partition (default:
    the symbol with the most bars) with its newest ``batch_size`` bars and
    return the stored table.  Other symbols' partitions are not touched."""
    path = new_table_dir(spark, tables_dir, "bar_store")
    daily = inputs.daily(spark, tables_dir)
    write_partitioned(daily, path, "symbol")
    if symbol:
        chosen = daily.where(F.col("symbol") == F.lit(symbol))
    else:
        chosen = daily.join(most_bars_symbol(daily), "symbol", "left_semi")
    batch = newest_rows(chosen, batch_size).drop("recency").select(*DAILY_COLUMNS)
    replace_partition(batch, path, "symbol")
    return read_partitioned(spark, path, DAILY_BARS)


def latest_bars_tail(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Each symbol's ``n`` most recent complete bars, newest first."""
    rows = newest_rows(inputs.complete(spark, tables_dir), n)
    return rows.select("symbol", F.col("recency").cast("int"), "ts", "open", "high", "low", "close", "volume")


def eligible_symbols(spark: SparkSession, tables_dir: str, min_bars: int = 50) -> DataFrame:
    """Symbols with at least ``min_bars`` complete bars, with their span."""
    agg = inputs.complete(spark, tables_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return agg.where(F.col("n_bars") >= min_bars)


def periods_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar years and weekdays (Monday = 0) that daily bars exist for."""
    daily = inputs.daily(spark, tables_dir)
    found = [distinct_periods(daily, kind).select(F.lit(kind).alias("period"), F.col(kind).alias("value")) for kind in ("year", "weekday")]
    return found[0].unionByName(found[1])


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and missing (NULL, or NaN for doubles) count per column of
    the landed feed, every delivery counted."""
    feed = inputs.table(spark, tables_dir, "bar_feed")
    doubles = {f.name for f in BAR_FEED.fields if f.dataType.typeName() == "double"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in BAR_FEED.fieldNames():
        missing = F.col(name).isNull() | (F.isnan(name) if name in doubles else F.lit(False))
        aggs.append(F.count_if(missing).alias(name))
    wide = feed.agg(*aggs)
    long = wide.unpivot(["_rows"], list(BAR_FEED.fieldNames()), "column_name", "missing_count")
    return long.select("column_name", F.col("_rows").alias("row_count"), F.col("missing_count").cast("long"))


def quality_report(feed: DataFrame, late_days: int = 2) -> DataFrame:
    """Per symbol: deliveries, bars, redeliveries, corrected bars, missing
    cells, weekend bars, late arrivals and broken price ranges of the daily
    feed (all but the first three over first deliveries)."""
    rows = feed.where(F.col("bar_interval") == "1d").select(
        "symbol", "ts", "arrival", "row_id",
        *[nan_to_null(c).alias(c) for c in DAILY_VALUES],
        # Raw values for comparing deliveries: NULL equals NULL and NaN
        # equals NaN (grouping normalises NaN), but NaN differs from NULL.
        F.struct(*[F.col(c) for c in DAILY_VALUES]).alias("_raw"),
    )
    version = F.col("_raw")
    per_bar = rows.groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(version).alias("_versions"),
        F.min(F.struct("arrival", "row_id", *DAILY_VALUES)).alias("_f"),
    )
    f = {c: F.col(f"_f.{c}") for c in ("arrival", *DAILY_VALUES)}
    missing = sum(F.when(f[c].isNull(), 1).otherwise(0) for c in OHLCV)
    prices = [f[c] for c in ("open", "high", "low", "close")]
    all_prices = prices[0].isNotNull() & prices[1].isNotNull() & prices[2].isNotNull() & prices[3].isNotNull()
    nonpositive = (prices[0] <= 0) | (prices[1] <= 0) | (prices[2] <= 0) | (prices[3] <= 0)
    bad = (all_prices & (f["high"] < f["low"])) | nonpositive
    late = f["arrival"] > F.col("ts") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    return per_bar.groupBy("symbol").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.col("_n") - 1).alias("redelivered"),
        F.count_if(F.col("_versions") > 1).alias("corrected"),
        F.sum(missing).cast("long").alias("missing_cells"),
        F.count_if(F.weekday("ts") >= 5).alias("weekend_bars"),
        F.count_if(late).alias("late"),
        F.count_if(bad).alias("bad_range"),
    )


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of the landed daily feed per symbol."""
    return quality_report(inputs.table(spark, tables_dir, "bar_feed"))


__all__ = [
    "bar_quality_report", "bars_lookback_scan", "bars_range_scan", "clean_calendar_series", "complete_bars",
    "daily_bars", "eligible_symbols", "hot_pair_daily_bars", "land_daily", "latest_bars_tail", "monthly_bars",
    "null_profile", "replace_symbol_rows", "weekly_bars",
]
