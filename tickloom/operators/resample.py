"""Resampling bars into coarser buckets (week, month, day, hour).

A bucket is a grouping key, so resampling is one hash aggregate with a
partial (map-side) stage: a hot symbol's minutes are pre-aggregated per task
before the shuffle and no bucket ever collects more than its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import all_not_null, date_start, month_end, week_ending_sunday


def _first_valid(c: str, order: str = "ts") -> Column:
    """Value of the earliest row where ``c`` is present (NULL orderings are skipped)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def _last_valid(c: str, order: str = "ts") -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def resample_ohlcv(
    bars: DataFrame,
    bucket: Column,
    keys: Sequence[str] = ("symbol",),
    last_cols: Sequence[str] = ("close",),
    count_rows_as: str | None = None,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """First open, highest high, lowest low, last value of each ``last_cols``
    and summed volume (0 when none) per bucket; NULLs are skipped.  Buckets
    where a ``required`` column comes out NULL are dropped.  The bucket label
    replaces ``ts``."""
    aggs = [
        _first_valid("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *[_last_valid(c).alias(c) for c in last_cols],
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    ]
    if count_rows_as:
        aggs.append(F.count(F.lit(1)).alias(count_rows_as))
    out = bars.withColumn("_bucket", bucket).groupBy(*keys, "_bucket").agg(*aggs)
    out = out.withColumnRenamed("_bucket", "ts")
    required = required if required is not None else ("open", "high", "low", *last_cols)
    cols = [*keys, "ts", "open", "high", "low", *last_cols, "volume"] + ([count_rows_as] if count_rows_as else [])
    ordered_cols = [*keys, "ts", "open", "high", "low", "close", *[c for c in last_cols if c != "close"], "volume"]
    ordered_cols += [count_rows_as] if count_rows_as else []
    return out.where(all_not_null(*required)).select(*[c for c in ordered_cols if c in cols])


def weekly(bars: DataFrame) -> DataFrame:
    """Monday-to-Sunday weeks labelled by the Sunday."""
    return resample_ohlcv(bars, week_ending_sunday("ts"), last_cols=("close", "adj_close"))


def monthly(bars: DataFrame) -> DataFrame:
    """Calendar months labelled by their last day."""
    return resample_ohlcv(bars, month_end("ts"), last_cols=("close", "adj_close"))


def calendar_days(minutes: DataFrame) -> DataFrame:
    """Intraday bars to calendar-day bars with the count of intraday rows."""
    return resample_ohlcv(minutes, date_start("ts"), count_rows_as="minutes")


def clock_hours(minutes: DataFrame) -> DataFrame:
    return resample_ohlcv(minutes, F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz"), count_rows_as="minutes")
