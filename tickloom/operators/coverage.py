"""Which days a bar series should have and lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MONDAY = "1970-01-05"


def trading_days_through(day: Column, every_day: Column) -> Column:
    """Trading days up to and including ``day``, counted from a fixed Monday: Monday to
    Friday, or all days where ``every_day`` holds."""
    since = F.datediff(F.to_date(day), F.to_date(F.lit(_MONDAY)))
    weekdays = 5 * F.floor(since / 7) + F.least(F.pmod(since, F.lit(7)) + 1, F.lit(5))
    return F.when(every_day, since + 1).otherwise(weekdays).cast("long")


def coverage(instruments: DataFrame, bars: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per instrument (symbol, market, delisted_on, source_symbol) with the span
    of its ``bars`` (symbol, ts) and the trading days it lacks.

    Crypto pairs trade every day, others from Monday to Friday; holidays are not known.
    A weekend does not end a run of missing days, nor does a stray bar on it.
    Without bars the count is 0 and all that follows NULL."""
    rows = instruments.join(bars.select(F.col("symbol").alias("source_symbol"), "ts"), "source_symbol", "left")
    every_day = F.coalesce(F.col("market") == "CRYPTO", F.lit(False))
    trades = every_day | (F.weekday("ts") < 5)
    spans = rows.groupBy("symbol", "market", "source_symbol", "delisted_on").agg(
        F.count("ts").alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.collect_set(F.when(trades, trading_days_through(F.col("ts"), every_day))).alias("days"),
    )
    before, last = trading_days_through(F.date_sub("first_ts", 1), every_day), trading_days_through(F.col("last_ts"), every_day)
    edges = F.concat(F.array(before), F.array_sort("days"), F.array(last + 1))
    gaps = F.zip_with(F.slice(edges, 2, F.size("days") + 1), F.slice(edges, 1, F.size("days") + 1), lambda later, earlier: later - earlier - 1)
    end = F.least(F.to_date(F.lit(as_of.date().isoformat())), F.date_sub("delisted_on", 1))
    some = F.col("n_bars") > 0
    return spans.select(
        "symbol", "market", "source_symbol", "n_bars", "first_ts", "last_ts",
        F.when(some, last - before - F.size("days")).cast("long").alias("missing_days"),
        F.when(some, F.array_max(gaps)).cast("long").alias("longest_gap"),
        F.when(some, F.greatest(trading_days_through(end, every_day) - last, F.lit(0))).cast("long").alias("days_behind"),
    )
