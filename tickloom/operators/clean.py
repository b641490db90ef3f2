"""Cleaning: business-day calendar with gap filling, IQR fences and clipping,
and per-series scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.enrich import fill_along_series
from tickloom.operators.windows import SYMBOL, Keys, ordered

FILLED = ("open", "high", "low", "close", "adj_close")
OHLCV = ("open", "high", "low", "close", "volume")


def business_day_calendar(daily: DataFrame, fill_cols: Sequence[str] = FILLED, volume: str = "volume",
                          keys: Keys = SYMBOL) -> DataFrame:
    """Put each series on a Monday-to-Friday grid from its first to its last
    bar and fill gaps.

    The grid is generated in place: each bar spans the dates up to the day
    before the next bar, exploded within the series' partition, so no
    calendar table is joined and no extra shuffle is needed.  Weekend bars
    bound the grid but their values are discarded before filling.  Each
    column is forward-filled on its own, leading gaps take the first value,
    and missing volume becomes 0.  Running it on its own output changes
    nothing.
    """
    w = ordered(keys)
    weekday_bar = F.weekday("ts") < 5
    values = [*fill_cols, volume]
    day = F.to_date("ts")
    until = F.coalesce(F.date_sub(F.to_date(F.lead("ts").over(w)), 1), day)
    spans = daily.select(
        *keys,
        day.alias("_day"),
        until.alias("_until"),
        *[F.when(weekday_bar, F.col(c)).alias(c) for c in values],
    )
    grid = spans.select(
        *keys, "_day", *values, F.explode(F.sequence("_day", "_until")).alias("_d")
    ).where(F.weekday("_d") < 5)
    own = F.col("_d") == F.col("_day")
    grid = grid.select(
        *keys,
        F.col("_d").cast("timestamp_ntz").alias("ts"),
        *[F.when(own, F.col(c)).alias(c) for c in values],
    )
    filled = fill_along_series(grid, fill_cols, keys)
    return filled.withColumn(volume, F.coalesce(F.col(volume), F.lit(0.0))).select(*keys, "ts", *fill_cols, volume)


def long_values(df: DataFrame, cols: Sequence[str], keys: Keys = SYMBOL) -> DataFrame:
    """Wide columns to ``(keys, column_name, value)`` rows, NULLs kept."""
    return df.unpivot(list(keys), list(cols), "column_name", "value")


def iqr_outlier_counts(df: DataFrame, cols: Sequence[str] = OHLCV, keys: Keys = SYMBOL,
                       factor: float = 1.5) -> DataFrame:
    """Per series and column: exact quartiles, fences ``q1 - f*IQR`` and
    ``q3 + f*IQR``, and the count of values strictly outside them."""
    long = long_values(df.select(*keys, *cols), cols, keys)
    w = Window.partitionBy(*keys, "column_name")
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(w)
    staged = long.withColumn("_q", q).withColumns({"q1": F.col("_q")[0], "q3": F.col("_q")[1]})
    staged = staged.withColumns(
        {
            "lower": F.col("q1") - factor * (F.col("q3") - F.col("q1")),
            "upper": F.col("q3") + factor * (F.col("q3") - F.col("q1")),
        }
    )
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    return staged.groupBy(*keys, "column_name").agg(
        F.first("q1").alias("q1"),
        F.first("q3").alias("q3"),
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
        F.count_if(outside).alias("n_outliers"),
    )


def clip_col(c: str, lower: Column, upper: Column) -> Column:
    """Clip to [lower, upper]; NULL stays NULL (``least``/``greatest`` would
    return a bound for NULL input)."""
    x = F.col(c)
    return F.when(x < lower, lower).when(x > upper, upper).otherwise(x)


def iqr_clip(df: DataFrame, cols: Sequence[str] = OHLCV, keys: Keys = SYMBOL, factor: float = 1.5) -> DataFrame:
    """Clip each column of each series to its interquartile fences.  Columns
    are clipped independently; unknown columns are skipped."""
    cols = [c for c in cols if c in df.columns]
    w = Window.partitionBy(*keys)
    staged = df.withColumns({f"_q_{c}": F.percentile(c, F.array(F.lit(0.25), F.lit(0.75))).over(w) for c in cols})
    out = {}
    for c in cols:
        q1, q3 = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        out[c] = clip_col(c, q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))
    return staged.withColumns(out).drop(*[f"_q_{c}" for c in cols])


def scale_standard(df: DataFrame, cols: Sequence[str] = OHLCV, keys: Keys = SYMBOL) -> DataFrame:
    """(x - mean) / population sd per series; a zero sd counts as 1."""
    w = Window.partitionBy(*keys)
    out = {}
    for c in cols:
        sd = F.stddev_pop(c).over(w)
        out[c] = (F.col(c) - F.avg(c).over(w)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return df.withColumns(out)


def scale_minmax(df: DataFrame, cols: Sequence[str] = OHLCV, keys: Keys = SYMBOL) -> DataFrame:
    """(x - min) / (max - min) per series; 0 when max equals min."""
    w = Window.partitionBy(*keys)
    out = {}
    for c in cols:
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        out[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
            (F.col(c) - lo) / (hi - lo)
        )
    return df.withColumns(out)


def scale_robust(df: DataFrame, cols: Sequence[str] = OHLCV, keys: Keys = SYMBOL) -> DataFrame:
    """(x - median) / (q3 - q1) per series; a zero range counts as 1."""
    w = Window.partitionBy(*keys)
    staged = df.withColumns(
        {f"_q_{c}": F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w) for c in cols}
    )
    out = {}
    for c in cols:
        q = F.col(f"_q_{c}")
        iqr = q[2] - q[0]
        out[c] = (F.col(c) - q[1]) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    return staged.withColumns(out).drop(*[f"_q_{c}" for c in cols])


def fit_minmax(df: DataFrame, cols: Sequence[str], keys: Keys = SYMBOL) -> DataFrame:
    """Fitted min-max parameters: one row per series and column."""
    long = long_values(df.select(*keys, *cols), cols, keys)
    return long.groupBy(*keys, "column_name").agg(F.min("value").alias("min"), F.max("value").alias("max"))


def apply_minmax(df: DataFrame, params: DataFrame, cols: Sequence[str], keys: Keys = SYMBOL,
                 suffix: str = "_scaled") -> DataFrame:
    """Scale with stored parameters (values may leave [0, 1]); series without
    parameters get NULL.  Parameters are pivoted to one row per series first,
    so the join is on the series key alone."""
    wide = params.groupBy(*keys).agg(
        *[F.first(F.when(F.col("column_name") == c, F.col("min")), ignorenulls=True).alias(f"_min_{c}") for c in cols],
        *[F.first(F.when(F.col("column_name") == c, F.col("max")), ignorenulls=True).alias(f"_max_{c}") for c in cols],
    )
    joined = df.join(wide, list(keys), "left")
    out = {}
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        out[c + suffix] = F.when(lo.isNull() | hi.isNull() | F.col(c).isNull(), F.lit(None).cast("double")).when(
            hi == lo, F.lit(0.0)
        ).otherwise((F.col(c) - lo) / (hi - lo))
    return joined.withColumns(out).drop(*[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])
