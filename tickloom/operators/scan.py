"""Latest-row views, trade plans, recommendations and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.windows import SYMBOL, Keys


def newest_rows(df: DataFrame, n: int, keys: Keys = SYMBOL, order: str = "ts", rank_col: str = "recency") -> DataFrame:
    """Each series' ``n`` newest rows with ``recency`` 1 for the newest.
    The rank filter is planned as a per-partition group limit ahead of the
    shuffle, so only ``n`` rows per key and task are exchanged."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_row(df: DataFrame, keys: Keys = SYMBOL, order: str = "ts") -> DataFrame:
    return newest_rows(df, 1, keys, order, "_recency").drop("_recency")


def trade_levels(close: Column, a: Column) -> dict[str, Column]:
    """Buy zone close -/+ 0.2a, stop close - 1.5a, target close + 3a."""
    return {
        "zone_low": close - 0.2 * a,
        "zone_high": close + 0.2 * a,
        "stop": close - 1.5 * a,
        "target": close + 3 * a,
    }


def atr_trade_plan(latest: DataFrame) -> DataFrame:
    """Trade plan from ``(symbol, ts, close, atr, mean_range)`` rows; the
    mean range stands in when ATR is 0 or missing."""
    a = F.when(F.col("atr").isNull() | (F.col("atr") == 0), F.col("mean_range")).otherwise(F.col("atr"))
    staged = latest.withColumn("_a", a)
    close = F.col("close")
    levels = trade_levels(close, F.col("_a"))
    staged = staged.withColumns(levels)
    return staged.select(
        "symbol", "ts", "close", F.col("_a").alias("atr"), "zone_low", "zone_high", "stop", "target",
        F.try_divide((F.col("stop") - close) * 100, close).alias("stop_pct"),
        F.try_divide((F.col("target") - close) * 100, close).alias("target_pct"),
        F.when(F.col("_a") != 0, F.try_divide(F.col("target") - close, close - F.col("stop"))).alias("reward_risk"),
    )


def stance(p: Column, bullish: float = 0.42, bearish: float = 0.25) -> Column:
    return F.when(p >= bullish, F.lit("BULLISH")).when(p < bearish, F.lit("BEARISH")).otherwise(F.lit("NEUTRAL"))


def recommendation(latest: DataFrame, keep: Sequence[str] = ("model_name", "symbol", "ts", "probability", "close")) -> DataFrame:
    """Stateless call from rows with ``probability``, ``close`` and ``atr``: bullish
    reports all levels, neutral only the stop, bearish none.  ``keep`` comes first."""
    s = stance(F.col("probability"))
    levels = trade_levels(F.col("close"), F.col("atr"))
    bull = s == "BULLISH"
    return latest.select(
        *keep, s.alias("stance"),
        F.when(bull, levels["zone_low"]).alias("zone_low"),
        F.when(bull, levels["zone_high"]).alias("zone_high"),
        F.when(s != "BEARISH", levels["stop"]).alias("stop"),
        F.when(bull, levels["target"]).alias("target"),
    )


def directional_confidence(scores: DataFrame, keep: Sequence[str] = ("model_name", "symbol", "ts")) -> DataFrame:
    """Bullish above 0.5 with confidence 100p, else bearish with 100(1-p)."""
    p = F.col("probability")
    bull = p > 0.5
    return scores.select(
        *keep,
        F.when(bull, F.lit("BULLISH")).otherwise(F.lit("BEARISH")).alias("direction"),
        F.when(bull, 100 * p).otherwise(100 * (1 - p)).alias("confidence"),
    )


def with_confidence_rank(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``confidence`` (100p rounded half-even to 2 decimals) and ``rank``, its place
    in the group, ties by symbol."""
    staged = scores.withColumn("confidence", F.bround(100 * F.col("probability"), 2))
    w = Window.partitionBy(*group).orderBy(F.col("confidence").desc(), F.col("symbol"))
    return staged.withColumn("rank", F.row_number().over(w))


def rank_by_confidence(latest: DataFrame, k: int = 15, group: Sequence[str] = ("model_name",)) -> DataFrame:
    """Top ``k`` per group by confidence, ties by symbol."""
    ranked = with_confidence_rank(latest, group).where(F.col("rank") <= k)
    return ranked.select(*group, F.col("rank").cast("int"), "symbol", "ts", "confidence")


def ranking_outcomes(scores: DataFrame, returns: DataFrame, k: int = 15) -> DataFrame:
    """What followed each day's top ``k``: one row per model and day on which a pick has
    a ``next_return`` in ``returns`` (symbol, ts, next_return).

    Symbols are ranked before missing returns are left out, so that a list holds what it
    would have shown on that day."""
    day = ("model_name", "ts")
    ranked = with_confidence_rank(scores.join(returns, ["symbol", "ts"], "left"), day)
    known = (F.col("rank") <= k) & F.col("next_return").isNotNull()
    picked = F.when(known, F.col("next_return"))
    return ranked.groupBy(*day).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(picked).alias("n_picks"),
        F.avg(picked).alias("pick_return"),
        F.avg("next_return").alias("all_return"),
        F.avg((picked > 0).cast("double")).alias("hit_rate"),
    ).where(F.col("n_picks") > 0)
