"""Signals, strategy ledger, drawdowns and performance figures.

The strategy is column arithmetic over a ``(keys, ts, close, signal)`` table:
the position is the previous bar's signal, every change of position is one
trade costing a flat fee, and equity compounds the net returns.  All steps
are windows over one partitioning, followed by an aggregate on the same keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.windows import Keys, ordered, running, whole

MODEL_SYMBOL: tuple[str, ...] = ("model_name", "symbol")


def quantile_thresholds(scores: DataFrame, keys: Keys = MODEL_SYMBOL, entry_q: float = 0.65,
                        exit_q: float = 0.30) -> DataFrame:
    """Entry and exit thresholds: percentiles of each series' probabilities
    (linear interpolation, exact)."""
    return scores.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("probability", F.lit(entry_q)).alias("entry"),
        F.percentile("probability", F.lit(exit_q)).alias("exit"),
    )


def hysteresis_col(entry: Column, exit_: Column, keys: Keys, p: str = "probability") -> Column:
    """Long/flat signal that enters when p >= entry and leaves when p < exit.

    With exit <= entry the two events exclude each other, so the held state
    is the latest event so far: a running ``last`` that skips NULLs."""
    event = F.when(F.col(p) >= entry, F.lit(1)).when(F.col(p) < exit_, F.lit(0))
    return F.coalesce(F.last(event, ignorenulls=True).over(running(keys)), F.lit(0))


def hysteresis_signal(scores: DataFrame, entry: float, exit_: float, keys: Keys = MODEL_SYMBOL) -> DataFrame:
    """Fixed thresholds; ``exit_`` must not exceed ``entry``."""
    if exit_ > entry:
        raise ValueError("exit threshold must not exceed the entry threshold")
    return scores.withColumn("signal", hysteresis_col(F.lit(entry), F.lit(exit_), keys))


def hysteresis_from_quantiles(scores: DataFrame, keys: Keys = MODEL_SYMBOL, entry_q: float = 0.65,
                              exit_q: float = 0.30) -> DataFrame:
    """Thresholds from each series' own probability percentiles, then the
    signal; both in one window operator (exit_q <= entry_q keeps exit <= entry)."""
    if exit_q > entry_q:
        raise ValueError("exit quantile must not exceed the entry quantile")
    w = whole(keys)
    entry = F.percentile("probability", F.lit(entry_q)).over(w)
    exit_ = F.percentile("probability", F.lit(exit_q)).over(w)
    return scores.withColumn("signal", hysteresis_col(entry, exit_, keys))


def strategy_ledger(df: DataFrame, keys: Keys, capital: float = 10000.0, fee_rate: float = 0.001) -> DataFrame:
    """Per-bar ledger from ``(keys, ts, close, signal)`` rows."""
    w = ordered(keys)
    prev_close = F.lag("close").over(w)
    asset_return = F.when(prev_close.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("close"), prev_close) - 1)
    staged = df.withColumns(
        {
            "asset_return": asset_return,
            "position": F.coalesce(F.lag("signal").over(w), F.lit(0)).cast("int"),
        }
    )
    prev_pos = F.lag("position").over(w)
    staged = staged.withColumn(
        "trade", F.when(prev_pos.isNotNull() & (F.col("position") != prev_pos), F.lit(1)).otherwise(F.lit(0))
    )
    staged = staged.withColumns(
        {
            "cost": F.col("trade") * F.lit(fee_rate),
            "strategy_return": F.col("asset_return") * F.col("position") - F.col("trade") * F.lit(fee_rate),
        }
    )
    cum = running(keys)
    return staged.withColumns(
        {
            "equity_strategy": F.lit(capital) * F.product(1 + F.col("strategy_return")).over(cum),
            "equity_buy_hold": F.lit(capital) * F.product(1 + F.col("asset_return")).over(cum),
        }
    )


def drawdown_cols(keys: Keys) -> dict[str, Column]:
    cum = running(keys)
    out = {}
    for src, dst in (("equity_strategy", "dd_strategy"), ("equity_buy_hold", "dd_buy_hold")):
        peak = F.max(src).over(cum)
        out[dst] = F.try_divide(peak - F.col(src), peak)
    return out


def with_drawdown(ledger: DataFrame, keys: Keys) -> DataFrame:
    return ledger.withColumns(drawdown_cols(keys))


def performance_summary(ledger: DataFrame, keys: Keys, capital: float) -> DataFrame:
    """Seven figures per series from a ledger with drawdowns."""
    sr = F.col("strategy_return")
    sd = F.stddev_samp(sr)
    sharpe = (
        F.when(F.count(sr) < 2, F.lit(None).cast("double"))
        .when(sd == 0, F.lit(0.0))
        .otherwise(F.avg(sr) / sd * math.sqrt(252))
    )
    in_market = F.col("position") == 1
    return ledger.groupBy(*keys).agg(
        (F.max_by("equity_strategy", "ts") / capital - 1).alias("total_return"),
        (F.max_by("equity_buy_hold", "ts") / capital - 1).alias("buy_hold_return"),
        sharpe.alias("sharpe"),
        F.max("dd_strategy").alias("max_dd_strategy"),
        F.max("dd_buy_hold").alias("max_dd_buy_hold"),
        F.coalesce(
            F.try_divide(F.count_if(in_market & (sr > 0)).cast("double"), F.count_if(in_market).cast("double")),
            F.lit(0.0),
        ).alias("win_rate"),
        F.sum("trade").cast("long").alias("n_trades"),
    )


def portfolio(ledger: DataFrame, account: Keys = ("model_name",), capital: float = 10000.0) -> DataFrame:
    """One account spread equally over all series with a ledger row on a day, in the
    market or not, beside one that holds them all.  One row per ``account`` and day."""
    days = ledger.groupBy(*account, "ts").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count_if(F.col("position") == 1).alias("n_long"),
        F.avg("strategy_return").alias("strategy_return"),
        F.avg("asset_return").alias("buy_hold_return"),
    )
    cum = running(account)
    days = days.withColumns(
        {
            "equity_strategy": F.lit(capital) * F.product(1 + F.col("strategy_return")).over(cum),
            "equity_buy_hold": F.lit(capital) * F.product(1 + F.col("buy_hold_return")).over(cum),
        }
    )
    return days.withColumn("drawdown", drawdown_cols(account)["dd_strategy"])


def backtest(df: DataFrame, keys: Keys, capital: float = 10000.0, fee_rate: float = 0.001) -> DataFrame:
    """Ledger, drawdowns and the seven figures in one plan."""
    return performance_summary(with_drawdown(strategy_ledger(df, keys, capital, fee_rate), keys), keys, capital)


def exposure(signals: DataFrame, keys: Keys = MODEL_SYMBOL) -> DataFrame:
    return signals.groupBy(*keys).agg(
        F.count_if(F.col("signal") == 1).alias("bars_long"),
        F.count(F.lit(1)).alias("bars"),
    ).withColumn("exposure_pct", 100 * F.col("bars_long") / F.col("bars"))


def formatted_summary(figures: DataFrame, keys: Keys) -> DataFrame:
    """Performance figures as display text: returns, drawdowns and win rate
    in percent with two decimals, Sharpe with two decimals, trades with
    thousands separators."""
    pct = ("total_return", "buy_hold_return", "max_dd_strategy", "max_dd_buy_hold", "win_rate")
    return figures.select(
        *keys,
        *[F.format_string("%.2f%%", F.col(c) * 100).alias(c) for c in pct],
        F.format_number("sharpe", 2).alias("sharpe"),
        F.format_number("n_trades", 0).alias("n_trades"),
    )
