"""Technical indicators expressible as window aggregates (no recursion).

Each function takes complete bars (``symbol, ts, open, high, low, close,
volume``) and returns them with the indicator columns added.  All windows
share one partitioning and ordering, so a chain of them plans as one
exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.windows import SYMBOL, Keys, ordered, running, trailing, when_full


def prev(c: str, n: int = 1, keys: Keys = SYMBOL) -> Column:
    return F.lag(c, n).over(ordered(keys))


def log_return_col(keys: Keys = SYMBOL) -> Column:
    """ln(close / previous close); NULL at t=0 or when either close is <= 0."""
    p = prev("close", 1, keys)
    c = F.col("close")
    return F.when((c > 0) & (p > 0), F.log(c / p))


def simple_return_col(keys: Keys = SYMBOL) -> Column:
    """close / previous close - 1; 0 at t=0; NULL when the previous close is 0."""
    p = prev("close", 1, keys)
    return F.when(p.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("close"), p) - 1)


def pct_change_col(period: int, keys: Keys = SYMBOL) -> Column:
    """(close - close[t-period]) / close[t-period] * 100; NULL for t < period
    or when that earlier close is 0."""
    p = prev("close", period, keys)
    return F.try_divide(F.col("close") - p, p) * 100


def sma_col(n: int, c: str = "close", keys: Keys = SYMBOL) -> Column:
    return when_full(n, F.avg(c).over(trailing(n, keys)), keys)


def sma_partial_col(n: int = 50, c: str = "close", keys: Keys = SYMBOL) -> Column:
    """Mean over whatever of the last ``n`` rows exist; never NULL."""
    return F.avg(c).over(trailing(n, keys))


def bollinger_cols(n: int = 20, k: float = 2.0, keys: Keys = SYMBOL) -> tuple[Column, Column]:
    w = trailing(n, keys)
    m = F.avg("close").over(w)
    s = F.stddev_pop("close").over(w)
    return when_full(n, m + k * s, keys), when_full(n, m - k * s, keys)


def stochastic_k_col(n: int = 14, keys: Keys = SYMBOL) -> Column:
    w = trailing(n, keys)
    lo = F.min("low").over(w)
    hi = F.max("high").over(w)
    return when_full(n, 100 * F.try_divide(F.col("close") - lo, hi - lo), keys)


def obv_col(keys: Keys = SYMBOL) -> Column:
    """Running sum of volume, negative when close fell below the previous close."""
    signed = F.when(F.col("close") < prev("close", 1, keys), -F.col("volume")).otherwise(F.col("volume"))
    return F.sum(signed).over(running(keys))


def cmf_col(n: int = 20, keys: Keys = SYMBOL) -> Column:
    h, lo, c, v = F.col("high"), F.col("low"), F.col("close"), F.col("volume")
    mult = F.when(h == lo, F.lit(0.0)).otherwise(((c - lo) - (h - c)) / (h - lo))
    w = trailing(n, keys)
    return when_full(n, F.try_divide(F.sum(mult * v).over(w), F.sum(v).over(w)), keys)


def mean_range_col(n: int = 14, keys: Keys = SYMBOL) -> Column:
    return when_full(n, F.avg(F.col("high") - F.col("low")).over(trailing(n, keys)), keys)


def rsi_simple_col(n: int = 14, keys: Keys = SYMBOL) -> Column:
    """RSI from plain rolling means of gains and losses (both 0 at t=0)."""
    change = F.col("close") - prev("close", 1, keys)
    gain = F.coalesce(F.greatest(change, F.lit(0.0)), F.lit(0.0))
    loss = F.coalesce(F.greatest(-change, F.lit(0.0)), F.lit(0.0))
    w = trailing(n, keys)
    g = F.avg(gain).over(w)
    lo = F.avg(loss).over(w)
    rsi = (
        F.when((lo == 0) & (g > 0), F.lit(100.0))
        .when((lo == 0) & (g == 0), F.lit(None).cast("double"))
        .otherwise(100 - 100 / (1 + g / lo))
    )
    return when_full(n, rsi, keys)


def with_sma(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    return bars.withColumns({"sma_20": sma_col(20, keys=keys), "sma_50": sma_col(50, keys=keys)})


def with_window_features(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """The non-recursive model features: SMA 20/50, %K, ROC 10, Bollinger
    bands, OBV, CMF, plus the 14-bar mean range (ATR's stand-in)."""
    upper, lower = bollinger_cols(20, 2.0, keys)
    return bars.withColumns(
        {
            "sma_20": sma_col(20, keys=keys),
            "sma_50": sma_col(50, keys=keys),
            "stoch_k": stochastic_k_col(14, keys),
            "roc": pct_change_col(10, keys),
            "bb_upper": upper,
            "bb_lower": lower,
            "obv": obv_col(keys),
            "cmf": cmf_col(20, keys),
            "mean_range": mean_range_col(14, keys),
        }
    )
