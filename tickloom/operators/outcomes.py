"""What became of past trade plans: did the price reach the target or the stop first?

The bars that follow a plan are not walked one by one, nor joined to it.  Within a
symbol, a table holds the lowest low and highest high of every run of 1, 2, 4, ... bars,
and all plans skip forward together by the longest runs that touch neither level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.recurrences import atr as average_true_range

#: A score from here on is bullish and makes a plan.
BULLISH = 0.42
PLAN_COLUMNS = (
    "score_id long, model_name string, symbol string, ts timestamp_ntz, close double, stop double, target double, "
    "outcome string, exit_ts timestamp_ntz, bars_held long, return_pct double"
)


def first_touch(low: np.ndarray, high: np.ndarray, start: np.ndarray, stop: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each plan the first bar from ``start`` on with ``low <= stop`` or
    ``high >= target``; the number of bars when there is none."""
    lows, highs = [low], [high]
    while (run := 2 ** (len(lows) - 1)) * 2 <= len(low):
        lows.append(np.minimum(lows[-1][:-run], lows[-1][run:]))
        highs.append(np.maximum(highs[-1][:-run], highs[-1][run:]))
    at = start.copy()
    for level in reversed(range(len(lows))):
        fits = np.flatnonzero(at + 2**level <= len(low))
        clear = fits[(lows[level][at[fits]] > stop[fits]) & (highs[level][at[fits]] < target[fits])]
        at[clear] += 2**level
    return at


def _symbol_outcomes(scores: pd.DataFrame, bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.sort_values("ts").reset_index(drop=True)
    low, high, close = (bars[c].to_numpy(dtype="float64") for c in ("low", "high", "close"))
    bars = pd.DataFrame({"ts": bars["ts"], "close": close, "_atr": average_true_range(high, low, close), "_at": np.arange(len(bars))})
    plans = scores.merge(bars[(bars["close"] > 0) & (bars["_atr"] > 0)], on="ts")
    plans["stop"], plans["target"] = plans["close"] - 1.5 * plans["_atr"], plans["close"] + 3 * plans["_atr"]
    stop, target, at = plans["stop"].to_numpy(), plans["target"].to_numpy(), plans["_at"].to_numpy()
    end = first_touch(low, high, at + 1, stop, target)
    ended = end < len(low)
    last = np.minimum(end, len(low) - 1)
    stopped = ended & (low[last] <= stop)
    level = np.where(stopped, stop, np.where(ended, target, close[last]))
    plans["outcome"] = np.where(stopped, "stop", np.where(ended, "target", "open"))
    plans["exit_ts"] = bars["ts"].take(last).where(ended).to_numpy()
    plans["bars_held"] = last - at
    plans["return_pct"] = (level - plans["close"]) / plans["close"] * 100
    return plans.drop(columns=["_atr", "_at"])


def plan_outcomes(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per bullish score with a bar of its day: stop 1.5 and target 3 average
    true ranges away, which was reached first and when, and the return.  A bar that
    reaches both counts as stopped.  A plan that no bar ends is open at the last close.

    ``scores`` has (score_id, model_name, symbol, ts, probability) and ``bars`` complete
    bars (symbol, ts, high, low, close).  A symbol's series meet in one task, which its
    calendar bounds."""
    bullish = scores.where(F.col("probability") >= BULLISH).select("score_id", "model_name", "symbol", "ts")
    names = [field.split()[0] for field in PLAN_COLUMNS.split(", ")]

    def outcomes(plans: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
        if plans.empty or series.empty:
            return pd.DataFrame(columns=names)
        return _symbol_outcomes(plans, series)[names]

    return bullish.groupBy("symbol").cogroup(bars.groupBy("symbol")).applyInPandas(outcomes, PLAN_COLUMNS)
