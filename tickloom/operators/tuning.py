"""Choosing the entry and exit percentiles of the hysteresis strategy per series.

The earlier part of a series chooses, the later part tests the choice.  All candidates of
a series are run together: one row of a matrix for each, one column for each bar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ENTRY_PERCENT = tuple(range(50, 95, 5))
EXIT_PERCENT = tuple(range(10, 55, 5))
DEFAULT = (65, 30)
_COLUMNS = (
    "model_name string, symbol string, entry_pct int, exit_pct int, entry double, exit double, "
    "tune_return double, test_return double, default_return double, hold_return double"
)


def strategy_returns(probability: np.ndarray, close: np.ndarray, entry: np.ndarray, exit_: np.ndarray, fee_rate: float = 0.001) -> np.ndarray:
    """Total return of the strategy for each pair of thresholds, starting flat: held from
    the bar after ``probability >= entry`` to the bar after ``probability < exit``."""
    events = np.where(probability >= entry[:, None], 1, np.where(probability < exit_[:, None], -1, 0))
    latest = np.maximum.accumulate(np.where(events != 0, np.arange(len(close)), 0), axis=1)
    signal = np.take_along_axis(events, latest, axis=1) == 1
    position = np.concatenate([np.zeros((len(entry), 1)), signal[:, :-1]], axis=1)
    trades = np.abs(np.diff(position, axis=1, prepend=0))
    change = np.concatenate([[0.0], close[1:] / close[:-1] - 1])
    return np.prod(1 + change * position - trades * fee_rate, axis=1) - 1


def tuned_thresholds(rows: DataFrame, fee_rate: float = 0.001) -> DataFrame:
    """One row per series of ``rows`` (model_name, symbol, ts, probability, close): the
    percentiles with the highest return over its first four fifths, and what they, the
    default ones and holding gave over the rest.  Returns that agree in six decimals
    tie; the smaller entry, then the smaller exit percentile wins.  A series without rows
    in both parts gives none."""
    names = [field.split()[0] for field in _COLUMNS.split(", ")]
    pairs = [(a, b) for a in ENTRY_PERCENT for b in EXIT_PERCENT if b < a]

    def tune(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("ts")
        cut = 4 * len(series) // 5
        if not cut:
            return pd.DataFrame(columns=names)
        p, close = series["probability"].to_numpy(), series["close"].to_numpy()
        entry, exit_ = (np.round(np.quantile(p[:cut], [pair[i] / 100 for pair in pairs]), 6) for i in (0, 1))
        tune_return = strategy_returns(p[:cut], close[:cut], entry, exit_, fee_rate)
        test_return = strategy_returns(p[cut:], close[cut:], entry, exit_, fee_rate)
        best = int(np.argmax(np.round(tune_return, 6)))
        found = (*pairs[best], entry[best], exit_[best], tune_return[best], test_return[best], test_return[pairs.index(DEFAULT)], close[-1] / close[cut] - 1)
        return pd.DataFrame([(series["model_name"].iloc[0], series["symbol"].iloc[0], *found)], columns=names)

    return rows.groupBy("model_name", "symbol").applyInPandas(tune, _COLUMNS)
