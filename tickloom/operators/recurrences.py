"""Indicators defined by recurrences: EMA, MACD, Wilder RSI, ATR and ADX.

Each value depends on the previous output, which no window frame expresses
exactly, so they are computed in one grouped pass per series
(``groupBy(key).applyInPandas``).  A group is one series of daily bars,
bounded by the calendar (one row per day), so it always fits a task.  Put
native windows *before* this step: then the window operator's exchange and
sort already satisfy the grouped pass and no second shuffle is planned.

Inside a group every recurrence is the first-order filter
``y(t) = (1 - alpha) * y(t-1) + alpha * x(t)``, run by pandas' compiled
exponential smoothing (``ewm(adjust=False)``) on whole columns; the only
Python per group is the handful of seeds.  The formulas follow the classic
definitions (Appel's MACD, Wilder's RSI, ATR and ADX) with the warm-up
conventions documented per function.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.operators.windows import SYMBOL

RECURRENCE_COLUMNS = (
    "ema_20",
    "macd",
    "macd_signal",
    "macd_line",
    "macd_line_signal",
    "rsi_14",
    "atr",
    "adx",
)


def _smooth(x: np.ndarray, alpha: float) -> np.ndarray:
    """y(0) = x(0); y(t) = (1 - alpha) * y(t-1) + alpha * x(t), vectorised."""
    if len(x) == 0:
        return np.empty(0, dtype="float64")
    return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _mean(x: np.ndarray) -> float:
    """Mean summed left to right, as a seed of a Wilder average."""
    return sum(x.tolist()) / len(x)


def ewm(xs: Sequence[float], alpha: float, start: int = 0) -> np.ndarray:
    """y(start) = x(start); y(t) = (1 - alpha) * y(t-1) + alpha * x(t);
    NaN before ``start``."""
    x = np.asarray(xs, dtype="float64")
    out = np.full(len(x), np.nan)
    if len(x) > start:
        out[start:] = _smooth(x[start:], alpha)
    return out


def span_alpha(n: int) -> float:
    return 2 / (n + 1)


def _hide(y: np.ndarray, before: int) -> np.ndarray:
    y = y.copy()
    y[: min(before, len(y))] = np.nan
    return y


def ema(close: Sequence[float], n: int = 20) -> np.ndarray:
    """EMA of span n from t=0, hidden (NULL) for t < n - 1."""
    return _hide(ewm(close, span_alpha(n)), n - 1)


def macd_line(close: Sequence[float]) -> np.ndarray:
    return ewm(close, span_alpha(12)) - ewm(close, span_alpha(26))


def macd_masked(close: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """MACD line from t=25 and its span-9 signal seeded at t=25, shown from t=33."""
    line = macd_line(close)
    signal = ewm(line, span_alpha(9), start=25)
    return _hide(line, 25), _hide(signal, 33)


def macd_unmasked(close: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """MACD line and span-9 signal, both from t=0 with no warm-up."""
    line = macd_line(close)
    return line, ewm(line, span_alpha(9))


def rsi_wilder(close: Sequence[float], n: int = 14) -> np.ndarray:
    """Gains and losses (0 at t=0) smoothed by y = ((n-1)/n) y + x/n from t=0;
    100 where the smoothed loss is 0; NULL for t < n - 1."""
    c = np.asarray(close, dtype="float64")
    change = np.diff(c, prepend=c[:1]) if len(c) else c
    g = ewm(np.where(change > 0, change, 0.0), 1 / n)
    lo = ewm(np.where(change < 0, -change, 0.0), 1 / n)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(lo == 0, 100.0, 100 - 100 / (1 + g / lo))
    return _hide(rsi, n - 1)


def true_range(high: Sequence[float], low: Sequence[float], close: Sequence[float]) -> np.ndarray:
    """high - low on the first bar, then the widest of high - low and the
    gaps of high and low to the previous close."""
    h, lo, c = (np.asarray(v, dtype="float64") for v in (high, low, close))
    tr = h - lo
    if len(c) > 1:
        prev = c[:-1]
        tr[1:] = np.maximum(tr[1:], np.maximum(np.abs(h[1:] - prev), np.abs(lo[1:] - prev)))
    return tr


def _wilder_from(x: np.ndarray, seed: float, n: int) -> np.ndarray:
    """Wilder average seeded with ``seed`` and continued over ``x``."""
    return _smooth(np.concatenate(([seed], x)), 1 / n)


def atr(high, low, close, n: int = 14) -> np.ndarray:
    """Seed: mean true range of t=0..n-1 at t=n-1; then (13*prev + TR)/14.
    Rows before the seed are 0."""
    tr = true_range(high, low, close)
    out = np.zeros(len(tr))
    if len(tr) >= n:
        out[n - 1 :] = _wilder_from(tr[n:], _mean(tr[:n]), n)
    return out


def adx(high, low, close, n: int = 14) -> np.ndarray:
    """Wilder's ADX: TR and directional movements from t=1, summed over
    t=1..n at t=n, then S = S - S/n + x; DX from the smoothed DIs; ADX at
    t=2n-1 is the mean DX of t=n..2n-1, then (13*prev + DX)/14.  Rows before
    that are 0.  A Wilder sum is n times a Wilder average and the DIs are
    ratios of two such sums, so the averages are used directly."""
    h, lo = np.asarray(high, dtype="float64"), np.asarray(low, dtype="float64")
    size = len(h)
    out = np.zeros(size)
    if size < 2 * n:
        return out
    tr = true_range(h, lo, close)
    up = np.concatenate(([0.0], h[1:] - h[:-1]))
    dn = np.concatenate(([0.0], lo[:-1] - lo[1:]))
    pdm = np.where((up > dn) & (up > 0), up, 0.0)
    mdm = np.where((dn > up) & (dn > 0), dn, 0.0)
    s_tr, s_p, s_m = (_wilder_from(x[n + 1 :], _mean(x[1 : n + 1]), n) for x in (tr, pdm, mdm))
    with np.errstate(divide="ignore", invalid="ignore"):
        di_p = np.where(s_tr != 0, 100 * s_p / s_tr, 0.0)
        di_m = np.where(s_tr != 0, 100 * s_m / s_tr, 0.0)
        total = di_p + di_m
        dx = np.where(total != 0, 100 * np.abs(di_p - di_m) / total, 0.0)
    seed_at = 2 * n - 1
    out[seed_at:] = _wilder_from(dx[n:], _mean(dx[:n]), n)
    return out


def compute_recurrences(pdf: pd.DataFrame, wanted: Sequence[str], order: str = "ts") -> pd.DataFrame:
    """Add the ``wanted`` recurrence columns to one series (any row order)."""
    pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
    close = pdf["close"].astype(float).tolist()
    need_hl = any(c in wanted for c in ("atr", "adx"))
    high = pdf["high"].astype(float).tolist() if need_hl else []
    low = pdf["low"].astype(float).tolist() if need_hl else []
    cols: dict[str, list] = {}
    if "ema_20" in wanted:
        cols["ema_20"] = ema(close, 20)
    if "macd" in wanted or "macd_signal" in wanted:
        cols["macd"], cols["macd_signal"] = macd_masked(close)
    if "macd_line" in wanted or "macd_line_signal" in wanted:
        cols["macd_line"], cols["macd_line_signal"] = macd_unmasked(close)
    if "rsi_14" in wanted:
        cols["rsi_14"] = rsi_wilder(close, 14)
    if "atr" in wanted:
        cols["atr"] = atr(high, low, close, 14)
    if "adx" in wanted:
        cols["adx"] = adx(high, low, close, 14)
    for name in wanted:
        pdf[name] = pd.Series(cols[name], dtype="float64")
    return pdf


def with_recurrences(
    df: DataFrame,
    wanted: Sequence[str] = ("ema_20", "macd", "macd_signal", "rsi_14", "atr", "adx"),
    keys: Sequence[str] = SYMBOL,
    order: str = "ts",
) -> DataFrame:
    """Add recurrence indicators per series.  ``df`` must hold complete bars
    (no NULL close, high or low) with unique ``(keys, order)``.  Other columns
    pass through unchanged; select only what is needed before calling."""
    wanted = tuple(wanted)
    unknown = [w for w in wanted if w not in RECURRENCE_COLUMNS]
    if unknown:
        raise ValueError(f"unknown recurrence columns {unknown}")
    schema = StructType(
        [f for f in df.schema.fields if f.name not in wanted]
        + [StructField(w, DoubleType(), True) for w in wanted]
    )
    names = schema.fieldNames()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        return compute_recurrences(pdf, wanted, order)[names]

    return df.groupBy(*keys).applyInPandas(per_series, schema)
