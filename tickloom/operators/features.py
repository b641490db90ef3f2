"""The model feature table and aligning feature frames to a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.enrich import fill_along_series, join_panel
from tickloom.operators.indicators import sma_partial_col, with_window_features
from tickloom.operators.recurrences import with_recurrences

BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume")
INDICATOR_COLUMNS = (
    "sma_20", "sma_50", "ema_20", "macd", "macd_signal", "adx", "rsi_14", "stoch_k",
    "roc", "bb_upper", "bb_lower", "atr", "obv", "cmf",
)
MACRO_COLUMNS = ("dxy", "sp500")
FEATURE_TABLE_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS + MACRO_COLUMNS
# Features of the direction model: everything but the key, prices and volume.
MODEL_FEATURES = INDICATOR_COLUMNS + MACRO_COLUMNS
# Features of the production training job: all columns but the key.
FULL_FEATURES = FEATURE_TABLE_COLUMNS[2:]


def indicator_frame(complete: DataFrame, panel: DataFrame | None) -> DataFrame:
    """Complete bars with every indicator and macro column, before dropping
    undefined rows.  One exchange and one sort on ``symbol`` serve both the
    window indicators and the recurrence pass."""
    bars = complete.select(*BAR_COLUMNS)
    if panel is not None:
        bars = join_panel(bars, panel)
    else:
        bars = bars.withColumns({c: F.lit(None).cast("double") for c in MACRO_COLUMNS})
    bars = with_window_features(bars)
    if panel is not None:
        bars = fill_along_series(bars, MACRO_COLUMNS)
    return with_recurrences(bars, ("ema_20", "macd", "macd_signal", "rsi_14", "atr", "adx"))


def feature_table(complete: DataFrame, panel: DataFrame | None, extra: Sequence[str] = ()) -> DataFrame:
    """Bars plus 14 indicators and 2 macro columns; rows with any undefined
    value (the warm-up and any interior gap) are dropped.  ``extra`` keeps
    more columns of the indicator frame (such as ``mean_range``)."""
    cols = FEATURE_TABLE_COLUMNS + tuple(extra)
    frame = indicator_frame(complete, panel)
    return frame.select(*cols).dropna(subset=list(FEATURE_TABLE_COLUMNS))


def feature_align(frame: DataFrame, features: Sequence[str], keep: Sequence[str] = ("symbol", "ts"),
                  names: Sequence[str] | None = None) -> DataFrame:
    """Select ``features`` in order.  A missing ``sma_50`` is rebuilt as the partial
    50-row mean of the frame's closes; any other missing feature is 0.0."""
    present = set(frame.columns)
    out = []
    for i, f in enumerate(features):
        alias = names[i] if names else f
        if f in present:
            out.append(F.col(f).cast("double").alias(alias))
        elif f == "sma_50" and "close" in present:
            out.append(sma_partial_col(50).alias(alias))
        else:
            out.append(F.lit(0.0).alias(alias))
    return frame.select(*keep, *out)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns, in order, except ``exclude``."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
