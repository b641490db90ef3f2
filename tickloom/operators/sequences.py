"""Fixed-length feature windows for sequence models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.clean import apply_minmax, fit_minmax
from tickloom.operators.windows import SYMBOL, Keys, ordered, whole

SEQUENCE_FEATURES = ("sma_20", "sma_50", "ema_20", "macd", "macd_signal", "adx", "rsi_14", "stoch_k", "roc", "atr")
#: Windows that one task takes: about 50 MB as vectors of doubles, which a fit reads in
#: every pass.
WINDOWS_A_TASK = 20_000


def fit_scaler(rows: DataFrame, features: Sequence[str] = SEQUENCE_FEATURES, keys: Keys = SYMBOL) -> DataFrame:
    """Min and max per series and feature: ``(keys, column_name, min, max)``."""
    return fit_minmax(rows, features, keys)


def scaled_features(rows: DataFrame, params: DataFrame, features: Sequence[str] = SEQUENCE_FEATURES,
                    keys: Keys = SYMBOL) -> DataFrame:
    """Rows with one ``_x`` array of scaled features (float) in feature order."""
    scaled = apply_minmax(rows, params, features, keys, suffix="__s")
    return scaled.withColumn("_x", F.array(*[F.col(f + "__s").cast("float") for f in features])).drop(
        *[f + "__s" for f in features]
    )


def sequence_windows(labelled: DataFrame, params: DataFrame, length: int = 30,
                     features: Sequence[str] = SEQUENCE_FEATURES, keys: Keys = SYMBOL) -> DataFrame:
    """One sample per row j >= length: the scaled features of rows
    j-length..j-1 (oldest first) labelled with row j's target and ts."""
    rows = scaled_features(labelled, params, features, keys)
    w = ordered(keys).rowsBetween(-length, -1)
    out = rows.withColumn("x", F.collect_list("_x").over(w))
    return out.where(F.size("x") == length).select(*keys, "ts", "x", "target")


def sequence_windows_in_sample(labelled: DataFrame, length: int = 30,
                               features: Sequence[str] = SEQUENCE_FEATURES, keys: Keys = SYMBOL) -> DataFrame:
    """As :func:`sequence_windows` with the scaler fitted on the same rows:
    min and max are whole-series window aggregates sharing the window
    operator of the sample frames, so the rows are neither joined nor
    computed twice."""
    w = whole(keys)
    scaled = []
    for f in features:
        lo, hi = F.min(f).over(w), F.max(f).over(w)
        scaled.append(F.when(hi == lo, F.lit(0.0)).otherwise((F.col(f) - lo) / (hi - lo)).cast("float"))
    rows = labelled.withColumn("_x", F.array(*scaled))
    out = rows.withColumn("x", F.collect_list("_x").over(ordered(keys).rowsBetween(-length, -1)))
    return out.where(F.size("x") == length).select(*keys, "ts", "x", "target")


def dealt_by_windows(rows: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """``rows`` dealt by series over as many tasks as their windows need.  Windows take far
    more room than the rows by whose size Spark would choose.

    Tasks take ranges of series with about as many rows each; dealt by hash, some would
    get several times the series of others, and the longest ones together."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // WINDOWS_A_TASK))
    return rows.repartitionByRange(tasks, *keys)


def latest_window(rows: DataFrame, params: DataFrame, length: int = 30,
                  features: Sequence[str] = SEQUENCE_FEATURES, keys: Keys = SYMBOL) -> DataFrame:
    """Each series' newest ``length`` rows, the newest included, scaled with
    stored parameters; series with fewer rows give none.  The newest rows are
    picked with a per-series top-k (planned as a group limit before the
    shuffle), then gathered in time order."""
    scaled = scaled_features(rows, params, features, keys)
    recency = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("ts").desc()))
    newest = scaled.withColumn("_r", recency).where(F.col("_r") <= length)
    grouped = newest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("ts").alias("ts"),
        F.sort_array(F.collect_list(F.struct("ts", "_x"))).alias("_rows"),
    )
    return grouped.where(F.col("_n") == length).select(*keys, "ts", F.col("_rows._x").alias("x"))
