"""Outlier fences, clipping and per-symbol scaling of daily bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import clean
from tickloom.plans import inputs
from tickloom.plans.storage import new_table_dir

OHLCV = ("open", "high", "low", "close", "volume")
SCALED_COLUMNS = ("symbol", "ts") + OHLCV


def iqr_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, fences and outlier counts per symbol and OHLCV column."""
    return clean.iqr_outlier_counts(inputs.daily(spark, tables_dir), OHLCV)


def iqr_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars with OHLCV clipped to each symbol's fences (adj_close kept)."""
    daily = inputs.daily(spark, tables_dir)
    return clean.iqr_clip(daily, OHLCV).select("symbol", "ts", *OHLCV[:4], "adj_close", "volume")


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol z-scores of OHLCV (population sd)."""
    return clean.scale_standard(inputs.daily(spark, tables_dir), OHLCV).select(*SCALED_COLUMNS)


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol min-max scaling of OHLCV to [0, 1]."""
    return clean.scale_minmax(inputs.daily(spark, tables_dir), OHLCV).select(*SCALED_COLUMNS)


def scale_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol median/IQR scaling of OHLCV."""
    return clean.scale_robust(inputs.daily(spark, tables_dir), OHLCV).select(*SCALED_COLUMNS)


def scale_fit_apply(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Fit min-max scaling of close and volume on bars before ``cutoff``,
    store the parameters as a table, and apply them to every complete bar."""
    complete = inputs.complete(spark, tables_dir)
    cols = ("close", "volume")
    params = clean.fit_minmax(complete.where(F.col("ts") < F.lit(cutoff)), cols)
    path = new_table_dir(spark, tables_dir, "minmax_scaler")
    params.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    scaled = clean.apply_minmax(complete, stored, cols)
    return scaled.select("symbol", "ts", "close_scaled", "volume_scaled")
