"""Shared inputs of the jobs: landed tables and the derived bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.features import feature_table
from tickloom.sources.feed import complete_bars, daily_bars, minute_bars
from tickloom.sources.macro import macro_panel
from tickloom.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars: first delivery per (symbol, ts), nulls kept."""
    return daily_bars(table(spark, tables_dir, "bar_feed"))


def complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete daily bars: open, high, low, close and volume all present."""
    return complete_bars(daily(spark, tables_dir))


def minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minute_bars(table(spark, tables_dir, "bar_feed"))


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return macro_panel(table(spark, tables_dir, "macro_series"))


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model feature table over each symbol's full complete history."""
    return feature_table(complete(spark, tables_dir), panel(spark, tables_dir))


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "model_scores").select("model_name", "symbol", "ts", "probability")
