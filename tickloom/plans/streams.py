"""Streaming jobs run to completion over a table folder.

Each call starts a fresh run (new checkpoint and target under the shared
checkpoint folder), processes every file available now, and returns the
target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.storage import run_dir
from tickloom.streaming import jobs

FEED = "bar_feed.parquet"
SCORES = "model_scores.parquet"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_daily_bars_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed read as a stream and merged into a keyed daily bar table."""
    run = run_dir(spark, "daily_bars_upsert")
    _await(jobs.start_daily_bars_upsert(spark, tables_dir, f"{run}/target", f"{run}/checkpoint", pattern=FEED))
    return jobs.read_daily_bars_target(spark, f"{run}/target")


def stream_hot_pair_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed one-minute bars of the 24/7 pair as hourly bars."""
    run = run_dir(spark, "hot_pair_hourly")
    _await(jobs.start_hot_pair_hourly(spark, tables_dir, f"{run}/minutes", f"{run}/target", f"{run}/checkpoint",
                                      pattern=FEED))
    return jobs.read_hourly_target(spark, f"{run}/target")


def stream_recurrence_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurrence indicators kept current per symbol as bars stream in."""
    run = run_dir(spark, "recurrence_indicators")
    _await(jobs.start_recurrence_indicators(spark, tables_dir, f"{run}/target", f"{run}/checkpoint", pattern=FEED))
    return jobs.read_recurrence_target(spark, f"{run}/target")


def stream_signal_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hysteresis signals (entry 0.6, exit 0.4) kept as scores stream in."""
    run = run_dir(spark, "signal_state")
    _await(jobs.start_signal_state(spark, tables_dir, f"{run}/target", f"{run}/checkpoint", pattern=SCORES))
    return jobs.read_signal_target(spark, f"{run}/target")
