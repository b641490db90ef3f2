"""The daily watchlist scan, its reports, and trade plans from the newest
feature rows."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickloom.operators import models
from tickloom.operators.features import feature_table
from tickloom.operators.scan import atr_trade_plan as plan_levels, latest_row, recommendation
from tickloom.operators.symbols import resolve_watchlist
from tickloom.plans import inputs
from tickloom.plans.learning import AS_OF, direction_model, materialize
from tickloom.plans.markets import market_bars
from tickloom.plans.storage import report_dir
from tickloom.sources.sinks import path_exists, read_latest_csv, write_dated_csv

log = logging.getLogger("tickloom")

BUY, SELL = "BUY 🟢", "SELL/HOLD 🔴"
REPORT_COLUMNS = ("ticker", "price", "currency", "signal", "confidence")
REPORT_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("currency", StringType()),
        StructField("signal", StringType()),
        StructField("confidence", DoubleType()),
        StructField("report_date", StringType()),
    ]
)


def scan_entries(watchlist: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct resolved watchlist symbols with their market, if known, and currency."""
    resolved = resolve_watchlist(watchlist, instruments)
    return resolved.join(instruments.select("symbol", "market"), "symbol", "left").select("symbol", "market", "currency").distinct()


def scan_inputs(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, days: int = 100,
                min_bars: int = 50) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Entries, their lookback bars, and each eligible entry's newest feature row."""
    entries = scan_entries(inputs.table(spark, tables_dir, "watchlist"), inputs.table(spark, tables_dir, "instruments"))
    # The lookback bars and newest rows of the entries are small (entries x days) and
    # feed both the report and the skipped list, so both are computed once.
    bars = materialize(spark, market_bars(spark, tables_dir, entries, as_of, days))
    counted = bars.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    eligible = counted.where(F.col("_n") >= min_bars).drop("_n")
    latest = materialize(spark, latest_row(feature_table(eligible, inputs.panel(spark, tables_dir))))
    return entries, bars, latest


def skipped_entries(entries: DataFrame, bars: DataFrame, latest: DataFrame, min_bars: int = 50) -> DataFrame:
    """Entries without a scored row, with the number of lookback bars and why."""
    bar_counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    skipped = entries.join(latest.select("symbol"), "symbol", "left_anti").join(bar_counts, "symbol", "left")
    reason = (
        F.when(F.col("n_bars").isNull(), F.lit("no bars in the lookback window"))
        .when(F.col("n_bars") < min_bars, F.format_string("only %d bars, %d needed", F.col("n_bars"), F.lit(min_bars)))
        .otherwise(F.lit("no complete feature row"))
    )
    return skipped.select("symbol", F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"), reason.alias("reason"))


def scan(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, days: int = 100,
         min_bars: int = 50) -> tuple[DataFrame, DataFrame]:
    """Scored scan rows and skipped entries (with the reason) for one date."""
    entries, bars, latest = scan_inputs(spark, tables_dir, as_of, days, min_bars)
    model = direction_model(spark, tables_dir)
    scored = models.score(model, latest, keep=("symbol", "close"))
    report = scored.join(entries.select("symbol", "currency"), "symbol").select(
        F.col("symbol").alias("ticker"),
        F.bround("close", 2).alias("price"),
        "currency",
        F.when(F.col("probability") > 0.5, F.lit(BUY)).otherwise(F.lit(SELL)).alias("signal"),
        F.bround(100 * F.col("probability"), 2).alias("confidence"),
    )
    return report, skipped_entries(entries, bars, latest, min_bars)


def watchlist_scan_skipped(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, days: int = 100) -> DataFrame:
    """Watchlist entries the daily scan cannot score, with the reason."""
    entries, bars, latest = scan_inputs(spark, tables_dir, as_of, days)
    return skipped_entries(entries, bars, latest)


def watchlist_scan(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, days: int = 100,
                   show: int = 15) -> DataFrame:
    """Run the daily scan: write the ranked report as a UTF-8 CSV for the
    report date (a rerun replaces it), record skipped symbols with their
    reason, log how many each reason has and the top ``show`` rows, and return
    the ranked report."""
    report, skipped = scan(spark, tables_dir, as_of, days)
    date = as_of.strftime("%Y-%m-%d")
    report = materialize(spark, report)
    write_dated_csv(report, report_dir(spark, tables_dir, "daily_scan"), date, order=(F.col("confidence").desc(), F.col("ticker")))
    skipped = materialize(spark, skipped)
    write_dated_csv(skipped, report_dir(spark, tables_dir, "daily_scan_skipped"), date)
    for row in skipped.groupBy("reason").count().orderBy("reason").collect():
        log.warning("scan %s skipped %d: %s", date, row["count"], row["reason"])
    ranked = report.orderBy(F.col("confidence").desc(), F.col("ticker")).select(*REPORT_COLUMNS)
    for row in ranked.limit(show).collect():
        log.warning("scan %s: %s", date, " | ".join(str(row[c]) for c in REPORT_COLUMNS))
    return ranked


def report_latest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored scan report with its date, ranked by confidence.
    The scan runs first when no report has been written yet."""
    path = report_dir(spark, tables_dir, "daily_scan")
    if not path_exists(spark, path):
        watchlist_scan(spark, tables_dir)
    latest = read_latest_csv(spark, path, REPORT_SCHEMA)
    return latest.select("report_date", *REPORT_COLUMNS).orderBy(F.col("confidence").desc(), "ticker")


def live_signals(model: PipelineModel, latest: DataFrame) -> DataFrame:
    """Stance and trade levels of each newest feature row, scored by ``model``."""
    scored = models.score(model, latest, keep=("symbol", "ts", "close", "atr"))
    return recommendation(scored, keep=("symbol", "ts", "close", "atr", "probability"))


def live_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the saved direction model says of each symbol today: probability of a
    higher close, stance, and the levels to trade at."""
    signals = live_signals(direction_model(spark, tables_dir), latest_row(inputs.features(spark, tables_dir)))
    return signals.select("symbol", "ts", "probability", "close", "stance", "zone_low", "zone_high", "stop", "target")


def live_trade_signals(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, days: int = 250) -> DataFrame:
    """The live signal job over all markets: each instrument's stance and trade levels
    on ``as_of``, from features of its last ``days`` days.  An instrument without a
    complete feature row in them gives none."""
    instruments = inputs.table(spark, tables_dir, "instruments").select("symbol", "market")
    bars = market_bars(spark, tables_dir, instruments, as_of, days)
    return live_signals(direction_model(spark, tables_dir), latest_row(feature_table(bars, inputs.panel(spark, tables_dir))))


def atr_trade_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy zone, stop, target and reward-to-risk from each symbol's newest
    feature row; the 14-bar mean range stands in for a zero ATR."""
    features = feature_table(inputs.complete(spark, tables_dir), inputs.panel(spark, tables_dir), extra=("mean_range",))
    return plan_levels(latest_row(features))
