"""Evaluation of stored model scores: metrics against realised direction,
thresholds and signals, the strategy ledger and its performance, and the
latest-score views (recommendation, ranking)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import metrics, outcomes, scan, strategy, tuning
from tickloom.operators.recurrences import with_recurrences
from tickloom.operators.windows import ordered
from tickloom.plans import inputs
from tickloom.plans.storage import materialize

MODEL = ("model_name",)
MODEL_SYMBOL = ("model_name", "symbol")
LEDGER_COLUMNS = (
    "model_name", "symbol", "ts", "close", "signal", "asset_return", "position", "trade", "cost",
    "strategy_return", "equity_strategy", "equity_buy_hold",
)


def direction_labels(complete: DataFrame) -> DataFrame:
    """``target`` = 1 when the next complete close is strictly higher; bars
    without a next complete bar get no label."""
    nxt = F.lead("close").over(ordered(("symbol",)))
    labelled = complete.select("symbol", "ts", "close", nxt.alias("_next"))
    return labelled.where(F.col("_next").isNotNull()).select(
        "symbol", "ts", (F.col("_next") > F.col("close")).cast("int").alias("target")
    )


def labelled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores joined to realised labels, with ``prediction`` (p > 0.5)."""
    labels = direction_labels(inputs.complete(spark, tables_dir))
    joined = inputs.scores(spark, tables_dir).join(labels, ["symbol", "ts"])
    return metrics.with_prediction(joined)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per stored model."""
    return metrics.classification_metrics(labelled_scores(spark, tables_dir), MODEL)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC per model and symbol, and pooled per model (symbol NULL)."""
    # Tie counts (one row per model, symbol and distinct score) feed four
    # branches below; they are stored once so the feed is landed once.
    ties = materialize(spark, metrics.score_ties(labelled_scores(spark, tables_dir), MODEL_SYMBOL))
    per_symbol = metrics.auc_from_ties(ties, MODEL_SYMBOL)
    pooled = metrics.auc_from_ties(metrics.pool_ties(ties, MODEL), MODEL).withColumn("symbol", F.lit(None).cast("string"))
    cols = ("model_name", "symbol", "n_pos", "n_neg", "auc")
    return per_symbol.select(*cols).unionByName(pooled.select(*cols))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four cells of actual against predicted direction per model."""
    return metrics.confusion_matrix(labelled_scores(spark, tables_dir), MODEL)


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class figures with accuracy and macro and weighted means per model."""
    return metrics.class_report(labelled_scores(spark, tables_dir), MODEL)


def probability_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, min and mean probability per model, symbol and year."""
    s = inputs.scores(spark, tables_dir)
    return s.groupBy("model_name", "symbol", F.year("ts").cast("int").alias("year")).agg(
        F.max("probability").alias("max_p"),
        F.min("probability").alias("min_p"),
        F.avg("probability").alias("mean_p"),
        F.count(F.lit(1)).alias("n"),
    )


def directional_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bullish or bearish call per score with the chosen side's confidence."""
    return scan.directional_confidence(inputs.scores(spark, tables_dir))


def quantile_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry (65th) and exit (30th percentile) per model and symbol."""
    return strategy.quantile_thresholds(inputs.scores(spark, tables_dir))


def signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strategy.hysteresis_from_quantiles(inputs.scores(spark, tables_dir))


def hysteresis_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held long/flat signal from the per-series quantile thresholds."""
    return signals(spark, tables_dir).select("model_name", "symbol", "ts", "probability", "signal")


def exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bars in the market under the signal."""
    return strategy.exposure(signals(spark, tables_dir))


def ledger(spark: SparkSession, tables_dir: str, capital: float = 10000.0, fee_rate: float = 0.001) -> DataFrame:
    bars = inputs.daily(spark, tables_dir).where(F.col("close").isNotNull()).select("symbol", "ts", "close")
    rows = signals(spark, tables_dir).join(bars, ["symbol", "ts"]).select("model_name", "symbol", "ts", "close", "signal")
    return strategy.strategy_ledger(rows, MODEL_SYMBOL, capital, fee_rate)


def strategy_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bar ledger of the signal strategy against buy-and-hold."""
    return ledger(spark, tables_dir).select(*LEDGER_COLUMNS)


def drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawdowns of both equity curves."""
    out = strategy.with_drawdown(ledger(spark, tables_dir), MODEL_SYMBOL)
    return out.select("model_name", "symbol", "ts", "dd_strategy", "dd_buy_hold")


def performance_summary(spark: SparkSession, tables_dir: str, capital: float = 10000.0) -> DataFrame:
    """Seven performance figures per model and symbol."""
    out = strategy.with_drawdown(ledger(spark, tables_dir, capital), MODEL_SYMBOL)
    return strategy.performance_summary(out, MODEL_SYMBOL, capital)


def performance_report(spark: SparkSession, tables_dir: str, capital: float = 10000.0) -> DataFrame:
    """The performance figures per model and symbol as display text:
    percentages and Sharpe with two decimals, trade counts with thousands
    separators, as a printed strategy report shows them."""
    return strategy.formatted_summary(performance_summary(spark, tables_dir, capital), MODEL_SYMBOL)


def portfolio_backtest(spark: SparkSession, tables_dir: str, capital: float = 10000.0) -> DataFrame:
    """Each model as one account over all its symbols, against holding them all."""
    return strategy.portfolio(ledger(spark, tables_dir, capital), MODEL, capital)


def ranking_track_record(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Did the symbols of each day's top ``k`` rise more by the next bar than all scored ones?"""
    following = F.lead("close").over(ordered(("symbol",)))
    returns = inputs.complete(spark, tables_dir).select("symbol", "ts", (F.try_divide(following, F.col("close")) - 1).alias("next_return"))
    return scan.ranking_outcomes(inputs.scores(spark, tables_dir), returns, k)


def trade_plan_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the price reached the target or the stop first after each bullish score."""
    bars = inputs.complete(spark, tables_dir).select("symbol", "ts", "high", "low", "close")
    return outcomes.plan_outcomes(inputs.table(spark, tables_dir, "model_scores"), bars)


def threshold_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry and exit percentiles chosen on each series' earlier scores, tested on its later ones."""
    bars = inputs.complete(spark, tables_dir).where(F.col("close") > 0).select("symbol", "ts", "close")
    return tuning.tuned_thresholds(inputs.scores(spark, tables_dir).join(bars, ["symbol", "ts"]))


def latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan.latest_row(inputs.scores(spark, tables_dir), MODEL_SYMBOL)


def recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stance and trade levels from each model's latest score per symbol and
    the ATR of the complete bar at that date."""
    bars = inputs.complete(spark, tables_dir).select("symbol", "ts", "high", "low", "close")
    atr = with_recurrences(bars, ("atr",)).select("symbol", "ts", "close", "atr")
    latest = latest_scores(spark, tables_dir).join(atr, ["symbol", "ts"])
    return scan.recommendation(latest)


def rank_by_confidence(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Top ``k`` symbols per model by rounded confidence of the latest score."""
    return scan.rank_by_confidence(latest_scores(spark, tables_dir), k)
