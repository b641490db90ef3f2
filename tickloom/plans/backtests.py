"""Backtests: the moving-average crossover rule and the research chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import clean, labels, models
from tickloom.operators.features import MODEL_FEATURES, feature_table
from tickloom.operators.indicators import with_sma
from tickloom.operators.strategy import backtest, hysteresis_from_quantiles
from tickloom.plans import inputs
from tickloom.plans.learning import materialize
from tickloom.plans.storage import model_dir, new_table_dir
from tickloom.sources.feed import complete_bars

CROSSOVER_COLUMNS = (
    "symbol", "total_return", "buy_hold_return", "sharpe", "max_dd_strategy",
    "max_dd_buy_hold", "win_rate", "n_trades", "beats",
)


def crossover_backtest(complete: DataFrame, capital: float = 10000.0, fee_rate: float = 0.001) -> DataFrame:
    """Hold while the 20-bar average is above the 50-bar average (signal 0
    while either is undefined) and compare with buy-and-hold after fees."""
    bars = with_sma(complete.select("symbol", "ts", "close"))
    signals = bars.withColumn(
        "signal", F.coalesce((F.col("sma_20") > F.col("sma_50")).cast("int"), F.lit(0))
    ).select("symbol", "ts", "close", "signal")
    figures = backtest(signals, ("symbol",), capital, fee_rate)
    return figures.withColumn("beats", F.col("total_return") > F.col("buy_hold_return")).select(*CROSSOVER_COLUMNS)


def sma_crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: did the SMA 20/50 crossover beat buy-and-hold after fees?"""
    return crossover_backtest(inputs.complete(spark, tables_dir))


def research_backtest(spark: SparkSession, tables_dir: str, test_size: float = 0.2,
                      capital: float = 100_000_000.0, fee_rate: float = 0.001) -> DataFrame:
    """The research chain over all symbols: business-day cleaning, IQR
    clipping of prices, features, labels and a chronological split; one
    boosted model trained on every symbol's training part; the test parts
    scored, thresholded per symbol and backtested.  Stage tables are written
    as Parquet and each stage continues from its stored table."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        path = new_table_dir(spark, tables_dir, f"research/{name}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    cleaned = clean.business_day_calendar(inputs.daily(spark, tables_dir))
    cleaned = stage(clean.iqr_clip(cleaned, ("open", "high", "low", "close")), "cleaned")
    features = stage(feature_table(complete_bars(cleaned), inputs.panel(spark, tables_dir)), "features")
    labelled = labels.chronological_split(labels.forward_label(features), test_size)
    labelled = stage(labelled.select("symbol", "ts", "close", *MODEL_FEATURES, "target", "split"), "labelled")
    train = models.with_positive_weight(labelled.where(F.col("split") == "train"))
    model = models.fit_boosted(train, MODEL_FEATURES, weight_col="weight")
    models.save(model, model_dir(spark, tables_dir, "research_model"))
    test = labelled.where(F.col("split") == "test")
    scored = materialize(spark, models.score(model, test, keep=("symbol", "ts", "close")))
    signals = hysteresis_from_quantiles(scored, ("symbol",)).select("symbol", "ts", "close", "signal")
    return backtest(signals, ("symbol",), capital, fee_rate).select(*CROSSOVER_COLUMNS[:-1])
