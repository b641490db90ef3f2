"""Returns, technical indicators, the feature table and factor-profit pairs,
all over complete daily bars with each symbol's full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import indicators as ind
from tickloom.operators.features import FEATURE_TABLE_COLUMNS
from tickloom.operators.recurrences import with_recurrences
from tickloom.operators.stats import rounded_bucket
from tickloom.plans import inputs
from tickloom.plans.storage import new_table_dir


def _windowed(spark: SparkSession, tables_dir: str, cols: dict[str, Column]) -> DataFrame:
    bars = inputs.complete(spark, tables_dir)
    return bars.withColumns(cols).select("symbol", "ts", *cols)


def _recurrent(spark: SparkSession, tables_dir: str, wanted: tuple[str, ...], out: dict[str, str] | None = None) -> DataFrame:
    bars = inputs.complete(spark, tables_dir).select("symbol", "ts", "high", "low", "close")
    rec = with_recurrences(bars, wanted)
    names = out or {w: w for w in wanted}
    return rec.select("symbol", "ts", *[F.col(src).alias(dst) for src, dst in names.items()])


def log_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(close / previous complete close) per symbol."""
    return _windowed(spark, tables_dir, {"log_return": ind.log_return_col()})


def simple_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage change of close, 0 on the first bar."""
    return _windowed(spark, tables_dir, {"simple_return": ind.simple_return_col()})


def trailing_profit(spark: SparkSession, tables_dir: str, period: int = 60) -> DataFrame:
    """Percent change of close over the previous ``period`` complete bars."""
    return _windowed(spark, tables_dir, {"profit": ind.pct_change_col(period)})


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20- and 50-bar simple moving averages of close."""
    return _windowed(spark, tables_dir, {"sma_20": ind.sma_col(20), "sma_50": ind.sma_col(50)})


def sma_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bar average over whatever bars exist."""
    return _windowed(spark, tables_dir, {"sma_50": ind.sma_partial_col(50)})


def mean_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-bar mean of high - low."""
    return _windowed(spark, tables_dir, {"mean_range": ind.mean_range_col(14)})


def rsi_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-bar RSI from plain rolling means."""
    return _windowed(spark, tables_dir, {"rsi": ind.rsi_simple_col(14)})


def stochastic_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-bar stochastic %K."""
    return _windowed(spark, tables_dir, {"stoch_k": ind.stochastic_k_col(14)})


def rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-bar rate of change in percent."""
    return _windowed(spark, tables_dir, {"roc": ind.pct_change_col(10)})


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar bands at two population standard deviations."""
    upper, lower = ind.bollinger_cols(20, 2.0)
    return _windowed(spark, tables_dir, {"bb_upper": upper, "bb_lower": lower})


def obv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-balance volume."""
    return _windowed(spark, tables_dir, {"obv": ind.obv_col()})


def cmf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar Chaikin money flow."""
    return _windowed(spark, tables_dir, {"cmf": ind.cmf_col(20)})


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar EMA from the first bar, hidden during warm-up."""
    return _recurrent(spark, tables_dir, ("ema_20",))


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line and signal with the standard warm-up."""
    return _recurrent(spark, tables_dir, ("macd", "macd_signal"))


def macd_unmasked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line and signal from the first bar, no warm-up."""
    return _recurrent(spark, tables_dir, ("macd_line", "macd_line_signal"),
                      {"macd_line": "macd", "macd_line_signal": "macd_signal"})


def adx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-bar ADX by Wilder smoothing, 0 during warm-up."""
    return _recurrent(spark, tables_dir, ("adx",))


def rsi_wilder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-bar RSI with Wilder smoothing."""
    return _recurrent(spark, tables_dir, ("rsi_14",))


def atr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-bar ATR by Wilder smoothing, 0 during warm-up."""
    return _recurrent(spark, tables_dir, ("atr",))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model feature table, written as Parquet and read back."""
    path = new_table_dir(spark, tables_dir, "feature_table")
    inputs.features(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*FEATURE_TABLE_COLUMNS)


def _profit_pairs(frame: DataFrame, factor: Column, factor_type: str) -> DataFrame:
    out = frame.select("symbol", "ts", factor.cast(factor_type).alias("factor"), "profit")
    return out.where(F.col("factor").isNotNull() & F.col("profit").isNotNull())


def _with_profit(spark: SparkSession, tables_dir: str, period: int = 60) -> DataFrame:
    return inputs.complete(spark, tables_dir).withColumn("profit", ind.pct_change_col(period))


def profit_by_day_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of the year against trailing 60-bar profit."""
    return _profit_pairs(_with_profit(spark, tables_dir), F.dayofyear("ts"), "int")


def profit_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year against trailing 60-bar profit."""
    return _profit_pairs(_with_profit(spark, tables_dir), F.year("ts"), "int")


def _macd_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = _with_profit(spark, tables_dir).select("symbol", "ts", "high", "low", "close", "profit")
    return with_recurrences(frame, ("macd_line", "macd_line_signal"))


def profit_by_macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmasked MACD line against trailing 60-bar profit."""
    return _profit_pairs(_macd_profit(spark, tables_dir), F.col("macd_line"), "double")


def profit_by_macd_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmasked MACD signal against trailing 60-bar profit."""
    return _profit_pairs(_macd_profit(spark, tables_dir), F.col("macd_line_signal"), "double")


def profit_by_rsi_bucket(spark: SparkSession, tables_dir: str, step: float = 10.0) -> DataFrame:
    """Simple RSI in buckets of ``step`` (half to even) against trailing profit."""
    frame = _with_profit(spark, tables_dir).withColumn("_rsi", ind.rsi_simple_col(14))
    return _profit_pairs(frame, rounded_bucket(F.col("_rsi"), step), "double")


def profit_by_stochastic_bucket(spark: SparkSession, tables_dir: str, step: float = 10.0) -> DataFrame:
    """Stochastic %K in buckets of ``step`` (half to even) against trailing profit."""
    frame = _with_profit(spark, tables_dir).withColumn("_k", ind.stochastic_k_col(14))
    return _profit_pairs(frame, rounded_bucket(F.col("_k"), step), "double")
