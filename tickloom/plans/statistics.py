"""Exploratory statistics of prices, volume and log returns per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import stats
from tickloom.plans import inputs
from tickloom.plans.storage import materialize


def _with_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.with_log_return(inputs.complete(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample sd, extremes and exact quartiles per column."""
    return stats.summary_stats(_with_returns(spark, tables_dir))


def shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per column."""
    return stats.shape_stats(_with_returns(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations, 36 cells per symbol."""
    return stats.correlation_matrix(_with_returns(spark, tables_dir))


def return_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sturges histogram of daily log returns."""
    return stats.histogram(_with_returns(spark, tables_dir))


def return_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of log returns on a 200-point grid."""
    return stats.density(_with_returns(spark, tables_dir))


def qq_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal probability plot data with the least-squares line."""
    return stats.qq_normal(_with_returns(spark, tables_dir))


def _weekday_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.weekday_values(_with_returns(spark, tables_dir))


def weekday_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of log returns by weekday, Monday to Friday."""
    return stats.weekday_box_stats(_weekday_values(spark, tables_dir))


def weekday_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of log returns across weekdays."""
    return stats.weekday_anova(_weekday_values(spark, tables_dir))


def weekday_kruskal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kruskal-Wallis test of log returns across weekdays."""
    return stats.weekday_kruskal(_weekday_values(spark, tables_dir))


def seasonality_verdict(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Weekday effect decided by the rank test at level ``alpha``.  Both
    tests read the same weekday returns, which are stored once so the feed
    is landed once."""
    wv = materialize(spark, _weekday_values(spark, tables_dir))
    return stats.seasonality_verdict(stats.weekday_anova(wv), stats.weekday_kruskal(wv), alpha=alpha)


def pooled_return_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quantiles of log returns pooled over all symbols."""
    return stats.pooled_quantiles_approx(_with_returns(spark, tables_dir))
