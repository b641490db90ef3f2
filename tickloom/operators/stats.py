"""Descriptive statistics and tests per series.

Per-series statistics use exact ``percentile`` (interpolated at p*(n-1)),
which buffers a group's values: a group is one series of daily values,
bounded by the calendar.  Pooled statistics over all series use sketches
(``percentile_approx``) instead.  Where a statistic needs both per-series
parameters and the rows, the parameters are window aggregates over the
series partition, so the following aggregate on the same key needs no
second shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.columns import weekday_name
from tickloom.functions.distributions import chi2_sf, f_sf, normal_quantile
from tickloom.operators.clean import long_values
from tickloom.operators.indicators import log_return_col
from tickloom.operators.windows import SYMBOL, Keys

DESCRIBED = ("open", "high", "low", "close", "volume", "log_return")


def with_log_return(complete: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    return complete.withColumn("log_return", log_return_col(keys))


def summary_stats(df: DataFrame, cols: Sequence[str] = DESCRIBED, keys: Keys = SYMBOL) -> DataFrame:
    """count, mean, sample sd, min, exact quartiles and max per series and column."""
    long = long_values(df.select(*keys, *cols), cols, keys)
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return long.groupBy(*keys, "column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    ).select(
        *keys, "column_name", "n", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max",
    )


def shape_stats(df: DataFrame, cols: Sequence[str] = DESCRIBED, keys: Keys = SYMBOL) -> DataFrame:
    """Bias-corrected sample skewness and excess kurtosis (0 for a constant
    column; NULL below 3 and 4 values).  Spark's ``skewness``/``kurtosis``
    are the population forms g1 and g2 and are corrected here."""
    long = long_values(df.select(*keys, *cols), cols, keys)
    agg = long.groupBy(*keys, "column_name").agg(
        F.count("value").cast("double").alias("n"),
        F.var_pop("value").alias("m2"),
        F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"),
    )
    n = F.col("n")
    constant = F.col("m2") == 0
    skew = F.when(n < 3, None).when(constant, 0.0).otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n < 4, None).when(constant, 0.0).otherwise(
        ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return agg.select(*keys, "column_name", skew.cast("double").alias("skewness"), kurt.cast("double").alias("kurtosis"))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = DESCRIBED, keys: Keys = SYMBOL) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows; NULL with
    fewer than 2 rows or a constant column (where ``corr`` would raise)."""
    aggs = []
    pairs = {}
    for i, a in enumerate(cols):
        for b in cols[i:]:
            name = f"_r_{a}__{b}"
            if a == b:
                r = F.when(F.regr_sxx(F.col(a), F.col(a)) > 0, F.lit(1.0))
            else:
                r = F.try_divide(
                    F.regr_sxy(F.col(b), F.col(a)),
                    F.sqrt(F.regr_sxx(F.col(b), F.col(a)) * F.regr_syy(F.col(b), F.col(a))),
                )
            aggs.append(r.alias(name))
            pairs[(a, b)] = pairs[(b, a)] = name
    wide = df.groupBy(*keys).agg(*aggs)
    cells = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(pairs[(a, b)]).cast("double").alias("r"))
        for a in cols
        for b in cols
    ]
    return wide.select(*keys, F.inline(F.array(*cells)))


def _per_series(keys: Keys) -> Window:
    return Window.partitionBy(*keys)


def histogram(values: DataFrame, value: str = "log_return", keys: Keys = SYMBOL,
              bins: int | None = None) -> DataFrame:
    """Equal-width histogram per series; ``bins`` defaults to Sturges'
    ceil(log2(n)) + 1.  Bin i covers [lo + (i-1)w, lo + iw), the last bin
    also holds the maximum; one bin when all values are equal; empty bins
    are reported with count 0."""
    v = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    w = _per_series(keys)
    n = F.count("v").over(w)
    k = F.lit(bins) if bins else (F.ceil(F.log2(n.cast("double"))) + 1).cast("int")
    staged = v.withColumns({"_lo": F.min("v").over(w), "_hi": F.max("v").over(w), "_k": k})
    width = (F.col("_hi") - F.col("_lo")) / F.col("_k")
    guess = (F.floor((F.col("v") - F.col("_lo")) / width) + 1).cast("int")
    staged = staged.withColumn("_b", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(guess, F.col("_k"))))
    # Nudge by one where rounding put a value beside its bin's stated bounds.
    lower_b = F.col("_lo") + (F.col("_b") - 1) * width
    upper_b = F.col("_lo") + F.col("_b") * width
    staged = staged.withColumn(
        "_b",
        F.when(F.col("_hi") == F.col("_lo"), F.col("_b"))
        .when((F.col("v") < lower_b) & (F.col("_b") > 1), F.col("_b") - 1)
        .when((F.col("v") >= upper_b) & (F.col("_b") < F.col("_k")), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = staged.groupBy(*keys, "_lo", "_hi", "_k", "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_series = counts.groupBy(*keys).agg(
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"), F.first("_k").alias("_k"),
        F.map_from_entries(F.collect_list(F.struct("_b", "_c"))).alias("_m"),
    )
    flat = F.col("_hi") == F.col("_lo")
    nbins = F.when(flat, F.lit(1)).otherwise(F.col("_k"))
    out = per_series.select(*keys, "_lo", "_hi", "_k", "_m", F.explode(F.sequence(F.lit(1), nbins)).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.col("_k")
    return out.select(
        *keys,
        "bin",
        F.when(flat, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(flat, F.col("_hi")).when(F.col("bin") == F.col("_k"), F.col("_hi"))
        .otherwise(F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("_m")[F.col("bin")], F.lit(0)).cast("long").alias("count"),
    )


def density(values: DataFrame, value: str = "log_return", keys: Keys = SYMBOL, points: int = 200) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth s * n^(-1/5)) on an even
    grid over [min, max], in one pass over each series."""
    v = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    schema = StructType([*v.select(*keys).schema.fields, *StructType.fromDDL("j int, x double, density double").fields])

    def per_series(rows: pd.DataFrame) -> pd.DataFrame:
        x = rows["v"].to_numpy(dtype="float64")
        spread = np.std(x, ddof=1) if len(x) > 1 else 0.0
        if not spread > 0:
            return pd.DataFrame(columns=schema.fieldNames())
        width, grid = spread * len(x) ** -0.2, x.min() + np.arange(points) * (x.max() - x.min()) / (points - 1)
        total = np.zeros(points)
        for part in np.array_split(x, 1 + len(x) // 4096):
            total += np.exp(-(((grid[:, None] - part) / width) ** 2) / 2).sum(axis=1)
        out = {key: rows[key].iloc[0] for key in keys}
        return pd.DataFrame({**out, "j": np.arange(points), "x": grid, "density": total / (len(x) * width * math.sqrt(2 * math.pi))})

    return v.groupBy(*keys).applyInPandas(per_series, schema)


def qq_normal(values: DataFrame, value: str = "log_return", keys: Keys = SYMBOL) -> DataFrame:
    """Ordered values against normal quantiles at Filliben's positions, with
    the least-squares line of ordered on theoretical per series."""
    v = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("ordered"))
    w_ord = Window.partitionBy(*keys).orderBy("ordered")
    w_all = Window.partitionBy(*keys)
    staged = v.withColumns({"i": F.row_number().over(w_ord), "_n": F.count(F.lit(1)).over(w_all)})
    n = F.col("_n").cast("double")
    m_last = F.pow(F.lit(0.5), 1 / n)
    m = (
        F.when(F.col("i") == F.col("_n"), m_last)
        .when(F.col("i") == 1, 1 - m_last)
        .otherwise((F.col("i") - 0.3175) / (n + 0.365))
    )
    staged = staged.withColumn("theoretical", normal_quantile(m))
    line = {
        "slope": F.regr_slope("ordered", "theoretical").over(w_all),
        "intercept": F.regr_intercept("ordered", "theoretical").over(w_all),
    }
    return staged.withColumns(line).select(*keys, F.col("i").cast("int").alias("i"), "theoretical", "ordered", "slope", "intercept")


def weekday_values(values: DataFrame, value: str = "log_return", keys: Keys = SYMBOL) -> DataFrame:
    """Non-null values on Monday to Friday with ``weekday`` (Monday = 0)."""
    return values.where(F.col(value).isNotNull() & (F.weekday("ts") < 5)).select(
        *keys, "ts", F.weekday("ts").alias("weekday"), F.col(value).alias("v")
    )


def weekday_box_stats(wv: DataFrame, keys: Keys = SYMBOL, whisker: float = 1.5) -> DataFrame:
    w = Window.partitionBy(*keys, "weekday")
    staged = wv.withColumn("_q", F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    staged = staged.withColumns({"_lof": q1 - whisker * (q3 - q1), "_hif": q3 + whisker * (q3 - q1)})
    v = F.col("v")
    return staged.groupBy(*keys, "weekday").agg(
        F.first(weekday_name("ts")).alias("day_name"),
        F.count(F.lit(1)).alias("n"),
        F.first("_q").alias("_q"),
        F.min(F.when(v >= F.col("_lof"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hif"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lof")) | (v > F.col("_hif"))).alias("n_outliers"),
    ).select(
        *keys, F.col("weekday").cast("int").alias("weekday"), "day_name", "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "whisker_low", "whisker_high", "n_outliers",
    )


def weekday_anova(wv: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """One-way ANOVA across weekday groups with the F-distribution p-value."""
    groups = wv.groupBy(*keys, "weekday").agg(
        F.count(F.lit(1)).alias("_ng"), F.avg("v").alias("_mg"), (F.var_pop("v") * F.count(F.lit(1))).alias("_ssw")
    )
    w = Window.partitionBy(*keys)
    grand = F.sum(F.col("_ng") * F.col("_mg")).over(w) / F.sum("_ng").over(w)
    groups = groups.withColumn("_grand", grand)
    agg = groups.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum("_ng").alias("n"),
        F.sum(F.col("_ng") * (F.col("_mg") - F.col("_grand")) ** 2).alias("_ssb"),
        F.sum("_ssw").alias("_ssw"),
    )
    k, n = F.col("k"), F.col("n")
    defined = (k >= 2) & (n > k) & (F.col("_ssw") != 0)
    f_stat = F.when(defined, (F.col("_ssb") / (k - 1)) / (F.col("_ssw") / (n - k)))
    agg = agg.withColumn("f_stat", f_stat.cast("double"))
    p = F.when(F.col("f_stat").isNotNull(), f_sf(F.col("f_stat"), (k - 1).cast("double"), (n - k).cast("double")))
    return agg.select(*keys, "k", "n", "f_stat", p.alias("p_value"))


def weekday_kruskal(wv: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Kruskal-Wallis H on average ranks, tie-corrected, with the
    chi-square p-value on k-1 degrees of freedom."""
    w_rank = Window.partitionBy(*keys).orderBy("v")
    w_tie = Window.partitionBy(*keys, "v")
    ranked = wv.withColumns({"_rank": F.rank().over(w_rank), "_c": F.count(F.lit(1)).over(w_tie)})
    ranked = ranked.withColumn("_avg_rank", F.col("_rank") + (F.col("_c") - 1) / 2.0)
    groups = ranked.groupBy(*keys, "weekday").agg(
        F.count(F.lit(1)).alias("_ng"),
        F.sum("_avg_rank").alias("_rg"),
        F.sum(F.col("_c").cast("double") ** 2 - 1).alias("_tie"),
    )
    agg = groups.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum("_ng").alias("n"),
        F.sum(F.col("_rg") ** 2 / F.col("_ng")).alias("_r2n"),
        F.sum("_tie").alias("_tie"),
    )
    n = F.col("n").cast("double")
    h_raw = 12 / (n * (n + 1)) * F.col("_r2n") - 3 * (n + 1)
    correction = 1 - F.try_divide(F.col("_tie"), n * n * n - n)
    h = F.when((F.col("k") >= 2) & (correction > 0), h_raw / correction)
    agg = agg.withColumn("h_stat", h.cast("double"))
    p = F.when(F.col("h_stat").isNotNull(), chi2_sf(F.col("h_stat"), (F.col("k") - 1).cast("double")))
    return agg.select(*keys, "k", "n", "h_stat", p.alias("p_value"))


def seasonality_verdict(anova: DataFrame, kruskal: DataFrame, keys: Keys = SYMBOL, alpha: float = 0.05) -> DataFrame:
    """Significant when the rank test's p-value is at most ``alpha``; the
    ANOVA p-value is reported only."""
    a = anova.select(*keys, F.col("p_value").alias("p_anova"))
    k = kruskal.select(*keys, F.col("p_value").alias("p_kruskal"))
    out = a.join(k, list(keys), "full")
    significant = F.when(F.col("p_kruskal").isNotNull(), F.col("p_kruskal") <= alpha)
    return out.select(*keys, "p_anova", "p_kruskal", significant.alias("significant"))


POOLED_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def pooled_quantiles_approx(values: DataFrame, value: str = "log_return",
                            probabilities: Sequence[float] = POOLED_PROBABILITIES,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles over all rows pooled, from mergeable sketches
    (rank error about n/accuracy), plus the exact count."""
    probs = F.array(*[F.lit(p) for p in probabilities])
    agg = values.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q"), F.count(value).alias("n")
    )
    pairs = F.arrays_zip(probs.alias("p"), F.col("_q").alias("value"))
    return agg.select(F.inline(pairs), "n").select(F.col("p").cast("double"), F.col("value").cast("double"), "n")


def rounded_bucket(c: Column, step: float) -> Column:
    """``step`` times ``c / step`` rounded half to even."""
    return F.bround(c / step, 0) * step
