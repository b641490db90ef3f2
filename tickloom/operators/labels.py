"""Labels and dataset splits over feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.windows import SYMBOL, Keys, ordered, whole


def forward_label(features: DataFrame, horizon: int = 1, threshold: float = 0.0, keys: Keys = SYMBOL) -> DataFrame:
    """``future_return`` = close ``horizon`` rows later / close - 1 and
    ``target`` = 1 when it exceeds ``threshold``; rows without a later row
    are dropped."""
    fut = F.lead("close", horizon).over(ordered(keys))
    out = features.withColumns({"_next": fut, "future_return": F.try_divide(fut, F.col("close")) - 1})
    out = out.where(F.col("_next").isNotNull() & F.col("future_return").isNotNull()).drop("_next")
    return out.withColumn("target", (F.col("future_return") > threshold).cast("int"))


def next_close_label(features: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """1 when the next row's close is higher; the last row is kept with 0."""
    nxt = F.lead("close").over(ordered(keys))
    return features.withColumn("target", F.coalesce((nxt > F.col("close")).cast("int"), F.lit(0)))


def chronological_split(rows: DataFrame, test_size: float = 0.2, keys: Keys = SYMBOL) -> DataFrame:
    """The first floor(n * (1 - test_size)) rows of each series train, the
    rest test; computed in doubles (90 rows at 0.3 give 62)."""
    n = F.count(F.lit(1)).over(whole(keys)).cast("double")
    cut = F.floor(n * F.lit(float(1 - test_size)))
    pos = F.row_number().over(ordered(keys))
    return rows.withColumn("split", F.when(pos <= cut, F.lit("train")).otherwise(F.lit("test")))


def forward_folds(rows: DataFrame, folds: int) -> DataFrame:
    """Add ``block``: the distinct dates of all rows in ``folds`` + 1 runs of about equal
    length, numbered from 0."""
    # One row per calendar date, so the window over all of them stays small.
    dates = rows.select("ts").distinct()
    place = F.row_number().over(Window.orderBy("ts")) - 1
    blocks = dates.select("ts", F.floor(place * (folds + 1) / F.count(F.lit(1)).over(Window.partitionBy())).cast("int").alias("block"))
    return rows.join(F.broadcast(blocks), "ts")


def label_distribution(labelled: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    return labelled.groupBy(*keys, "target").agg(F.count(F.lit(1)).alias("count"))


def class_weight(split_rows: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Negatives over positives among training rows; NULL without positives."""
    train = split_rows.where(F.col("split") == "train")
    return train.groupBy(*keys).agg(
        F.count_if(F.col("target") == 0).alias("negatives"),
        F.count_if(F.col("target") == 1).alias("positives"),
    ).withColumn("pos_weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")))
