"""Classification metrics of scores against realised direction.

Everything is computed from per-key counts, so pooled metrics over any
number of rows are plain aggregates.  The exact AUC collapses tied scores
first and takes prefix sums of negatives in two levels (ranges of scores,
then within a range), so no task ever holds a whole key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.windows import with_earlier_sums

Keys = Sequence[str]


def _zero_div(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def with_prediction(labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    return labelled.withColumn("prediction", (F.col("probability") > threshold).cast("int"))


def confusion_counts(pred: DataFrame, keys: Keys) -> DataFrame:
    """One row per key with tp, fp, tn, fn."""
    y, p = F.col("target"), F.col("prediction")
    return pred.groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def classification_metrics(pred: DataFrame, keys: Keys) -> DataFrame:
    """n, accuracy, and precision, recall, F1 of class 1 (0 on a zero divisor)."""
    c = confusion_counts(pred, keys)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    precision = _zero_div(tp, tp + fp)
    recall = _zero_div(tp, tp + fn)
    return c.select(
        *keys,
        n.cast("long").alias("n"),
        _zero_div(tp + tn, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _zero_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def confusion_matrix(pred: DataFrame, keys: Keys) -> DataFrame:
    """Exactly four rows per key (actual, predicted), empty cells as 0."""
    c = confusion_counts(pred, keys)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("count"))
            for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return c.select(*keys, F.inline(cells)).select(
        *keys, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("long")
    )


def class_report(pred: DataFrame, keys: Keys) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    support-weighted averages, as five labelled rows per key."""
    c = confusion_counts(pred, keys)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    p1, r1 = _zero_div(tp, tp + fp), _zero_div(tp, tp + fn)
    p0, r0 = _zero_div(tn, tn + fn), _zero_div(tn, tn + fp)
    f1_1 = _zero_div(2 * tp, 2 * tp + fp + fn)
    f1_0 = _zero_div(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _zero_div(tp + tn, total)

    def weighted(a: Column, b: Column) -> Column:
        return _zero_div(a * s0 + b * s1, total)

    def row(label: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )
    return c.select(*keys, F.inline(rows)).select(
        *keys, "label", "precision", "recall", "f1", F.col("support").cast("long")
    )


def score_ties(labelled: DataFrame, keys: Keys) -> DataFrame:
    """Positive and negative counts per key and distinct score."""
    return labelled.groupBy(*keys, "probability").agg(
        F.sum(F.col("target")).cast("double").alias("_pos"),
        F.sum(1 - F.col("target")).cast("double").alias("_neg"),
    )


def pool_ties(ties: DataFrame, keys: Keys) -> DataFrame:
    """Tie counts rolled up to coarser ``keys`` (e.g. from model and symbol to model)."""
    return ties.groupBy(*keys, "probability").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))


def auc_from_ties(ties: DataFrame, keys: Keys) -> DataFrame:
    """Exact ROC AUC per key from tie counts (see :func:`roc_auc`)."""
    below = with_earlier_sums(ties, keys, "probability", {"_neg": "_below"})
    agg = below.groupBy(*keys).agg(
        F.sum("_pos").alias("_npos"),
        F.sum("_neg").alias("_nneg"),
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_u"),
    )
    defined = (F.col("_npos") > 0) & (F.col("_nneg") > 0)
    return agg.select(
        *keys,
        F.col("_npos").cast("long").alias("n_pos"),
        F.col("_nneg").cast("long").alias("n_neg"),
        F.when(defined, F.col("_u") / (F.col("_npos") * F.col("_nneg"))).alias("auc"),
    )


def roc_auc(labelled: DataFrame, keys: Keys) -> DataFrame:
    """Exact ROC AUC per key: P(score of a positive > score of a negative),
    ties counting half; NULL when a class is absent.  Tied scores are
    collapsed first, then negatives below each score are counted with prefix
    sums in two levels -- over ranges of scores, then within a range -- so no
    task ranks a whole key's rows."""
    return auc_from_ties(score_ties(labelled, keys), keys)
