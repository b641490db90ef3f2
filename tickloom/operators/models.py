"""Direction models with MLlib: fitting, importance, scoring, persistence.

Trees are fitted by MLlib's distributed learners on rows of flat double
feature columns; the vector is assembled only at the model boundary.  A
saved model is a ``PipelineModel`` whose assembler carries the ordered
feature names, so scoring matches columns by name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickloom.operators.features import feature_align
from tickloom.sources.sinks import path_exists

# Boosted-tree settings of the direction model: 100 trees of depth 5 with
# learning rate 0.05 and seed 42.
GBT_PARAMS = {"maxIter": 100, "maxDepth": 5, "stepSize": 0.05, "seed": 42}
# Named parameter sets of the boosted model: the production settings and a
# shallower, row- and feature-sampled variant (100 trees, rate 0.03, depth 4,
# 80% of rows per tree, 80% of features per split).
BOOSTED_PRESETS = {
    "production": dict(GBT_PARAMS),
    "sampled": {"maxIter": 100, "maxDepth": 4, "stepSize": 0.03, "seed": 42, "subsamplingRate": 0.8,
                "featureSubsetStrategy": "0.8"},
}
# Importance ranking: a 100-tree random forest with seed 42.
RF_PARAMS = {"numTrees": 100, "seed": 42, "maxDepth": 5}


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def fit_boosted(rows: DataFrame, features: Sequence[str], label: str = "target", weight_col: str | None = None,
                **params) -> PipelineModel:
    gbt = GBTClassifier(labelCol=label, featuresCol="features", **{**GBT_PARAMS, **params})
    if weight_col:
        gbt.setWeightCol(weight_col)
    return Pipeline(stages=[assembler(features), gbt]).fit(rows)


def with_positive_weight(train: DataFrame, label: str = "target", weight_col: str = "weight") -> DataFrame:
    """Weight positive rows by negatives/positives of the rows given (1 for
    negatives); the ratio is a scalar subquery, not a join."""
    ratio = train.select(
        F.try_divide(F.count_if(F.col(label) == 0).cast("double"), F.count_if(F.col(label) == 1).cast("double"))
    ).scalar()
    return train.withColumn(weight_col, F.when(F.col(label) == 1, F.coalesce(ratio, F.lit(1.0))).otherwise(F.lit(1.0)))


def model_features(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("symbol", "ts"),
          threshold: float = 0.5) -> DataFrame:
    """Probability of class 1 and the predicted class (probability > threshold).
    Columns are matched to the model's feature order by name (see
    :func:`feature_align`); each row scores independently."""
    features = model_features(model)
    aligned = feature_align(rows, features, keep=[c for c in rows.columns if c not in features])
    out = model.transform(aligned)
    prob = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, prob.alias("probability")).withColumn(
        "prediction", (F.col("probability") > threshold).cast("int")
    )


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_first(paths: Sequence[str]) -> PipelineModel | None:
    """The model at the first path that exists, or None.  One that cannot be read
    raises, so that a brief fault never leads to a new fit over it."""
    spark = SparkSession.active()
    return next((PipelineModel.load(path) for path in paths if path_exists(spark, path)), None)


def forest_importance(spark: SparkSession, rows: DataFrame, features: Sequence[str], label: str = "target",
                      top: int = 10, **params) -> DataFrame:
    """Random-forest importances (normalised to sum 1), ranked descending
    with ties by name, and whether each is among the ``top``."""
    rf = RandomForestClassifier(labelCol=label, featuresCol="features", **{**RF_PARAMS, **params})
    model = Pipeline(stages=[assembler(features), rf]).fit(rows)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(features, imp), key=lambda fi: (-fi[1], fi[0]))
    data = [(f, float(v), i + 1, i < top) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(data, "feature string, importance double, rank int, top boolean")


def fit_sequence_scorer(windows: DataFrame, label: str = "target", max_iter: int = 50) -> np.ndarray:
    """A linear sequence model fitted with MLlib logistic regression on the
    flattened windows; returns [intercept, coefficients...]."""
    flat = windows.select(array_to_vector(F.flatten("x")).alias("features"), F.col(label).cast("double").alias("label"))
    lr = LogisticRegression(maxIter=max_iter, regParam=0.01).fit(flat)
    return np.concatenate([[lr.intercept], lr.coefficients.toArray()])


def linear_sequence_model(weights: np.ndarray) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A ``make_predict_fn`` for :func:`sequence_scores` from linear weights."""

    def make() -> Callable[[np.ndarray], np.ndarray]:
        w = np.asarray(weights[1:], dtype="float64")
        b = float(weights[0])

        def predict(batch: np.ndarray) -> np.ndarray:
            z = batch.reshape(len(batch), -1).astype("float64") @ w + b
            return 1.0 / (1.0 + np.exp(-z))

        return predict

    return make


def sequence_scores(windows: DataFrame, make_predict_fn: Callable, steps: int, width: int,
                    batch_size: int = 256) -> DataFrame:
    """Score each window with a caller-supplied model through Arrow batches
    (``predict_batch_udf``); adds ``probability``."""
    udf = predict_batch_udf(make_predict_fn, return_type=DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[steps * width]])
    return windows.withColumn("probability", udf(F.flatten("x")))
