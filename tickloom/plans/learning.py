"""Labels, dataset splits, sequence windows and the direction models.

Training inputs are checkpointed to the shared checkpoint folder before a
fit: boosting runs many jobs over the same rows, and a checkpoint both cuts
the lineage (the feature plan is not re-run per tree) and survives the loss
of an executor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import wall_time
from tickloom.operators import drift, labels, models, recurrent, sequences
from tickloom.operators.features import FULL_FEATURES, MODEL_FEATURES, feature_align as align, feature_table
from tickloom.operators.metrics import classification_metrics, roc_auc
from tickloom.operators.scan import directional_confidence
from tickloom.operators.windows import ordered
from tickloom.plans import inputs
from tickloom.plans.bars import lookback_scan
from tickloom.plans.storage import materialize, model_dir, new_table_dir
from tickloom.sources.feed import complete_bars

AS_OF = dt.datetime(2026, 12, 31)


def labelled_features(spark: SparkSession, tables_dir: str, horizon: int = 1) -> DataFrame:
    return labels.forward_label(inputs.features(spark, tables_dir), horizon)


def forward_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-bar return and positive-direction target per feature row."""
    return labelled_features(spark, tables_dir).select("symbol", "ts", "close", "future_return", "target")


def next_close_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the next close is higher; the last row kept with 0."""
    return labels.next_close_label(inputs.features(spark, tables_dir)).select("symbol", "ts", "target")


def split_rows(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    return labels.chronological_split(labelled_features(spark, tables_dir), test_size)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier 80% of each symbol's labelled rows train, the rest test."""
    return split_rows(spark, tables_dir).select("symbol", "ts", "split")


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows per class and symbol."""
    return labels.label_distribution(labelled_features(spark, tables_dir))


def class_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives over positives in each symbol's training part."""
    return labels.class_weight(split_rows(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest importance of the 16 model features for the next-bar
    direction, pooled over all symbols, with ranks and the top ten."""
    rows = materialize(spark, labelled_features(spark, tables_dir).select(*MODEL_FEATURES, "target"))
    return models.forest_importance(spark, rows, MODEL_FEATURES)


def ml_ready_features(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The training dataset of the research chain: labelled feature rows
    reduced to the ``top`` features ranked by random-forest importance (as
    ``top_1`` .. ``top_n`` in rank order; their names are the ranks of
    ``feature_importance``), plus close and target."""
    rows = materialize(spark, labelled_features(spark, tables_dir).select("symbol", "ts", "close", *MODEL_FEATURES, "target"))
    ranked = models.forest_importance(spark, rows, MODEL_FEATURES, top=top)
    names = [r.feature for r in ranked.orderBy("rank").limit(top).collect()]
    return rows.select("symbol", "ts", *[F.col(n).alias(f"top_{i + 1}") for i, n in enumerate(names)], "close", "target")


def feature_selection_top10(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The training dataset, stored as Parquet: labelled feature rows with the names and
    values of the ``top`` most important features, plus close and target."""
    rows = materialize(spark, labelled_features(spark, tables_dir).select("symbol", "ts", "close", *MODEL_FEATURES, "target"))
    ranked = models.forest_importance(spark, rows, MODEL_FEATURES, top=top)
    names = [r.feature for r in ranked.where("top").orderBy("rank").collect()]
    path = new_table_dir(spark, tables_dir, "training_features")
    rows.select(
        "symbol", "ts", F.array(*[F.lit(n) for n in names]).alias("feature_names"), F.array(*names).alias("features"), "close", "target"
    ).write.parquet(path)
    return spark.read.parquet(path)


def feature_drift(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, training_days: int = 730, recent_days: int = 100) -> DataFrame:
    """How far each model feature has moved between the training period and the days now
    scanned: a reason to train anew."""
    rows = lookback_scan(inputs.features(spark, tables_dir), as_of, training_days)
    return drift.feature_drift(rows, MODEL_FEATURES, F.col("ts") >= wall_time(as_of - dt.timedelta(days=recent_days)))


def boosted_train(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """Fit the boosted direction classifier on every symbol's training part
    (positives weighted by the pooled class ratio), save it, and report
    hold-out metrics on the test parts."""
    rows = materialize(spark, split_rows(spark, tables_dir, test_size).select("symbol", "ts", *MODEL_FEATURES, "target", "split"))
    train = models.with_positive_weight(rows.where(F.col("split") == "train"))
    model = models.fit_boosted(train, MODEL_FEATURES, weight_col="weight")
    models.save(model, model_dir(spark, tables_dir, "boosted_train"))
    test = rows.where(F.col("split") == "test")
    pred = models.score(model, test, keep=("symbol", "ts", "target"))
    pred = materialize(spark, pred)
    n_train = rows.where(F.col("split") == "train").select(F.count(F.lit(1))).scalar()
    auc = roc_auc(pred, ()).select("auc").scalar()
    figures = classification_metrics(pred, ())
    return figures.select(
        n_train.alias("n_train"), F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1",
        auc.alias("roc_auc"),
    )


def fold_metrics(rows: DataFrame, fold: int, **params) -> DataFrame | None:
    """Metrics of one fold of ``rows`` (ts, next_ts, block, target, features): fit on all
    earlier blocks, score block ``fold``.  None without test rows, or when the training
    rows lack a class."""
    spark = rows.sparkSession
    test = rows.where(F.col("block") == fold)
    start, end, n_test = test.agg(F.min("ts"), F.max("ts"), F.count(F.lit(1))).first()
    if not n_test:
        return None
    # A label that is only known from the test period on would leak it into training.
    train = rows.where((F.col("block") < fold) & (F.col("next_ts") < wall_time(start)))
    classes = {row["target"]: row["count"] for row in train.groupBy("target").count().collect()}
    if len(classes) < 2:
        return None
    model = models.fit_boosted(train.select(*MODEL_FEATURES, "target"), MODEL_FEATURES, **params)
    scored = materialize(spark, models.score(model, test, keep=("target",)))
    auc = roc_auc(scored, ()).select("auc").scalar()
    return classification_metrics(scored, ()).select(
        F.lit(fold).alias("fold"), wall_time(start).alias("test_from"), wall_time(end).alias("test_to"),
        F.lit(sum(classes.values())).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test"),
        "accuracy", "precision", "recall", "f1", auc.alias("roc_auc"),
    )


FOLD_COLUMNS = (
    "fold int, test_from timestamp_ntz, test_to timestamp_ntz, n_train long, n_test long, "
    "accuracy double, precision double, recall double, f1 double, roc_auc double"
)


def walk_forward_validation(spark: SparkSession, tables_dir: str, folds: int = 4, **params) -> DataFrame:
    """How the direction model does out of time: for each period after the first, a model
    fitted on all earlier ones scores it.  Folds are fitted side by side, since boosting
    runs many short jobs that leave a cluster idle."""
    features = inputs.features(spark, tables_dir)
    features = features.withColumn("next_ts", F.lead("ts").over(ordered()))
    labelled = labels.forward_label(features).select("ts", "next_ts", *MODEL_FEATURES, "target")
    rows = materialize(spark, labels.forward_folds(labelled, folds))
    settings = {**models.BOOSTED_PRESETS["sampled"], **params}
    with ThreadPoolExecutor(folds) as pool:
        fit = inheritable_thread_target(spark)(lambda fold: fold_metrics(rows, fold, **settings))
        found = [figures for figures in pool.map(fit, range(1, folds + 1)) if figures is not None]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], FOLD_COLUMNS))


def training_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, days: int = 730) -> DataFrame:
    """Labelled feature rows computed on the trailing ``days`` of bars only."""
    bars = complete_bars(lookback_scan(inputs.daily(spark, tables_dir), as_of, days))
    return labels.forward_label(feature_table(bars, inputs.panel(spark, tables_dir)))


def direction_model_paths(spark: SparkSession, tables_dir: str) -> list[str]:
    """Candidate locations of the saved direction model, in load order."""
    return [model_dir(spark, tables_dir, "direction_model")]


def fit_direction_model(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF):
    """Fit on every labelled row of the last two years (all 21 columns,
    prices included, in feature-table order) and save it."""
    rows = materialize(spark, training_rows(spark, tables_dir, as_of).select(*FULL_FEATURES, "target"))
    model = models.fit_boosted(rows, FULL_FEATURES)
    models.save(model, direction_model_paths(spark, tables_dir)[0])
    return model


def direction_model(spark: SparkSession, tables_dir: str):
    """The saved direction model from the first path holding one; trained
    and saved when none exists yet."""
    model = models.load_first(direction_model_paths(spark, tables_dir))
    return model if model is not None else fit_direction_model(spark, tables_dir)


def train_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job; returns the saved model's feature order, read back
    from the stored model."""
    fit_direction_model(spark, tables_dir)
    saved = models.load_first(direction_model_paths(spark, tables_dir))
    order = models.model_features(saved)
    return spark.createDataFrame(list(enumerate(order, start=1)), "position int, feature string")


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a higher next close and the predicted class for every
    feature row, from the saved direction model."""
    model = direction_model(spark, tables_dir)
    return models.score(model, inputs.features(spark, tables_dir))


def scaler_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_features(spark, tables_dir)


def sequence_windows(spark: SparkSession, tables_dir: str, length: int = 30) -> DataFrame:
    """Thirty-step windows of scaled features, labelled by the next row."""
    return sequences.sequence_windows_in_sample(labelled_features(spark, tables_dir), length)


def latest_sequence(spark: SparkSession, tables_dir: str, length: int = 30) -> DataFrame:
    """The newest 30 feature rows per symbol scaled with the stored training
    scaler (fitted on the labelled rows and kept as a table)."""
    # The feature rows feed both the scaler fit and the newest windows; they
    # are stored once so the feature pipeline runs once.
    features = materialize(spark, inputs.features(spark, tables_dir))
    path = new_table_dir(spark, tables_dir, "sequence_scaler")
    sequences.fit_scaler(labels.forward_label(features)).write.mode("overwrite").parquet(path)
    params = spark.read.parquet(path)
    return sequences.latest_window(features, params, length)


def _split_windows(spark: SparkSession, tables_dir: str, length: int) -> DataFrame:
    """Labelled windows and their chronological split.  Their rows are stored, not the
    far larger windows, which each pass forms anew."""
    rows = materialize(spark, labelled_features(spark, tables_dir).select("symbol", "ts", *sequences.SEQUENCE_FEATURES, "target"))
    return labels.chronological_split(sequences.sequence_windows_in_sample(sequences.dealt_by_windows(rows), length))


def _sequence_model(spark: SparkSession, tables_dir: str, length: int) -> tuple[DataFrame, Callable]:
    """Labelled windows, and a linear model over whole windows fitted with MLlib's
    logistic regression on their chronological training part."""
    windows = _split_windows(spark, tables_dir, length)
    weights = models.fit_sequence_scorer(windows.where(F.col("split") == "train"))
    return windows, models.linear_sequence_model(weights)


def sequence_score(spark: SparkSession, tables_dir: str, length: int = 30) -> DataFrame:
    """Score every window with a sequence model supplied to the Arrow batch scorer."""
    windows, model = _sequence_model(spark, tables_dir, length)
    scored = models.sequence_scores(windows, model, length, len(sequences.SEQUENCE_FEATURES))
    return scored.select("symbol", "ts", "probability", "target", "split")


def recurrent_sequence_score(spark: SparkSession, tables_dir: str, length: int = 30, units: int = 64) -> DataFrame:
    """Score every window with a recurrent model, saved and read back: two recurrent
    layers of ``units``, read out by weights fitted on the training windows."""
    windows = _split_windows(spark, tables_dir, length)
    width = len(sequences.SEQUENCE_FEATURES)
    path = model_dir(spark, tables_dir, "recurrent_sequence")
    recurrent.save_model(spark, recurrent.fit_readout(windows.where(F.col("split") == "train"), recurrent.seeded_layers(width, units)), path)
    model = recurrent.recurrent_sequence_model(recurrent.load_model(spark, path))
    scored = models.sequence_scores(windows, model, length, width)
    return scored.select("symbol", "ts", "probability", "target", "split")


def sequence_outlook(latest: DataFrame, model: Callable, length: int = 30) -> DataFrame:
    """Direction and confidence of each symbol's newest window under ``model``."""
    scored = models.sequence_scores(latest, model, length, len(sequences.SEQUENCE_FEATURES))
    return directional_confidence(scored, keep=("symbol", "ts"))


def live_sequence_score(spark: SparkSession, tables_dir: str, length: int = 30) -> DataFrame:
    """Where the sequence model sees each symbol's next close, from its newest window."""
    _, model = _sequence_model(spark, tables_dir, length)
    return sequence_outlook(latest_sequence(spark, tables_dir, length), model, length)


def live_sequence_signals(spark: SparkSession, tables_dir: str, length: int = 30) -> DataFrame:
    """Direction and confidence of each symbol's newest window, with the day and close it
    ends on."""
    _, model = _sequence_model(spark, tables_dir, length)
    latest = latest_sequence(spark, tables_dir, length)
    scored = models.sequence_scores(latest, model, length, len(sequences.SEQUENCE_FEATURES))
    calls = directional_confidence(scored, keep=("symbol", "ts", "probability"))
    return calls.join(inputs.complete(spark, tables_dir).select("symbol", "ts", "close"), ["symbol", "ts"]).select(
        "symbol", "ts", "close", "probability", "direction", "confidence"
    )


def feature_align(spark: SparkSession, tables_dir: str,
                  features: tuple[str, ...] = ("close", "sma_50", "rsi_14", "vwap_gap")) -> DataFrame:
    """Align feature rows lacking ``sma_50`` to a model's column list: the mean
    close of up to 50 of these rows rebuilds it, and other absent features are 0.0."""
    names = [f"f{i + 1}" for i in range(len(features))]
    return align(inputs.features(spark, tables_dir).drop("sma_50"), features, names=names)
