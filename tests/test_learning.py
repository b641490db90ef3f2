"""Datasets and fits of the direction models, with few trees."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.operators import labels, models
from tickloom.operators.features import FULL_FEATURES, MODEL_FEATURES, feature_align
from tickloom.operators.metrics import classification_metrics
from tickloom.plans import backtests, inputs, learning


@pytest.fixture()
def few_trees(monkeypatch):
    monkeypatch.setitem(models.GBT_PARAMS, "maxIter", 3)
    monkeypatch.setitem(models.BOOSTED_PRESETS["sampled"], "maxIter", 3)
    monkeypatch.setitem(models.RF_PARAMS, "numTrees", 5)


def test_missing_average_is_rebuilt_from_the_rows_given(spark, tables):
    rows = spark.createDataFrame([("A", i, float(i)) for i in range(60)] + [("B", 7, 3.0)], "symbol string, ts int, close double")
    got = {(r.symbol, r.ts): r.sma_50 for r in feature_align(rows, ("close", "sma_50")).collect()}
    assert got == {("A", i): np.mean(range(max(0, i - 49), i + 1)) for i in range(60)} | {("B", 7): 3.0}
    aligned = learning.feature_align(spark, tables("sf0.001")).toPandas().sort_values("ts").groupby("symbol").first()
    assert len(aligned) and (aligned["f1"] == aligned["f2"]).all() and (aligned["f4"] == 0).all()


def test_walk_forward_folds_hold_the_rows_they_should(spark, tables, few_trees):
    folder = tables("sf0.01")
    found = learning.walk_forward_validation(spark, folder, folds=3).orderBy("fold").toPandas()
    rows = inputs.features(spark, folder).select("symbol", "ts", "close").toPandas().sort_values(["symbol", "ts"])
    rows["next_ts"] = rows.groupby("symbol")["ts"].shift(-1)
    rows = rows.dropna()
    dates = sorted(rows["ts"].unique())
    block = rows["ts"].map({d: i * 4 // len(dates) for i, d in enumerate(dates)})
    assert list(found["fold"]) == [1, 2, 3]
    for fold, got in zip((1, 2, 3), found.itertuples()):
        test = rows[block == fold]
        assert (got.test_from, got.test_to, got.n_test) == (test["ts"].min(), test["ts"].max(), len(test))
        assert got.n_train == ((block < fold) & (rows["next_ts"] < test["ts"].min())).sum() < (block < fold).sum()
        assert all(0 <= x <= 1 for x in (got.accuracy, got.precision, got.recall, got.f1, got.roc_auc))


def test_a_fold_without_both_classes_gives_no_row(spark):
    rows = spark.createDataFrame([(dt.datetime(2026, 1, 1 + i), 1) for i in range(10)], "ts timestamp_ntz, target int")
    rows = labels.forward_folds(rows, 4).withColumn("next_ts", F.col("ts") + F.expr("INTERVAL 1 DAY"))
    assert {r.ts.day: r.block for r in rows.collect()} == {d: (d - 1) // 2 for d in range(1, 11)}
    assert learning.fold_metrics(rows, 2) is None and learning.fold_metrics(rows, 9) is None


def test_training_dataset_names_its_features(spark, tables, few_trees):
    folder = tables("sf0.001")
    got = learning.feature_selection_top10(spark, folder).toPandas()
    features = inputs.features(spark, folder).toPandas().set_index(["symbol", "ts"])
    names = list(got["feature_names"][0])
    assert len(set(names)) == 10 and set(names) <= set(MODEL_FEATURES)
    assert all(list(n) == names for n in got["feature_names"])
    assert len(got) == learning.forward_label(spark, folder).count() > 0
    row = got.iloc[len(got) // 2]
    assert list(row["features"]) == list(features.loc[(row["symbol"], row["ts"]), names])


def test_boosted_fit_reports_its_hold_out_rows(spark, tables, few_trees):
    folder = tables("sf0.01")
    got = learning.boosted_train(spark, folder).first()
    split = learning.chronological_split(spark, folder).groupBy("split").count().collect()
    assert {"train": got.n_train, "test": got.n_test} == {r.split: r["count"] for r in split}
    assert all(0 <= got[c] <= 1 for c in ("accuracy", "precision", "recall", "f1", "roc_auc"))


def test_newest_windows_are_called_with_their_close(spark, tables):
    folder = tables("sf0.01")
    calls = learning.live_sequence_signals(spark, folder).toPandas()
    newest = inputs.features(spark, folder).select("symbol", "ts", "close").toPandas().sort_values("ts").groupby("symbol").last()
    assert len(calls) and (calls["confidence"] >= 50).all()
    for call in calls.itertuples():
        assert (call.ts, call.close) == tuple(newest.loc[call.symbol])
        assert call.direction == ("BULLISH" if call.probability > 0.5 else "BEARISH")


def test_metrics_of_no_rows_are_zero(spark):
    nothing = spark.createDataFrame([], "target int, prediction int")
    assert classification_metrics(nothing, ()).first().n in (0, None)


def test_training_job_saves_the_order_of_its_features(spark, tables, few_trees):
    folder = tables("sf0.001")
    saved = learning.train_direction_model(spark, folder).orderBy("position").collect()
    assert [tuple(r) for r in saved] == list(enumerate(FULL_FEATURES, start=1))
    scored = learning.batch_score(spark, folder).toPandas()
    assert len(scored) == inputs.features(spark, folder).count() and not scored.duplicated(["symbol", "ts"]).any()
    assert scored["probability"].between(0, 1).all() and (scored["prediction"] == (scored["probability"] > 0.5)).all()


def test_importances_are_shares_with_ten_on_top(spark, tables, few_trees):
    folder = tables("sf0.001")
    found = learning.feature_importance(spark, folder).toPandas().sort_values("rank")
    assert set(found["feature"]) == set(MODEL_FEATURES) and list(found["rank"]) == list(range(1, 17))
    assert found["importance"].sum() == pytest.approx(1) and found["importance"].is_monotonic_decreasing
    assert list(found["top"]) == [True] * 10 + [False] * 6
    rows = learning.ml_ready_features(spark, folder)
    assert rows.columns == ["symbol", "ts", *[f"top_{i}" for i in range(1, 11)], "close", "target"]
    assert rows.count() == learning.forward_label(spark, folder).count()


@pytest.mark.parametrize("job", [learning.sequence_score, learning.recurrent_sequence_score])
def test_every_window_is_scored(spark, tables, job):
    folder = tables("sf0.001")
    scored = job(spark, folder).toPandas()
    windows = learning.sequence_windows(spark, folder).select("symbol", "ts", "target").toPandas()
    assert len(scored.merge(windows, on=["symbol", "ts", "target"])) == len(windows) == len(scored) > 0
    assert scored["probability"].between(0, 1).all() and set(scored["split"]) == {"train", "test"}


def test_research_chain_tests_each_symbol_once(spark, tables, few_trees):
    figures = backtests.research_backtest(spark, tables("sf0.01")).toPandas()
    assert len(figures) and not figures.duplicated("symbol").any()
    assert (figures["n_trades"] >= 0).all() and figures["win_rate"].between(0, 1).all()
