"""Model properties: importances, probabilities, persistence, metric ranges."""

import random

import pytest
from pyspark.sql import functions as F

from tickloom.operators import models


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        f = [rng.random() for _ in range(4)]
        rows.append((*f, int(f[2] > 0.5)))
    return spark.createDataFrame(rows, "f1 double, f2 double, f3 double, f4 double, target int")


def test_planted_feature_ranks_first_and_importances_sum_to_one(spark, planted):
    imp = models.forest_importance(spark, planted, ["f1", "f2", "f3", "f4"], top=2, numTrees=20).orderBy("rank").collect()
    assert imp[0].feature == "f3"
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-6)
    assert [r.rank for r in imp] == [1, 2, 3, 4]
    assert [r.top for r in imp] == [True, True, False, False]
    assert all(a.importance >= b.importance for a, b in zip(imp, imp[1:]))


def test_boosted_model_scores_probabilities_and_survives_a_reload(spark, planted, tmp_path):
    feats = ["f1", "f2", "f3", "f4"]
    model = models.fit_boosted(planted, feats, maxIter=5)
    keyed = planted.withColumn("row", F.monotonically_increasing_id())
    scored = models.score(model, keyed, keep=("row",))
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    path = str(tmp_path / "model")
    models.save(model, path)
    again = models.load_first([str(tmp_path / "missing"), path])
    assert models.model_features(again) == feats
    (tmp_path / "broken").mkdir()
    with pytest.raises(Exception):
        models.load_first([str(tmp_path / "broken"), path])
    rescored = models.score(again, keyed, keep=("row",))
    assert scored.orderBy("row").collect() == rescored.orderBy("row").collect()


def test_scoring_matches_columns_by_name(spark, planted):
    feats = ["f1", "f2", "f3", "f4"]
    model = models.fit_boosted(planted, feats, maxIter=3)
    shuffled = planted.select("f4", "target", "f2", "f1", "f3").withColumn("row", F.monotonically_increasing_id())
    a = models.score(model, shuffled, keep=("row",)).orderBy("row").collect()
    b = models.score(model, shuffled.select("row", *feats, "target"), keep=("row",)).orderBy("row").collect()
    assert a == b


def test_positive_weight_is_the_class_ratio(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "target int")
    weights = sorted(r.weight for r in models.with_positive_weight(df).collect())
    assert weights == [1.0, 1.0, 1.0, 3.0]
