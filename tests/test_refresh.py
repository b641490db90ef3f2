"""The stored feature table stays equal to a full rebuild."""

import glob
import os

from pyspark.sql import functions as F

from tests.compare import assert_same
from tickloom.plans import inputs
from tickloom.plans.refresh import refresh_features, stored_features


def test_refresh_equals_a_rebuild_and_rewrites_only_what_changed(spark, tables, tmp_path):
    folder, path = tables("sf0.01"), str(tmp_path / "features")
    feed, panel = inputs.table(spark, folder, "bar_feed"), inputs.panel(spark, folder)
    cut = feed.where("bar_interval = '1d'").agg(F.expr("percentile_approx(arrival, 0.97)")).first()[0]
    early = feed.where(F.col("arrival") < F.lit(cut))
    built = refresh_features(early, panel, path).toPandas()
    assert (built["rows_before"] == 0).all() and built["rows_after"].sum() > 0
    files = set(glob.glob(f"{path}/rows/*/*.parquet"))
    times = {f: os.stat(f).st_mtime_ns for f in files}

    report = refresh_features(feed, panel, path).toPandas().set_index("symbol")
    assert files < set(glob.glob(f"{path}/rows/*/*.parquet")) and times == {f: os.stat(f).st_mtime_ns for f in files}
    assert_same(stored_features(spark, path).toPandas(), inputs.features(spark, folder).toPandas(), rtol=0, atol=0)

    key = ["symbol", "ts"]
    before = inputs.complete_bars(inputs.daily_bars(early)).select(*key)
    gained = inputs.complete(spark, folder).select(*key).join(before, key, "left_anti").toPandas().groupby("symbol")["ts"].agg(["count", "min"])
    assert 0 < len(gained) < len(built)
    assert dict(report["new_bars"]) == dict(gained["count"]) and (report["first_new_ts"] == gained["min"].reindex(report.index)).all()
    sizes = inputs.features(spark, folder).groupBy("symbol").count().toPandas().set_index("symbol")["count"]
    assert dict(report["rows_after"]) == {s: sizes.get(s, 0) for s in report.index}

    assert refresh_features(feed, panel, path).count() == 0
    assert stored_features(spark, path).count() == sizes.sum()
