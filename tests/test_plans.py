"""Physical plans: shuffles, pushed filters, group limits, no row-at-a-time Python."""

import collections
import contextlib
import io
import re

import pytest

from tickloom.plans import bars, indicators, inputs, scores, statistics


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(tables):
    return tables("sf0.001")


def test_feature_table_shuffles_bars_once_by_symbol(spark, small):
    plan = executed(inputs.features(spark, small))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan


def test_windows_share_one_exchange(spark, small):
    for job in (indicators.sma, indicators.bollinger_bands, indicators.cmf, statistics.summary_stats):
        plan = executed(job(spark, small))
        assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1, job.__name__


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_bounds_reach_the_parquet_scan(spark, small):
    plan = formatted(bars.bars_range_scan(spark, small))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "bar_interval" in line][0]
    assert "GreaterThanOrEqual(ts" in pushed and "LessThan(ts" in pushed


def test_top_k_is_limited_before_the_shuffle(spark, small):
    for job in (scores.rank_by_confidence, bars.latest_bars_tail):
        assert "WindowGroupLimit" in executed(job(spark, small)), job.__name__


def test_no_row_at_a_time_python(spark, small):
    for job in (indicators.ema, statistics.weekday_kruskal, scores.roc_auc, bars.clean_calendar_series):
        assert "BatchEvalPython" not in executed(job(spark, small)), job.__name__


def test_panel_is_broadcast_only_below_its_row_bound(spark, small):
    from tests.compare import assert_same
    from tickloom.operators.enrich import join_panel

    daily = inputs.complete(spark, small).select("symbol", "ts", "close")
    panel = inputs.panel(spark, small)
    checked = join_panel(daily, panel)
    assert "BroadcastHashJoin" in executed(checked)
    over_bound = join_panel(daily, panel, max_broadcast_rows=1)
    assert "broadcast" in checked._jdf.queryExecution().logical().toString()
    assert "broadcast" not in over_bound._jdf.queryExecution().logical().toString()
    assert_same(over_bound.toPandas(), checked.toPandas())


def test_performance_report_formats_every_summary_row(spark, small):
    figures = scores.performance_summary(spark, small).toPandas()
    report = scores.performance_report(spark, small).toPandas()
    assert len(report) == len(figures)
    merged = figures.merge(report, on=["model_name", "symbol"], suffixes=("", "_text"))
    for _, row in merged.iterrows():
        assert row.total_return_text == f"{row.total_return * 100:.2f}%" or abs(
            float(row.total_return_text[:-1]) - row.total_return * 100) <= 0.005 + 1e-9
        assert row.n_trades_text == f"{int(row.n_trades):,}"


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_partitioned_write_keeps_each_small_value_in_one_file(spark, tmp_path, adaptive):
    import glob

    from tickloom.sources.sinks import write_partitioned

    df = spark.range(4000).selectExpr("CAST(id % 7 AS STRING) AS symbol", "id", "CAST(id AS DOUBLE) AS ts").repartition(16)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        write_partitioned(df, str(tmp_path / "t"), "symbol")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    folders = glob.glob(str(tmp_path / "t" / "symbol=*"))
    assert len(folders) == 7
    assert all(len(glob.glob(f + "/*.parquet")) == 1 for f in folders)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 4000


def test_first_delivery_collapses_a_hot_bar_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from tickloom.sources.feed import first_delivery

    # One bar delivered 30,000 times (a third of all rows) beside 60,000 bars
    # delivered once; two copies share the earliest arrival, so the smaller
    # row id must win.
    hot = spark.range(30000).select(
        F.lit("HOT").alias("symbol"), F.lit(0).alias("ts"), (F.lit(50000) - F.col("id") % 15000).alias("arrival"),
        (F.col("id") + 1000).alias("row_id"), F.col("id").cast("double").alias("close"),
    )
    cold = spark.range(60000).select(
        F.concat(F.lit("S"), (F.col("id") % 100).cast("string")).alias("symbol"), F.col("id").alias("ts"),
        F.col("id").alias("arrival"), (F.col("id") + 100000).alias("row_id"), F.lit(1.0).alias("close"),
    )
    rows = hot.unionByName(cold).repartition(8)
    out = first_delivery(rows, ("symbol", "ts"), ("arrival", "row_id", "close"))
    plan = executed(out)
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(symbol")
    got = out.where("symbol = 'HOT'").collect()
    # Copies 14999 and 29999 share the earliest arrival, 35001.
    assert [(r.arrival, r.row_id, r.close) for r in got] == [(35001, 15999, 14999.0)]
    assert out.count() == 60001


def test_latest_report_is_found_from_the_folder_listing(spark, tmp_path):
    from pyspark.sql import functions as F

    from tickloom.sources.sinks import read_latest_csv, write_dated_csv

    schema = "ticker string, confidence double, report_date string"
    path = str(tmp_path / "reports")
    with pytest.raises(Exception):
        read_latest_csv(spark, path, spark.createDataFrame([], schema).schema)
    stored = spark.createDataFrame([], schema).schema
    older = spark.createDataFrame([("AAA", 40.0), ("BBB", 60.0)], "ticker string, confidence double")
    newer = spark.createDataFrame([("CCC", 55.5), ("DDD", 70.25)], "ticker string, confidence double")
    write_dated_csv(older, path, "2026-12-30", order=(F.col("confidence").desc(),))
    write_dated_csv(newer, path, "2026-12-31", order=(F.col("confidence").desc(),))
    latest = read_latest_csv(spark, path, stored)
    assert sorted((r.ticker, r.confidence, r.report_date) for r in latest.collect()) == [
        ("CCC", 55.5, "2026-12-31"), ("DDD", 70.25, "2026-12-31")]
    assert "PartitionFilters: [isnotnull(report_date" in formatted(latest)
    # Rerunning a date replaces that date's report and keeps the others.
    write_dated_csv(newer.where("ticker = 'DDD'"), path, "2026-12-31")
    assert [r.ticker for r in read_latest_csv(spark, path, stored).collect()] == ["DDD"]
    assert spark.read.schema(stored).option("header", True).csv(path).count() == 3
    write_dated_csv(newer.limit(0), path, "2026-12-31")
    assert read_latest_csv(spark, path, stored).count() == 0


def test_scan_reports_whatever_is_scored_or_skipped(spark, tmp_path, monkeypatch, caplog):
    from tickloom.plans import scan

    folder = str(tmp_path)
    rows = [("AAA", 10.0, "USD", scan.BUY, 61.5), ("BBB", 20.0, "USD", scan.SELL, 44.0), ("CCC", 5.0, "VND", scan.BUY, 61.5)]
    schema = "ticker string, price double, currency string, signal string, confidence double"
    skips = [(f"S{i:02d}", 3, "only 3 bars, 50 needed") for i in range(20)] + [("S20", 0, "no bars in the lookback window")]

    def stored(scored, skipped):
        frames = spark.createDataFrame(scored, schema), spark.createDataFrame(skipped, "symbol string, n_bars long, reason string")
        monkeypatch.setattr(scan, "scan", lambda *_: frames)
        caplog.clear()
        returned = [r.ticker for r in scan.watchlist_scan(spark, folder).collect()]
        assert [r.ticker for r in scan.report_latest_scan(spark, folder).collect()] == returned
        counts = collections.Counter(reason for _, _, reason in skipped)
        assert [m.split(" skipped ")[1] for m in caplog.messages if "skipped" in m] == [f"{n}: {reason}" for reason, n in sorted(counts.items())]
        stored_skips = spark.read.option("header", True).csv(scan.report_dir(spark, folder, "daily_scan_skipped"))
        assert sorted(r.symbol for r in stored_skips.collect()) == [symbol for symbol, _, _ in skipped]
        return returned

    assert stored(rows, []) == ["AAA", "CCC", "BBB"]
    assert stored(rows[:1], skips[:2]) == ["AAA"]
    assert stored([], skips) == []


def test_live_signal_has_levels_for_its_stance(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tickloom.plans import scan

    latest = spark.createDataFrame([("UP", 1, 100.0, 2.0, 0.9), ("FLAT", 1, 100.0, 2.0, 0.3), ("DOWN", 1, 100.0, 2.0, 0.1)],
                                   "symbol string, ts int, close double, atr double, p double")
    monkeypatch.setattr(scan.models, "score", lambda _, rows, keep: rows.select(*keep, F.col("p").alias("probability")))
    got = {r.symbol: (r.stance, r.zone_low, r.stop, r.target) for r in scan.live_signals(None, latest).collect()}
    assert got == {"UP": ("BULLISH", 99.6, 97.0, 106.0), "FLAT": ("NEUTRAL", None, 97.0, None), "DOWN": ("BEARISH", None, None, None)}


def test_newest_window_gives_direction_and_confidence(spark):
    import numpy as np

    from tickloom.operators.models import linear_sequence_model
    from tickloom.operators.sequences import SEQUENCE_FEATURES
    from tickloom.plans.learning import sequence_outlook

    width = len(SEQUENCE_FEATURES)
    windows = spark.createDataFrame([("A", 1, [[1.0] * width] * 2), ("B", 1, [[0.0] * width] * 2)], "symbol string, ts int, x array<array<double>>")
    model = linear_sequence_model(np.array([-1.0] + [1.0 / width] * (2 * width)))
    got = {r.symbol: (r.direction, r.confidence) for r in sequence_outlook(windows, model, 2).collect()}
    assert got["A"] == ("BULLISH", pytest.approx(100 / (1 + np.exp(-1))))
    assert got["B"] == ("BEARISH", pytest.approx(100 / (1 + np.exp(-1))))


def test_stored_bars_hold_this_run_only_and_earlier_results_stay(spark, tables, tmp_path):
    from tickloom.plans import bars

    feed = spark.read.parquet(f"{tables('sf0.001')}/bar_feed.parquet")
    gone = feed.where("bar_interval = '1d'").first().symbol
    path = str(tmp_path / "bar_feed.parquet")
    feed.write.parquet(path)
    first = bars.daily_bars(spark, str(tmp_path))
    before = first.count()
    feed.where(feed.symbol != gone).write.mode("overwrite").parquet(path)
    for job in (bars.daily_bars, bars.replace_symbol_rows):
        assert job(spark, str(tmp_path)).where(f"symbol = '{gone}'").count() == 0
    assert first.count() == before and first.where(f"symbol = '{gone}'").count() > 0


def test_latest_sequence_against_a_brute_force_window(spark, small):
    import numpy as np

    from tickloom.operators.labels import forward_label
    from tickloom.operators.sequences import SEQUENCE_FEATURES
    from tickloom.plans import learning

    features = inputs.features(spark, small)
    feats = features.toPandas().sort_values(["symbol", "ts"])
    fitted = forward_label(features).select("symbol", "ts").toPandas()
    got = {r.symbol: (r.ts, np.array(r.x, dtype=float)) for r in learning.latest_sequence(spark, small).collect()}
    expected = {}
    for symbol, rows in feats.groupby("symbol"):
        if len(rows) < 30:
            continue
        fit = rows.merge(fitted[fitted.symbol == symbol], on=["symbol", "ts"])
        lo, hi = fit[list(SEQUENCE_FEATURES)].min(), fit[list(SEQUENCE_FEATURES)].max()
        tail = rows.tail(30)[list(SEQUENCE_FEATURES)]
        scaled = (tail - lo) / (hi - lo)
        scaled.loc[:, hi == lo] = 0.0
        expected[symbol] = (rows.ts.iloc[-1], scaled.to_numpy(dtype=float))
    assert set(got) == set(expected)
    for symbol, (ts, x) in expected.items():
        assert got[symbol][0] == ts.to_pydatetime()
        assert np.allclose(got[symbol][1], x, rtol=1e-6, atol=1e-6)


def test_kline_quarantine_holds_exactly_the_unparsable_bodies(spark, tables):
    import json

    from tests.compare import duckdb_result
    from tickloom.plans import markets
    from tickloom.plans.storage import table_dir

    folder = tables("odd")
    markets.kline_bars(spark, folder)
    stored = spark.read.parquet(table_dir(spark, folder, "kline_quarantine")).toPandas()
    raw = duckdb_result(folder, "SELECT fetch_id, payload FROM kline_payloads")

    def unparsable(body):
        try:
            rows = json.loads(body)
        except ValueError:
            return True
        return not isinstance(rows, list) or any(not isinstance(r, list) for r in rows)

    want = sorted(int(f) for f, p in zip(raw.fetch_id, raw.payload) if unparsable(p))
    assert sorted(int(f) for f in stored.fetch_id) == want
    assert want
