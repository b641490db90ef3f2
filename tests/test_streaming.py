"""Streaming jobs equal the batch results whatever the batch sizes, across a
stop and restart on the same checkpoint."""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickloom.operators.resample import clock_hours
from tickloom.operators.strategy import hysteresis_signal
from tickloom.plans import indicators, inputs, streams
from tickloom.streaming import jobs


def _split(table, order_col: str, parts: int, folder: str, stem: str) -> list[str]:
    """Write ``table`` as ``parts`` files in ``order_col`` order, oldest file first."""
    ordered = table.sort_by(order_col)
    size = -(-ordered.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{stem}-{i:03d}.parquet")
        pq.write_table(ordered.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


@pytest.fixture()
def staged(tables):
    """A landing folder that receives the feed in two steps, and a scratch folder."""
    source = tables("sf0.01")
    landing = tempfile.mkdtemp(prefix="landing-")
    hold = tempfile.mkdtemp(prefix="hold-")
    work = tempfile.mkdtemp(prefix="work-")
    return source, landing, hold, work


def _run_in_two_steps(start, landing, held, **kwargs):
    """Run with two of four files present, stop, land the rest, restart."""
    first, rest = held[:2], held[2:]
    for path in first:
        os.replace(path, os.path.join(landing, os.path.basename(path)))
    q = start(**kwargs, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None
    for path in rest:
        os.replace(path, os.path.join(landing, os.path.basename(path)))
    q = start(**kwargs, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


def test_daily_bars_upsert_equals_batch(spark, staged):
    source, landing, hold, work = staged
    feed = pq.read_table(os.path.join(source, "bar_feed.parquet"))
    held = _split(feed, "arrival", 4, hold, "bar_feed")
    _run_in_two_steps(
        lambda **kw: jobs.start_daily_bars_upsert(spark, landing, f"{work}/t", f"{work}/c", **kw), landing, held
    )
    actual = jobs.read_daily_bars_target(spark, f"{work}/t").toPandas()
    expected = inputs.daily(spark, source).toPandas()
    assert_same(actual, expected, rtol=0, atol=0)


def test_hot_pair_hourly_equals_batch(spark, staged):
    source, landing, hold, work = staged
    feed = pq.read_table(os.path.join(source, "bar_feed.parquet"))
    held = _split(feed, "arrival", 4, hold, "bar_feed")
    _run_in_two_steps(
        lambda **kw: jobs.start_hot_pair_hourly(spark, landing, f"{work}/m", f"{work}/t", f"{work}/c", **kw),
        landing, held,
    )
    actual = jobs.read_hourly_target(spark, f"{work}/t").toPandas()
    expected = clock_hours(inputs.minutes(spark, source)).toPandas()
    assert len(expected) > 0
    assert_same(actual, expected)


def test_recurrences_equal_batch_with_late_bars(spark, staged):
    source, landing, hold, work = staged
    feed = pq.read_table(os.path.join(source, "bar_feed.parquet"))
    held = _split(feed, "arrival", 4, hold, "bar_feed")
    _run_in_two_steps(
        lambda **kw: jobs.start_recurrence_indicators(spark, landing, f"{work}/t", f"{work}/c", **kw), landing, held
    )
    actual = jobs.read_recurrence_target(spark, f"{work}/t")
    ema = indicators.ema(spark, source)
    macd = indicators.macd(spark, source)
    rsi = indicators.rsi_wilder(spark, source)
    atr = indicators.atr(spark, source)
    expected = ema.join(macd, ["symbol", "ts"]).join(rsi, ["symbol", "ts"]).join(atr, ["symbol", "ts"])
    assert_same(actual.toPandas(), expected.select(*actual.columns).toPandas())


def test_signal_state_equals_batch(spark, staged):
    source, landing, hold, work = staged
    scores = pq.read_table(os.path.join(source, "model_scores.parquet"))
    # Score ids are not in date order within a file split, so later files
    # carry dates before ones already seen.
    shuffled = scores.append_column("_k", pc.multiply(pc.bit_wise_and(scores["score_id"], 7), 1)).sort_by("_k").drop(["_k"])
    held = _split(shuffled.append_column("_order", pc.bit_wise_and(shuffled["score_id"], 7)), "_order", 4, hold,
                  "model_scores")
    _run_in_two_steps(
        lambda **kw: jobs.start_signal_state(spark, landing, f"{work}/t", f"{work}/c", **kw), landing, held
    )
    actual = jobs.read_signal_target(spark, f"{work}/t").toPandas()
    batch = hysteresis_signal(inputs.scores(spark, source), 0.6, 0.4)
    expected = batch.select("model_name", "symbol", "ts", "probability", F.col("signal").cast("int")).toPandas()
    assert_same(actual, expected, rtol=0, atol=0)


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_stream_jobs_read_both_layouts_of_a_table(spark, tables, tmp_path, layout):
    source = folder = tables("sf0.001")
    if layout == "folder":
        folder = str(tmp_path)
        for name in ("bar_feed", "model_scores"):
            spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert_same(streams.stream_daily_bars_upsert(spark, folder).toPandas(), inputs.daily(spark, source).toPandas(), rtol=0, atol=0)
    assert_same(streams.stream_hot_pair_hourly_bars(spark, folder).toPandas(), clock_hours(inputs.minutes(spark, source)).toPandas())
    emas = streams.stream_recurrence_indicators(spark, folder).select("symbol", "ts", "ema_20").toPandas()
    assert_same(emas, indicators.ema(spark, source).toPandas())
    batch = hysteresis_signal(inputs.scores(spark, source), 0.6, 0.4)
    assert_same(streams.stream_signal_state(spark, folder).toPandas(), batch.withColumn("signal", F.col("signal").cast("int")).toPandas(), rtol=0, atol=0)


def test_a_repeated_batch_replaces_only_its_own_rows(spark, tmp_path):
    from tickloom.streaming.store import compact, current_rows, write_batch

    path, other = str(tmp_path / "t"), str(tmp_path / "compacted")
    schema = "symbol string, ts int, close double"
    write_batch(spark.createDataFrame([], schema), path, 0)
    write_batch(spark.createDataFrame([("A", 1, 1.0), ("B", 1, 2.0)], schema), path, 1)
    write_batch(spark.createDataFrame([("A", 1, 9.0)], schema), path, 2)
    write_batch(spark.createDataFrame([("A", 1, 3.0), ("A", 2, 4.0)], schema), path, 2)

    def rows(folder):
        return sorted((r.symbol, r.ts, r.close) for r in current_rows(spark.read.parquet(folder), ("symbol", "ts")).collect())

    assert rows(path) == [("A", 1, 3.0), ("A", 2, 4.0), ("B", 1, 2.0)]
    compact(spark, path, other, ("symbol", "ts"))
    assert rows(other) == rows(path)
    write_batch(spark.createDataFrame([("B", 1, 5.0)], schema), other, 3)
    assert rows(other)[-1] == ("B", 1, 5.0)


def test_hourly_bars_start_with_a_batch_without_minutes(spark, tables, tmp_path):
    feed = pq.read_table(os.path.join(tables("sf0.001"), "bar_feed.parquet"))
    minute = pc.equal(feed["bar_interval"], "1m")
    (tmp_path / "in").mkdir()
    for i, part in enumerate((feed.filter(pc.invert(minute)), feed.filter(minute))):
        pq.write_table(part, tmp_path / "in" / f"bar_feed-{i}.parquet")
        os.utime(tmp_path / "in" / f"bar_feed-{i}.parquet", (1000 + i, 1000 + i))
    target = str(tmp_path / "t")
    jobs.start_hot_pair_hourly(spark, str(tmp_path / "in"), str(tmp_path / "m"), target, str(tmp_path / "c"),
                               max_files_per_trigger=1).awaitTermination()
    expected = clock_hours(inputs.minutes(spark, tables("sf0.001"))).toPandas()
    assert_same(jobs.read_hourly_target(spark, target).toPandas(), expected)
