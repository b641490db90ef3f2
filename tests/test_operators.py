"""Hand-worked cases for single operators on small frames built here."""

import datetime as dt
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.functions.distributions import chi2_upper_tail, f_upper_tail, normal_quantile
from tickloom.operators import clean, labels, metrics, scan, sequences, stats, strategy
from tickloom.operators.enrich import fill_along_series
from tickloom.operators.features import feature_table
from tickloom.operators.indicators import obv_col, rsi_simple_col
from tickloom.operators.recurrences import ewm, rsi_wilder, span_alpha
from tickloom.operators.resample import weekly
from tickloom.operators.symbols import qualify_vn
from tickloom.sources.macro import macro_panel
from tickloom.sources.vietnam import parse_quotes, vn_bars_from_parsed

D = dt.datetime


def bars_frame(spark, closes, symbol="AAA", start=D(2024, 1, 1), **cols):
    rows = []
    for i, c in enumerate(closes):
        extra = {k: v[i] for k, v in cols.items()}
        rows.append({"symbol": symbol, "ts": start + dt.timedelta(days=i), "close": c, **extra})
    return spark.createDataFrame(rows).withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def col_values(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]


def test_text_placeholder_is_missing_and_the_row_dropped(spark):
    raw = spark.createDataFrame(
        [(1, "FPT", "2024-01-02", None, "1", "2", "0.5", "n/a", "10", D(2024, 1, 3)),
         (2, "FPT", None, "2024-01-03 00:00:00", " 1.5 ", "2", "1", "1.8", "-", D(2024, 1, 4)),
         (3, "FPT", "2024-01-04", None, "1", "2", "1", "1.9", "12", D(2024, 1, 5))],
        "quote_id long, symbol string, time string, trading_date string, open string, high string, low string, "
        "close string, volume string, fetched_at timestamp_ntz",
    )
    parsed = parse_quotes(raw)
    assert col_values(parsed, "close", "quote_id") == [None, 1.8, 1.9]
    bars = vn_bars_from_parsed(parsed).collect()
    assert [(r.symbol, r.close) for r in bars] == [("FPT.VN", 1.9)]


def test_vn_suffix_rule(spark):
    df = spark.createDataFrame([(s,) for s in ["FPT", "JPM", "AAPL", "^DJ", "fpt", "123", "ABC.VN"]], "raw string")
    got = {r.raw: r.q for r in df.select("raw", qualify_vn(F.col("raw")).alias("q")).collect()}
    assert got == {"FPT": "FPT.VN", "JPM": "JPM.VN", "AAPL": "AAPL", "^DJ": "^DJ", "fpt": "fpt", "123": "123",
                   "ABC.VN": "ABC.VN"}
    exempt = df.select(qualify_vn(F.col("raw"), ["JPM"]).alias("q")).collect()
    assert "JPM" in {r.q for r in exempt}


def test_business_day_calendar_fills_monday_from_friday(spark):
    daily = spark.createDataFrame(
        [("AAA", D(2024, 1, 5), 1.0, 1.0, 1.0, 1.0, 1.0, 5.0), ("AAA", D(2024, 1, 6), 2.0, 2.0, 2.0, 2.0, 2.0, 6.0),
         ("AAA", D(2024, 1, 9), 3.0, 3.0, 3.0, 3.0, 3.0, 7.0)],
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, adj_close double, volume double",
    )
    out = clean.business_day_calendar(daily).orderBy("ts").collect()
    assert [(r.ts.day, r.close, r.volume) for r in out] == [(5, 1.0, 5.0), (8, 1.0, 0.0), (9, 3.0, 7.0)]
    again = clean.business_day_calendar(clean.business_day_calendar(daily)).orderBy("ts").collect()
    assert again == out


def test_forward_then_backward_fill(spark):
    df = bars_frame(spark, [None, 5.0, None, 7.0])
    out = fill_along_series(df, ["close"])
    assert col_values(out, "close") == [5.0, 5.0, 5.0, 7.0]


def test_iqr_fences_and_clip(spark):
    df = bars_frame(spark, [1.0, 2.0, 4.0, 8.0, 16.0, 50.0, None])
    counts = clean.iqr_outlier_counts(df, ["close"]).collect()[0]
    assert (counts.q1, counts.q3, counts.lower, counts.upper, counts.n_outliers) == (2.5, 14.0, -14.75, 31.25, 1)
    assert col_values(clean.iqr_clip(df, ["close"]), "close") == [1.0, 2.0, 4.0, 8.0, 16.0, 31.25, None]


def test_scalers(spark):
    df = bars_frame(spark, [1.0, 2.0, 3.0])
    std = col_values(clean.scale_standard(df, ["close"]), "close")
    assert std == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert col_values(clean.scale_minmax(df, ["close"]), "close") == [0.0, 0.5, 1.0]
    assert col_values(clean.scale_robust(df, ["close"]), "close") == [-1.0, 0.0, 1.0]
    const = bars_frame(spark, [4.0, 4.0])
    assert col_values(clean.scale_minmax(const, ["close"]), "close") == [0.0, 0.0]
    assert col_values(clean.scale_standard(const, ["close"]), "close") == [0.0, 0.0]


def test_weekly_bars_are_labelled_by_sunday(spark):
    daily = spark.createDataFrame(
        [("AAA", D(2024, 1, 3), 1.0), ("AAA", D(2024, 1, 7, 15), 2.0), ("AAA", D(2024, 1, 8), 4.0)],
        "symbol string, ts timestamp_ntz, volume double",
    ).withColumns({c: F.lit(1.0) for c in ("open", "high", "low", "close", "adj_close")})
    out = weekly(daily).orderBy("ts").collect()
    assert [(r.ts, r.volume) for r in out] == [(D(2024, 1, 7), 3.0), (D(2024, 1, 14), 4.0)]


def test_bias_corrected_moments_and_constant_columns(spark):
    df = bars_frame(spark, [1.0, 2.0, 4.0, 8.0, 16.0, 50.0], open=[3.0] * 6)
    out = {r.column_name: r for r in stats.shape_stats(df, ["close", "open"]).collect()}
    assert out["close"].skewness == pytest.approx(2.026899, abs=1e-6)
    assert out["close"].kurtosis == pytest.approx(4.213551, abs=1e-6)
    assert (out["open"].skewness, out["open"].kurtosis) == (0.0, 0.0)
    corr = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["close", "open"]).collect()}
    assert corr[("close", "open")] is None and corr[("open", "open")] is None and corr[("close", "close")] == 1.0


def test_macro_panel_uses_first_series_dates(spark):
    macro = spark.createDataFrame(
        [("DLRX", D(2024, 1, 1), 1.0), ("DLRX", D(2024, 1, 3), 2.0), ("EQX500", D(2024, 1, 1), 10.0),
         ("EQX500", D(2024, 1, 2), 20.0)],
        "series string, ts timestamp_ntz, close double",
    )
    out = macro_panel(macro).orderBy("ts").collect()
    assert [(r.ts.day, r.dxy, r.sp500) for r in out] == [(1, 1.0, 10.0), (3, 2.0, 10.0)]


def test_ewm_span_three():
    got = ewm([10, 11, 13, 12, 12, 15], span_alpha(3))
    assert got == pytest.approx([10, 10.5, 11.75, 11.875, 11.9375, 13.46875])


def test_rsi_on_flat_closes(spark):
    assert rsi_wilder([5.0] * 20)[13:].tolist() == [100.0] * 7
    df = bars_frame(spark, [5.0] * 20)
    assert col_values(df.withColumn("r", rsi_simple_col(14)), "r") == [None] * 20


def test_obv(spark):
    df = bars_frame(spark, [10.0, 10.0, 9.0, 11.0], volume=[1.0, 2.0, 3.0, 4.0])
    assert col_values(df.withColumn("obv", obv_col()), "obv") == [1.0, 3.0, 0.0, 4.0]


def _varying_bars(spark, n):
    closes = [100 + (i % 7) - (i % 3) * 0.5 for i in range(n)]
    return bars_frame(
        spark, closes, open=closes, high=[c + 1 for c in closes], low=[c - 1 for c in closes],
        volume=[1000.0 + i for i in range(n)],
    ).select("symbol", "ts", "open", "high", "low", "close", "volume")


def test_feature_table_needs_fifty_bars(spark):
    panel = spark.createDataFrame(
        [(D(2024, 1, 1) + dt.timedelta(days=i), 100.0, 4000.0) for i in range(60)], "ts timestamp_ntz, dxy double, sp500 double"
    )
    assert feature_table(_varying_bars(spark, 49), panel).count() == 0
    assert feature_table(_varying_bars(spark, 50), panel).count() == 1


def test_buckets_round_half_to_even(spark):
    df = spark.createDataFrame([(25.0,), (35.0,), (45.0,)], "k double")
    assert [r.b for r in df.select(stats.rounded_bucket(F.col("k"), 10).alias("b")).collect()] == [20.0, 40.0, 40.0]


def test_labels(spark):
    df = bars_frame(spark, [10.0, 11.0, 11.0])
    assert col_values(labels.forward_label(df), "target") == [1, 0]
    assert col_values(labels.next_close_label(df), "target") == [1, 0, 0]
    rows = bars_frame(spark, [float(i) for i in range(90)])
    split = labels.chronological_split(rows, 0.3)
    assert split.where("split = 'train'").count() == 62


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "target int, probability double")
    assert metrics.roc_auc(df, ()).collect()[0].auc == pytest.approx(0.875)


def test_sequence_windows(spark):
    rows = bars_frame(spark, [float(i) for i in range(32)], target=[i % 2 for i in range(32)])
    feats = ("close",)
    params = sequences.fit_scaler(rows, feats)
    out = sequences.sequence_windows(rows, params, 30, feats).orderBy("ts").collect()
    assert sequences.sequence_windows_in_sample(rows, 30, feats).orderBy("ts").collect() == out
    assert len(out) == 2
    assert out[0].target == 0 and len(out[0].x) == 30 and out[0].x[0][0] == 0.0
    assert out[0].x[29][0] == pytest.approx(29 / 31)


def test_hysteresis(spark):
    df = bars_frame(spark, [1.0] * 5, probability=[0.5, 0.6, 0.3, 0.29, 0.5]).withColumn("model_name", F.lit("m"))
    out = strategy.hysteresis_signal(df, 0.6, 0.3)
    assert col_values(out, "signal") == [0, 1, 1, 0, 0]
    with pytest.raises(ValueError):
        strategy.hysteresis_signal(df, 0.3, 0.6)


def test_ledger_and_figures(spark):
    df = bars_frame(spark, [100.0, 110.0, 99.0, 99.0], signal=[1, 1, 0, 0])
    ledger = strategy.strategy_ledger(df, ("symbol",))
    assert col_values(ledger, "equity_strategy") == pytest.approx([10000, 10990, 9891, 9881.109])
    figures = strategy.backtest(df, ("symbol",)).collect()[0]
    assert figures.n_trades == 2 and figures.win_rate == 0.5
    assert figures.max_dd_strategy == pytest.approx(0.1009, abs=1e-4)


def test_trade_plan_and_stance(spark):
    latest = spark.createDataFrame([("AAA", D(2024, 1, 1), 100.0, 2.0, 1.0)],
                                   "symbol string, ts timestamp_ntz, close double, atr double, mean_range double")
    plan = scan.atr_trade_plan(latest).collect()[0]
    assert (plan.zone_low, plan.zone_high, plan.stop, plan.target, plan.reward_risk) == pytest.approx(
        (99.6, 100.4, 97.0, 106.0, 2.0)
    )
    fallback = scan.atr_trade_plan(latest.withColumn("atr", F.lit(0.0))).collect()[0]
    assert fallback.atr == 1.0
    p = spark.createDataFrame([(0.42,), (0.25,), (0.24,)], "p double")
    assert [r.s for r in p.select(scan.stance(F.col("p")).alias("s")).collect()] == ["BULLISH", "NEUTRAL", "BEARISH"]


def test_normal_quantile_matches_reference_implementation(spark):
    ps = [1e-10, 1e-5, 0.01, 0.02425, 0.3, 0.5, 0.7, 0.975, 0.99999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(normal_quantile(F.col("p")).alias("z")).collect()]
    want = [statistics.NormalDist().inv_cdf(p) for p in ps]
    assert got == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_tail_probabilities_against_closed_forms():
    for h in (0.3, 2.0, 9.5):
        assert chi2_upper_tail(h, 4) == pytest.approx(math.exp(-h / 2) * (1 + h / 2), rel=1e-10)
        assert chi2_upper_tail(h, 1) == pytest.approx(math.erfc(math.sqrt(h / 2)), rel=1e-10)
    for f, d2 in ((0.7, 50), (3.1, 400)):
        x = d2 / (d2 + 4 * f)
        a = d2 / 2
        assert f_upper_tail(f, 4, d2) == pytest.approx(x**a * (1 + a * (1 - x)), rel=1e-9)


@pytest.mark.parametrize("d1, d2", [(1, 7), (3, 40), (5, 2500), (6, 3)])
def test_tail_probabilities_against_numeric_integrals(d1, d2):
    def upper(density, start):
        # x = start + u / (1 - u) maps the tail to (0, 1); midpoints avoid both ends.
        u = (np.arange(400_000) + 0.5) / 400_000
        return float((density(start + u / (1 - u)) / (1 - u) ** 2).mean())

    scale = math.exp(math.lgamma((d1 + d2) / 2) - math.lgamma(d1 / 2) - math.lgamma(d2 / 2)) * (d1 / d2) ** (d1 / 2)
    for f in (0.2, 0.99, 1.0, 2.5, 6.0):
        by_parts = upper(lambda x: scale * x ** (d1 / 2 - 1) * (1 + d1 * x / d2) ** (-(d1 + d2) / 2), f)
        assert f_upper_tail(f, d1, d2) == pytest.approx(by_parts, rel=1e-5)
        chi2 = upper(lambda x: x ** (d1 / 2 - 1) * np.exp(-x / 2) / (2 ** (d1 / 2) * math.gamma(d1 / 2)), f)
        assert chi2_upper_tail(f, d1) == pytest.approx(chi2, rel=1e-5)


def test_histogram_bins_cover_every_value(spark):
    values = [float(v) for v in (1, 2, 2, 3, 5, 8, 13, 21)]
    df = bars_frame(spark, values).withColumnRenamed("close", "log_return")
    out = stats.histogram(df).orderBy("bin").collect()
    assert len(out) == math.ceil(math.log2(8)) + 1
    assert sum(r["count"] for r in out) == 8
    assert out[0].lower == 1.0 and out[-1].upper == 21.0
    flat = stats.histogram(bars_frame(spark, [2.0, 2.0]).withColumnRenamed("close", "log_return")).collect()
    assert [(r.bin, r["count"]) for r in flat] == [(1, 2)]


def test_normalize_raw_vendor_frames(spark):
    from tickloom.sources.normalize import MissingBarColumnsError, normalize_bars, with_time_column

    # Made-up vendor rows with capitalised names, text numbers and a placeholder.
    raw = spark.createDataFrame(
        [("2024-01-02", "1.5", "2", "1", "n/a", "100", "x"), ("2024-01-03", "1.6", "2.1", "1.1", "1.9", "120", "y")],
        "Date string, Open string, High string, Low string, Close string, Vol string, Note string",
    )
    lenient = normalize_bars(raw, symbol="AAA")
    assert lenient.columns == ["symbol", "ts", "open", "high", "low", "close", "volume"]
    assert [r.close for r in lenient.orderBy("ts").collect()] == [None, 1.9]
    assert normalize_bars(raw, symbol="AAA", strict=True).count() == 1
    with pytest.raises(MissingBarColumnsError):
        normalize_bars(raw.drop("Vol"), symbol="AAA")
    stored = spark.createDataFrame([("2024-01-02", 1.0)], "index string, close double")
    assert with_time_column(stored).columns == ["close", "ts"]


def test_formatted_summary_text(spark):
    figures = spark.createDataFrame(
        [("AAA", 0.123456, -0.5, 0.0, -0.12341, 1.0, 1.23456, 12345), ("BBB", 0.0, 0.0, 0.0, 0.0, 0.0, None, 0)],
        "symbol string, total_return double, buy_hold_return double, max_dd_strategy double, "
        "max_dd_buy_hold double, win_rate double, sharpe double, n_trades long",
    )
    rows = {r.symbol: r for r in strategy.formatted_summary(figures, ("symbol",)).collect()}
    a = rows["AAA"]
    assert (a.total_return, a.buy_hold_return, a.max_dd_strategy, a.max_dd_buy_hold, a.win_rate) == (
        "12.35%", "-50.00%", "0.00%", "-12.34%", "100.00%"
    )
    assert (a.sharpe, a.n_trades) == ("1.23", "12,345")
    assert (rows["BBB"].sharpe, rows["BBB"].n_trades) == (None, "0")


def test_union_keeps_repeats_and_periods_are_distinct(spark):
    from tickloom.operators.symbols import distinct_periods, union_lists

    us = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    vn = spark.createDataFrame([("VIC.VN",), ("VIC.VN",), ("AAA",)], "symbol string")
    assert sorted(r.symbol for r in union_lists(us, vn).collect()) == ["AAA", "AAA", "BBB", "VIC.VN", "VIC.VN"]
    assert sorted(r.symbol for r in union_lists(us, vn, distinct=True).collect()) == ["AAA", "BBB", "VIC.VN"]
    days = spark.createDataFrame(
        [(dt.datetime(2023, 1, 2),), (dt.datetime(2023, 1, 9),), (dt.datetime(2024, 1, 3),), (None,)],
        "ts timestamp_ntz",
    )
    assert sorted(r.year for r in distinct_periods(days).where("year IS NOT NULL").collect()) == [2023, 2024]
    assert sorted(r.weekday for r in distinct_periods(days, "weekday").where("weekday IS NOT NULL").collect()) == [0, 2]


def test_checkpoint_root_needs_a_configured_folder():
    from types import SimpleNamespace

    from tickloom.session import checkpoint_root

    unset = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: default),
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(unset)
    named = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: "hdfs://shared/ckpt/" if key == "spark.checkpoint.dir" else default),
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: "hdfs://shared/ckpt/run-1"),
    )
    assert checkpoint_root(named) == "hdfs://shared/ckpt"


def test_only_decimal_text_is_a_number(spark):
    from tickloom.functions.columns import lenient_double

    texts = [" 12.5\t", "\n1e3", "12d", "12f", "0x1p3", "NaN", "-", "", None, "-.5", "7."]
    found = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(lenient_double("t")).collect()]
    assert found == [12.5, 1000.0, None, None, None, None, None, None, None, -0.5, 7.0]
