"""Statistics without SQL statements, against brute-force pandas versions."""

import datetime as dt
import math
import statistics as pystats

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickloom.functions.distributions import chi2_upper_tail, f_upper_tail
from tickloom.operators import coverage, drift, metrics, strategy, tuning
from tickloom.plans import indicators, statistics


@pytest.fixture(scope="module")
def returns(spark, tables):
    folder = tables("sf0.01")
    pdf = indicators.log_return(spark, folder).toPandas()
    return folder, pdf.dropna(subset=["log_return"])


def _weekday_groups(pdf):
    pdf = pdf.assign(weekday=pd.to_datetime(pdf["ts"]).dt.weekday)
    return pdf[pdf["weekday"] < 5]


def test_anova_and_kruskal(spark, returns):
    folder, pdf = returns
    anova = statistics.weekday_anova(spark, folder).toPandas().set_index("symbol")
    kw = statistics.weekday_kruskal(spark, folder).toPandas().set_index("symbol")
    for symbol, g in _weekday_groups(pdf).groupby("symbol"):
        groups = [x["log_return"].to_numpy() for _, x in g.groupby("weekday")]
        values = np.concatenate(groups)
        n, k = len(values), len(groups)
        mean = values.mean()
        ssb = sum(len(x) * (x.mean() - mean) ** 2 for x in groups)
        ssw = sum(((x - x.mean()) ** 2).sum() for x in groups)
        f = (ssb / (k - 1)) / (ssw / (n - k))
        assert anova.loc[symbol, "f_stat"] == pytest.approx(f, rel=1e-9)
        assert anova.loc[symbol, "p_value"] == pytest.approx(f_upper_tail(f, k - 1, n - k), rel=1e-9)
        ranks = pd.Series(values).rank(method="average").to_numpy()
        pos, r2n = 0, 0.0
        for x in groups:
            r2n += ranks[pos:pos + len(x)].sum() ** 2 / len(x)
            pos += len(x)
        ties = pd.Series(values).value_counts().to_numpy()
        h = (12 / (n * (n + 1)) * r2n - 3 * (n + 1)) / (1 - (ties**3 - ties).sum() / (n**3 - n))
        assert kw.loc[symbol, "h_stat"] == pytest.approx(h, rel=1e-9)
        assert kw.loc[symbol, "p_value"] == pytest.approx(chi2_upper_tail(h, k - 1), rel=1e-9)
    verdict = statistics.seasonality_verdict(spark, folder).toPandas().set_index("symbol")
    for symbol, row in verdict.iterrows():
        assert row["significant"] == (kw.loc[symbol, "p_value"] <= 0.05)


def test_density_and_qq(spark, returns):
    folder, pdf = returns
    dens = statistics.return_density(spark, folder).toPandas()
    qq = statistics.qq_normal(spark, folder).toPandas()
    for symbol, g in list(pdf.groupby("symbol"))[:5]:
        v = g["log_return"].to_numpy()
        n, s = len(v), v.std(ddof=1)
        h = s * n ** (-0.2)
        grid = v.min() + np.arange(200) * (v.max() - v.min()) / 199
        want = np.exp(-(((grid[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        got = dens[dens.symbol == symbol].sort_values("j")["density"].to_numpy()
        assert got == pytest.approx(want, rel=1e-9)
        ordered = np.sort(v)
        m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        m[-1] = 0.5 ** (1 / n)
        m[0] = 1 - m[-1]
        theo = np.array([pystats.NormalDist().inv_cdf(p) for p in m])
        rows = qq[qq.symbol == symbol].sort_values("i")
        assert rows["ordered"].to_numpy() == pytest.approx(ordered)
        assert rows["theoretical"].to_numpy() == pytest.approx(theo, rel=1e-12, abs=1e-12)
        slope, intercept = np.polyfit(theo, ordered, 1)
        assert rows["slope"].iloc[0] == pytest.approx(slope, rel=1e-9)
        assert rows["intercept"].iloc[0] == pytest.approx(intercept, rel=1e-6, abs=1e-12)


def test_pooled_quantiles_within_rank_tolerance(spark, returns):
    folder, pdf = returns
    out = statistics.pooled_return_quantiles_approx(spark, folder).toPandas()
    values = np.sort(pdf["log_return"].to_numpy())
    n = len(values)
    assert (out["n"] == n).all()
    for _, row in out.iterrows():
        ranks = np.nonzero(values == row["value"])[0] + 1
        assert len(ranks) > 0
        lo, hi = math.floor(row["p"] * n - 0.001 * n), math.ceil(row["p"] * n + 0.001 * n)
        assert ((ranks >= lo) & (ranks <= hi)).any()


def test_auc_splits_scores_that_crowd_together(spark):
    """Nearly all scores lie within a millionth of one half; two keys, one without a name."""
    rng = np.random.default_rng(3)
    p = np.where(rng.random(6000) < 0.98, 0.5 + rng.integers(0, 3000, 6000) * 1e-10, rng.random(6000))
    target = (rng.random(6000) < 0.3 + (p > np.median(p)) * 0.2).astype(int)
    rows = [("m" if i % 3 else None, float(x), int(y)) for i, (x, y) in enumerate(zip(p, target))]
    df = spark.createDataFrame(rows, "model_name string, probability double, target int")
    found = {r.model_name: r.auc for r in metrics.roc_auc(df, ("model_name",)).collect()}
    for name in ("m", None):
        pos, neg = (np.array([x for n, x, y in rows if n == name and y == label]) for label in (1, 0))
        wins = (pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2
        assert found[name] == pytest.approx(wins, abs=1e-12)
    ties = metrics.score_ties(df, ()).repartitionByRange(8, "probability")
    sizes = sorted(r["count"] for r in ties.groupBy(F.spark_partition_id()).count().collect())
    assert sizes[-1] < 3 * sizes[len(sizes) // 2]


def test_drift_matches_sorted_samples(spark):
    rng = np.random.default_rng(2)
    data = {"a": rng.normal(size=901), "b": np.round(rng.normal(size=901), 1), "c": np.r_[np.zeros(600), np.ones(301)], "d": rng.normal(size=901) * 1e-7}
    recent = np.arange(901) >= 600
    df = spark.createDataFrame([(bool(r), *map(float, v)) for r, *v in zip(recent, *data.values())], "now boolean, a double, b double, c double, d double")
    found = {r.feature: r for r in drift.feature_drift(df, tuple(data), F.col("now")).collect()}
    for name, values in data.items():
        old, new = values[~recent], values[recent]
        grid = np.unique(np.round(values, 6))
        shares = [np.searchsorted(np.sort(np.round(x, 6)), grid, side="right") / len(x) for x in (old, new)]
        got = found[name]
        assert (got.n_earlier, got.n_recent) == (600, 301)
        assert (got.median_earlier, got.median_recent) == (pytest.approx(np.median(old)), pytest.approx(np.median(new)))
        assert got.distance == pytest.approx(np.abs(shares[0] - shares[1]).max())
    assert found["c"].distance == 1
    assert drift.feature_drift(df, ("a",), F.lit(True)).count() == 0


def test_tuned_thresholds_match_the_ledger(spark):
    rng = np.random.default_rng(9)
    rows = [("m", "A", dt.datetime(2026, 1, 1) + dt.timedelta(days=i), round(float(rng.random()), 3), float(50 + 10 * rng.random())) for i in range(57)]
    schema = "model_name string, symbol string, ts timestamp_ntz, probability double, close double"
    got = tuning.tuned_thresholds(spark.createDataFrame([*rows, ("m", "B", rows[0][2], 0.5, 1.0)], schema)).collect()
    assert [r.symbol for r in got] == ["A"]
    got, keys = got[0], ("model_name", "symbol")
    p = [r[3] for r in rows[:45]]
    assert (got.entry, got.exit) == (round(np.percentile(p, got.entry_pct), 6), round(np.percentile(p, got.exit_pct), 6))

    def total(part, entry, exit_):
        signals = strategy.hysteresis_signal(spark.createDataFrame(part, schema), float(entry), float(exit_), keys)
        return strategy.backtest(signals, keys).first()

    assert total(rows[:45], got.entry, got.exit).total_return == pytest.approx(got.tune_return)
    tested = total(rows[45:], got.entry, got.exit)
    assert (tested.total_return, tested.buy_hold_return) == (pytest.approx(got.test_return), pytest.approx(got.hold_return))
    assert total(rows[45:], np.percentile(p, 65), np.percentile(p, 30)).total_return == pytest.approx(got.default_return)
    for entry, exit_ in ((50, 10), (70, 30), (90, 50)):
        assert total(rows[:45], round(np.percentile(p, entry), 6), round(np.percentile(p, exit_), 6)).total_return <= got.tune_return + 1e-6


def test_coverage_matches_a_walk_over_the_calendar(spark):
    rng, start, as_of = np.random.default_rng(4), dt.date(2026, 2, 1), dt.date(2026, 5, 1)
    series = {f"S{i}": sorted({start + dt.timedelta(days=int(d)) for d in rng.integers(0, 80, 3 + 9 * i)}) for i in range(6)}
    market = {s: ("US", "CRYPTO", None)[i % 3] for i, s in enumerate(series)}
    gone = {s: None if i < 4 else dt.date(2026, 4, 27) for i, s in enumerate(series)}
    instruments = [(s, market[s], gone[s], s) for s in series] + [("NONE", "US", None, "NONE")]
    bars = [(s, dt.datetime.combine(d, dt.time())) for s, days in series.items() for d in days]
    found = coverage.coverage(
        spark.createDataFrame(instruments, "symbol string, market string, delisted_on date, source_symbol string"),
        spark.createDataFrame(bars, "symbol string, ts timestamp_ntz"), dt.datetime(2026, 5, 1),
    )
    got = {r.symbol: (r.n_bars, r.missing_days, r.longest_gap, r.days_behind) for r in found.collect()}
    assert got.pop("NONE") == (0, None, None, None)
    for symbol, days in series.items():
        def trading(first, last, every_day=market[symbol] == "CRYPTO"):
            span = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
            return [d for d in span if every_day or d.weekday() < 5]

        run = longest = missing = 0
        for day in trading(days[0], days[-1]):
            run = 0 if day in days else run + 1
            missing, longest = missing + (day not in days), max(longest, run)
        end = min(as_of, gone[symbol] - dt.timedelta(days=1)) if gone[symbol] else as_of
        assert got[symbol] == (len(days), missing, longest, len(trading(days[-1] + dt.timedelta(days=1), end)))
