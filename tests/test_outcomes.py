"""What followed past signals, against walks over the bars."""

import datetime as dt
import random

import numpy as np
import pytest

from tickloom.operators import outcomes, scan, strategy
from tickloom.operators.recurrences import atr

DAY = dt.datetime(2026, 1, 1)


def made_up_series(rng, count):
    close, rows = 100.0, []
    for i in range(count):
        close = max(close * (1 + rng.gauss(0, 0.03)), 0.01) if i % 31 else 0.0 if i else close
        spread = rng.choice((0, 0.5, 2, 9))
        rows.append((DAY + dt.timedelta(days=i + i // 5), close + spread, close - spread, close))
        close = close or 100.0
    return rows


def walked(plan, series):
    """The outcome of one plan, bar by bar."""
    score_id, model, symbol, ts, probability = plan
    days = [row[0] for row in series]
    if probability < 0.42 or ts not in days:
        return None
    at = days.index(ts)
    width = atr(*[[row[c] for row in series] for c in (1, 2, 3)])[at]
    close = series[at][3]
    if not (width > 0 and close > 0):
        return None
    stop, target = close - 1.5 * width, close + 3 * width
    outcome, exit_ts, held, level = "open", None, len(series) - 1 - at, series[-1][3]
    for i in range(at + 1, len(series)):
        if series[i][2] <= stop or series[i][1] >= target:
            outcome, level = ("stop", stop) if series[i][2] <= stop else ("target", target)
            exit_ts, held = days[i], i - at
            break
    return score_id, model, symbol, ts, close, stop, target, outcome, exit_ts, held, (level - close) / close * 100


def test_plan_outcomes_match_a_walk_over_the_bars(spark):
    rng = random.Random(4)
    series = {s: made_up_series(rng, n) for s, n in (("AAAA", 400), ("BBBB", 64), ("CCCC", 14), ("DDDD", 1))}
    plans = []
    for symbol, rows in [*series.items(), ("NONE", series["BBBB"])]:
        for model in ("one", "two"):
            plans += [(len(plans) + i, model, symbol, row[0], rng.choice((0.1, 0.42, 0.9))) for i, row in enumerate(rows)]
        plans.append((len(plans), "one", symbol, DAY - dt.timedelta(days=9), 0.9))
    bars = spark.createDataFrame([(s, *row) for s, rows in series.items() for row in rows], "symbol string, ts timestamp_ntz, high double, low double, close double")
    scores = spark.createDataFrame(plans, "score_id long, model_name string, symbol string, ts timestamp_ntz, probability double")
    got = {r.score_id: tuple(r) for r in outcomes.plan_outcomes(scores, bars).collect()}
    expected = {row[0]: row for row in (walked(p, series[p[2]]) for p in plans if p[2] in series) if row}
    assert set(got) == set(expected) and {row[7] for row in expected.values()} == {"stop", "target", "open"}
    for score_id, row in expected.items():
        assert got[score_id][:4] + got[score_id][7:10] == row[:4] + row[7:10]
        assert np.allclose(got[score_id][4:7] + got[score_id][10:], row[4:7] + row[10:], rtol=1e-12)
    assert outcomes.plan_outcomes(scores.limit(0), bars).count() == 0


def test_picks_are_ranked_before_missing_returns_are_left_out(spark):
    scores = [("m", s, 1, p) for s, p in (("A", 0.9), ("B", 0.90001), ("C", 0.8), ("D", 0.7))] + [("m", "A", 2, 0.9), ("m", "B", 2, 0.1)]
    returns = [("A", 1, None), ("B", 1, 0.10), ("C", 1, -0.04), ("D", 1, 0.30), ("B", 2, 0.5)]
    df = scan.ranking_outcomes(
        spark.createDataFrame(scores, "model_name string, symbol string, ts int, probability double"),
        spark.createDataFrame(returns, "symbol string, ts int, next_return double"),
        k=3,
    )
    # On day 1 A leads by its name and has no return; on day 2 B has one and is picked too.
    got = {r.ts: tuple(r)[2:] for r in df.collect()}
    assert got == {1: (4, 2, pytest.approx(0.03), pytest.approx(0.12), 0.5), 2: (2, 1, 0.5, 0.5, 1.0)}


def test_portfolio_of_one_series_equals_its_ledger(spark):
    rows = [("m", "A", i, 100.0 + (i * 7) % 13, i % 3 % 2) for i in range(40)]
    schema = "model_name string, symbol string, ts int, close double, signal int"
    ledger = strategy.strategy_ledger(spark.createDataFrame(rows, schema), ("model_name", "symbol"))
    alone = strategy.portfolio(ledger).orderBy("ts").toPandas()
    own = strategy.with_drawdown(ledger, ("model_name", "symbol")).orderBy("ts").toPandas()
    for ours, theirs in (("equity_strategy",) * 2, ("equity_buy_hold",) * 2, ("drawdown", "dd_strategy")):
        assert np.allclose(alone[ours], own[theirs], rtol=1e-12)
    # A second series, flat throughout and present on some days only, halves the returns there.
    flat = [("m", "B", i, 50.0, 0) for i in range(10, 20)]
    both = strategy.portfolio(strategy.strategy_ledger(spark.createDataFrame(rows + flat, schema), ("model_name", "symbol"))).orderBy("ts").toPandas()
    share = np.where((both["ts"] >= 10) & (both["ts"] < 20), 0.5, 1.0)
    assert np.allclose(both["strategy_return"], alone["strategy_return"] * share)
    assert list(both["n_symbols"]) == [2 if s == 0.5 else 1 for s in share]
    assert np.allclose(both["equity_strategy"], 10000 * np.cumprod(1 + both["strategy_return"]))
