"""Bars of each instrument from its own source, and vendor frames of any shape."""

import datetime as dt
import json

import pytest

from tests.compare import assert_same, duckdb_result
from tickloom.plans import bars, markets, scan
from tickloom.sources.normalize import MissingBarColumnsError, land_frames
from tickloom.sources.schemas import TABLES
from tickloom.sources.tables import read_table

BARS = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


def day(n):
    return dt.datetime(2026, 3, 1) + dt.timedelta(days=n)


def made_up_bars(spark, symbols, price, days=3):
    return spark.createDataFrame([(s, day(d), *[price] * 4, 1.0) for s in symbols for d in range(days)], BARS)


def test_each_symbol_takes_bars_from_its_own_source(spark):
    symbols = spark.createDataFrame(
        [("UST", "US"), ("ABC.VN", "VN"), ("KLNUSD", "CRYPTO"), ("MINUSD", "CRYPTO"), ("NEWUSD", None), ("NONE", "US")], "symbol string, market string"
    )
    daily = made_up_bars(spark, ["UST", "KLNUSD", "MINUSD", "NEWUSD", "ABC.VN", "OTHER"], 1.0)
    vn = made_up_bars(spark, ["ABC.VN", "XYZ.VN"], 2.0)
    # The exchange has fewer days of this pair than the minute bars; they are not mixed.
    klines, pair_days = made_up_bars(spark, ["KLNUSD"], 3.0, days=1), made_up_bars(spark, ["KLNUSD", "MINUSD"], 4.0)
    holes = spark.createDataFrame([("UST", day(9), 1.0, 1.0, 1.0, 1.0, None)], BARS)
    found = markets.bars_by_source(symbols, daily.unionByName(holes), vn, klines, pair_days).collect()
    assert {(r.symbol, r.close) for r in found} == {("UST", 1.0), ("ABC.VN", 2.0), ("KLNUSD", 3.0), ("MINUSD", 4.0), ("NEWUSD", 1.0)}
    assert len(found) == 3 * 4 + 1


def test_the_scan_scores_crypto_entries(spark, tables, tmp_path):
    """One pair has daily klines, another only minute bars; the vendor's daily bars of
    the first are those of another price."""
    days = [dt.datetime(2026, 9, 25) + dt.timedelta(days=n) for n in range(98)]
    feed = [(i, "MINUSD", "1m", d, 50.0 + i % 7, 60.0, 40.0, 50.0 + i % 7, None, 2.0, None, None, d) for i, d in enumerate(days)]
    feed += [(1000 + i, "KLNUSD", "1d", d, 9.0, 9.0, 9.0, 9.0, 9.0, 2.0, None, None, d) for i, d in enumerate(days)]
    klines = [[int(d.replace(tzinfo=dt.UTC).timestamp() * 1000), "70", "80", "60", str(70 + i % 5), "3", 0, "0", 1, "0", "0", "0"] for i, d in enumerate(days)]
    made_up = {
        "bar_feed": feed,
        "kline_payloads": [(1, "KLNUSD", "1d", days[-1], json.dumps(klines))],
        "instruments": [(s, "CRYPTO", "USD", s, None, None, None) for s in ("KLNUSD", "MINUSD")],
        "watchlist": [(1, "crypto", " klnusd", days[0]), (2, "crypto", "MINUSD", days[0]), (3, "crypto", "NONEUSD", days[0])],
        "vn_quotes_raw": [],
    }
    for name, rows in made_up.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    read_table(spark, tables("sf0.01"), "macro_series").write.parquet(str(tmp_path / "macro_series.parquet"))
    entries, recent, latest = scan.scan_inputs(spark, str(tmp_path))
    assert {r.symbol: (r.ts, r.close) for r in latest.collect()} == {"KLNUSD": (days[-1], 70.0 + 97 % 5), "MINUSD": (days[-1], 50.0 + 97 % 7)}
    assert [tuple(r) for r in scan.skipped_entries(entries, recent, latest).collect()] == [("NONEUSD", 0, "no bars in the lookback window")]


def test_frames_with_differing_headers_land_in_one_table(spark):
    a = spark.createDataFrame(
        [("A", dt.datetime(2026, 1, 2, 15), 1.0, 2.0, float("nan"), None, 3.0, 9.0)] * 2,
        "symbol string, Datetime timestamp_ntz, Open double, High double, Low double, Close double, `Adj Close` double, Volume double",
    )
    b = spark.createDataFrame(
        [("B", dt.datetime(2026, 5, 5), "2026-01-03 00:00:00", " 1.5 ", "n/a", "-", "", "7", "x"), ("B", None, None, *["1"] * 5, "x")],
        "symbol string, index timestamp_ntz, date string, open string, high string, low string, close string, vol string, note string",
    )
    landed = land_frames({"a": a, "b": b})
    assert landed.columns == ["frame", "symbol", "ts", "open", "high", "low", "close", "adj_close", "volume"]
    first = ("a", "A", dt.datetime(2026, 1, 2), 1.0, 2.0, None, None, 3.0, 9.0)
    assert [tuple(r) for r in landed.collect()] == [
        first, first, ("b", "B", dt.datetime(2026, 1, 3), 1.5, None, None, None, None, 7.0), ("b", "B", None, 1.0, 1.0, 1.0, 1.0, None, 1.0)
    ]
    with pytest.raises(MissingBarColumnsError):
        land_frames({"a": a, "c": b.drop("vol")})


def test_universe_and_periods(spark, tables):
    folder = tables("odd")
    sql = "SELECT DISTINCT symbol FROM (SELECT upper(trim(symbol)) AS symbol FROM watchlist UNION ALL SELECT symbol FROM instruments)"
    assert_same(markets.scan_universe(spark, folder).toPandas(), duckdb_result(folder, sql))
    days = duckdb_result(folder, "SELECT DISTINCT year(ts) AS y, isodow(ts) - 1 AS d FROM bar_feed WHERE bar_interval = '1d'")
    found = {(r.period, r.value) for r in bars.periods_present(spark, folder).collect()}
    assert found == {("year", y) for y in days["y"]} | {("weekday", d) for d in days["d"]}
