"""Per-market sources (Vietnamese quotes, exchange klines), routing across
markets, fallbacks, symbol normalisation and macro data."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import wall_time
from tickloom.operators.coverage import coverage
from tickloom.operators.enrich import macro_enrich as enrich_bars
from tickloom.operators.resample import calendar_days
from tickloom.operators.symbols import VN_SUFFIX, qualify_vn, resolve_watchlist, union_lists
from tickloom.plans import inputs
from tickloom.plans.bars import lookback_scan
from tickloom.plans.storage import materialize, new_table_dir, table_dir
from tickloom.sources.feed import complete_bars
from tickloom.sources.klines import (
    exploded_payloads, kline_bars_from_exploded, kline_bars_from_parsed, parse_payloads, quarantined_exploded,
)
from tickloom.sources.vietnam import parse_quotes, vn_bars_from_parsed

log = logging.getLogger("tickloom")
OHLCV = ("open", "high", "low", "close", "volume")


def vn_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy Vietnamese daily bars (no report), for use inside other plans."""
    return vn_bars_from_parsed(parse_quotes(inputs.table(spark, tables_dir, "vn_quotes_raw")))


def vn_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the Vietnamese quotes as numeric daily bars under ``.VN`` symbols.

    The count of dropped incomplete rows is observed while the bars are
    written (no second pass over the quotes), logged, and stored in a
    one-row report table beside the bars."""
    observation = Observation("vn_quotes")
    parsed = parse_quotes(inputs.table(spark, tables_dir, "vn_quotes_raw")).observe(
        observation, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("incomplete")).alias("dropped")
    )
    path = new_table_dir(spark, tables_dir, "vn_bars")
    vn_bars_from_parsed(parsed).write.mode("overwrite").parquet(path)
    metrics = observation.get
    log.warning("vn quotes: %s rows read, %s incomplete rows dropped", metrics.get("rows"), metrics.get("dropped"))
    report = spark.createDataFrame(
        [(int(metrics.get("rows", 0)), int(metrics.get("dropped", 0)))], "rows long, dropped_incomplete long"
    )
    report.write.mode("overwrite").parquet(table_dir(spark, tables_dir, "vn_bars_rejects"))
    return spark.read.parquet(path).select("symbol", "ts", *OHLCV)


def crypto_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kline_bars_from_parsed(parse_payloads(inputs.table(spark, tables_dir, "kline_payloads")))


def kline_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode kline payloads into bars; bodies that are not valid JSON are
    written to a quarantine table (fetch_id, symbol, fetched_at).  Bodies are
    parsed once: the exploded rows are stored in the shared folder and both
    the quarantine and the bars are read from there."""
    parsed = parse_payloads(inputs.table(spark, tables_dir, "kline_payloads"))
    exploded = materialize(spark, exploded_payloads(parsed))
    quarantined_exploded(exploded).write.mode("overwrite").parquet(table_dir(spark, tables_dir, "kline_quarantine"))
    return kline_bars_from_exploded(exploded)


def routed_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily table across markets: VN from the Vietnamese source, CRYPTO
    from exchange klines (1d), US from the vendor feed (complete rows);
    INDEX and unknown symbols take nothing."""
    inst = inputs.table(spark, tables_dir, "instruments").select("symbol", "market", "currency")
    cols = ("symbol", "market", "currency", "ts", *OHLCV)
    us = complete_bars(inputs.daily(spark, tables_dir)).join(inst.where(F.col("market") == "US"), "symbol")
    vn = vn_daily_bars(spark, tables_dir).join(inst.where(F.col("market") == "VN"), "symbol")
    crypto = crypto_bars(spark, tables_dir).where(F.col("bar_interval") == "1d").drop("bar_interval")
    crypto = crypto.join(inst.where(F.col("market") == "CRYPTO"), "symbol")
    return us.select(*cols).unionByName(vn.select(*cols)).unionByName(crypto.select(*cols))


def bars_by_source(symbols: DataFrame, daily: DataFrame, vn: DataFrame, klines: DataFrame, pair_days: DataFrame) -> DataFrame:
    """Complete daily bars of ``symbols`` (symbol, market), each from its own source.

    Vietnamese symbols take ``vn``.  Crypto pairs take the exchange's daily ``klines``,
    or ``pair_days`` when the exchange has no daily bar of theirs at all.  All others,
    unknown ones included, take the vendor's ``daily`` bars."""
    is_vn = F.col("symbol").contains(VN_SUFFIX)
    is_crypto = ~is_vn & F.coalesce(F.col("market") == "CRYPTO", F.lit(False))

    def bars(source: DataFrame, of: Column) -> DataFrame:
        return source.join(symbols.where(of).select("symbol"), "symbol", "left_semi").select("symbol", "ts", *OHLCV)

    crypto = bars(klines, is_crypto).withColumn("_source", F.lit(0)).unionByName(bars(pair_days, is_crypto).withColumn("_source", F.lit(1)))
    first = F.min("_source").over(Window.partitionBy("symbol"))
    crypto = crypto.withColumn("_first", first).where(F.col("_source") == F.col("_first")).drop("_source", "_first")
    return complete_bars(bars(vn, is_vn).unionByName(crypto).unionByName(bars(daily, ~is_vn & ~is_crypto)))


def market_bars(spark: SparkSession, tables_dir: str, symbols: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """:func:`bars_by_source` from the landed tables, over the last ``days`` days."""
    klines = crypto_bars(spark, tables_dir).where(F.col("bar_interval") == "1d")
    # Whether the exchange has bars of a pair is asked of all its history; minutes are by
    # far the most rows, and only those of the days wanted are read.
    start, end = (dt.datetime.combine(day.date(), dt.time()) for day in (as_of - dt.timedelta(days=days), as_of + dt.timedelta(days=1)))
    minutes = inputs.minutes(spark, tables_dir).where((F.col("ts") >= wall_time(start)) & (F.col("ts") < wall_time(end)))
    bars = bars_by_source(symbols, inputs.daily(spark, tables_dir), vn_daily_bars(spark, tables_dir), klines, calendar_days(minutes))
    return lookback_scan(bars, as_of, days)


def instrument_coverage(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 12, 31), days: int = 36_500) -> DataFrame:
    """Which instruments have bars, where days are missing, and how far each lags behind.
    Bars of the last ``days`` days count.  An instrument without any is judged by those
    of its fallback, if that has some."""
    instruments = inputs.table(spark, tables_dir, "instruments").select("symbol", "market", "fallback_symbol", "delisted_on")
    fallbacks = instruments.where(F.col("fallback_symbol").isNotNull()).select(F.col("fallback_symbol").alias("symbol"))
    markets = instruments.select("symbol", "market")
    symbols = markets.unionByName(fallbacks.join(markets, "symbol", "left")).distinct()
    bars = materialize(spark, market_bars(spark, tables_dir, symbols, as_of, days).select("symbol", "ts"))
    held = bars.select(F.col("symbol").alias("held")).distinct()
    own, other = (held.withColumnRenamed("held", name) for name in ("own", "other"))
    chosen = instruments.join(own, F.col("symbol") == F.col("own"), "left").join(other, F.col("fallback_symbol") == F.col("other"), "left")
    source = F.coalesce("own", "other", "symbol").alias("source_symbol")
    return coverage(chosen.select("symbol", "market", "delisted_on", source), bars, as_of)


def with_fallback(daily: DataFrame, instruments: DataFrame) -> DataFrame:
    """For instruments naming a fallback: their own bars when they have any,
    else all bars of the fallback relabelled; never a mix."""
    inst = instruments.where(F.col("fallback_symbol").isNotNull())
    candidates = inst.select("symbol", F.col("symbol").alias("source_symbol"), F.lit(0).alias("priority")).unionByName(
        inst.select("symbol", F.col("fallback_symbol").alias("source_symbol"), F.lit(1).alias("priority"))
    )
    sources = daily.select(F.col("symbol").alias("source_symbol")).distinct()
    chosen = candidates.join(sources, "source_symbol", "left_semi").groupBy("symbol").agg(
        F.min_by("source_symbol", "priority").alias("source_symbol")
    )
    bars = daily.withColumnRenamed("symbol", "source_symbol")
    return chosen.join(bars, "source_symbol").select("symbol", "source_symbol", "ts", *OHLCV)


def index_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars of instruments with a fallback, from the fallback only when
    the instrument has no bars at all."""
    return with_fallback(inputs.daily(spark, tables_dir), inputs.table(spark, tables_dir, "instruments"))


def symbol_qualify(spark: SparkSession, tables_dir: str, exempt: Sequence[str] = ()) -> DataFrame:
    """Distinct feed symbols with the Vietnamese suffix added where the
    bare three-letter rule applies."""
    feed = inputs.table(spark, tables_dir, "bar_feed").select("symbol")
    quotes = inputs.table(spark, tables_dir, "vn_quotes_raw").select("symbol")
    raw = feed.unionByName(quotes).distinct().withColumnRenamed("symbol", "raw_symbol")
    return raw.select("raw_symbol", qualify_vn(F.col("raw_symbol"), exempt).alias("qualified"))


def watchlist_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed watchlist entries normalised, with currency and whether known."""
    return resolve_watchlist(inputs.table(spark, tables_dir, "watchlist"), inputs.table(spark, tables_dir, "instruments"))


def scan_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol that a watchlist or the instrument master names, once: what a feed
    has to deliver."""
    instruments = inputs.table(spark, tables_dir, "instruments")
    typed = resolve_watchlist(inputs.table(spark, tables_dir, "watchlist"), instruments)
    return union_lists(typed.select("symbol"), instruments.select("symbol"), distinct=True)


def macro_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollar and equity index closes on the dollar index's dates, forward-filled."""
    return inputs.panel(spark, tables_dir)


def macro_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete bars with macro closes by exact date, filled along each symbol."""
    bars = inputs.complete(spark, tables_dir).select("symbol", "ts", "close")
    return enrich_bars(bars, inputs.panel(spark, tables_dir)).select("symbol", "ts", "close", "dxy", "sp500")
