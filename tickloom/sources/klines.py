"""Decoding landed exchange kline payloads.

A payload is a JSON array of arrays: open time (epoch ms), open, high, low,
close, volume, close time, quote volume, trade count, taker base and quote
volume and an ignored field.  Only the first six are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import epoch_millis_to_ntz, lenient_double
from tickloom.sources.feed import first_delivery

KLINE_VALUES = ("open", "high", "low", "close", "volume")
PAYLOAD_SCHEMA = "array<array<string>>"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``rows`` parsed; NULL ``rows`` marks a body that is
    not a valid JSON array of arrays (to be quarantined)."""
    return payloads.select(
        "fetch_id", "symbol", "bar_interval", "fetched_at",
        F.from_json("payload", PAYLOAD_SCHEMA).alias("rows"),
    )


def exploded_payloads(parsed: DataFrame) -> DataFrame:
    """One row per inner array ``k`` of each parsed payload; a body that is
    not valid JSON keeps one row with NULL ``k`` and ``invalid`` set, so the
    bars and the quarantine can both come from this one frame."""
    return parsed.select(
        "fetch_id", "symbol", "bar_interval", "fetched_at",
        F.explode_outer("rows").alias("k"), F.col("rows").isNull().alias("invalid"),
    )


def quarantined_exploded(exploded: DataFrame) -> DataFrame:
    """The bodies that are not valid JSON: fetch id, symbol and fetch time."""
    return exploded.where(F.col("invalid")).select("fetch_id", "symbol", "fetched_at")


def kline_bars_from_parsed(parsed: DataFrame) -> DataFrame:
    """One bar per (symbol, bar_interval, ts) from the earliest fetch, ties
    by the smallest fetch id; inner arrays shorter than 6 are dropped."""
    return kline_bars_from_exploded(exploded_payloads(parsed))


def kline_bars_from_exploded(exploded: DataFrame) -> DataFrame:
    """As :func:`kline_bars_from_parsed`, from :func:`exploded_payloads`."""
    rows = exploded.where(F.col("k").isNotNull() & (F.size("k") >= 6))
    bars = rows.select(
        "fetch_id", "symbol", "bar_interval", "fetched_at",
        epoch_millis_to_ntz(F.get("k", 0).try_cast("long")).alias("ts"),
        *[lenient_double(F.get("k", i + 1)).alias(c) for i, c in enumerate(KLINE_VALUES)],
    ).where(F.col("ts").isNotNull())
    return first_delivery(
        bars, ("symbol", "bar_interval", "ts"), KLINE_VALUES, order=("fetched_at", "fetch_id")
    ).select("symbol", "bar_interval", "ts", *KLINE_VALUES)
