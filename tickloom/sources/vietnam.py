"""Parsing text quotes of the Vietnamese source into numeric daily bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import all_not_null, lenient_double
from tickloom.sources.feed import first_delivery
from tickloom.sources.schemas import OHLCV

VN_SUFFIX = ".VN"


def quote_date(time_col: str = "time", legacy_col: str = "trading_date") -> Column:
    """The newer interface's ``time`` when present, else ``trading_date``;
    its first 10 characters as a date at 00:00 (NULL when unparsable)."""
    text = F.substring(F.coalesce(F.col(time_col), F.col(legacy_col)), 1, 10)
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("timestamp_ntz")


def parse_quotes(raw: DataFrame) -> DataFrame:
    """Typed rows with an ``incomplete`` flag (date or any OHLCV missing)."""
    typed = raw.select(
        "quote_id", "symbol", "fetched_at",
        quote_date().alias("ts"),
        *[lenient_double(c).alias(c) for c in OHLCV],
    )
    return typed.withColumn("incomplete", ~all_not_null("ts", *OHLCV))


def vn_bars_from_parsed(parsed: DataFrame) -> DataFrame:
    """Complete rows only (never repaired); one per (symbol, ts) from the
    earliest fetch, ties by the smallest quote id; symbols gain ``.VN``.
    Prices stay in the source's unit (thousands of VND)."""
    complete = parsed.where(~F.col("incomplete"))
    bars = first_delivery(complete, ("symbol", "ts"), OHLCV, order=("fetched_at", "quote_id"))
    return bars.select(F.concat(F.col("symbol"), F.lit(VN_SUFFIX)).alias("symbol"), "ts", *OHLCV)
