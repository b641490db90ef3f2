"""Explicit schemas of the landed tables and of the bar tables we produce."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, T = StringType(), DoubleType(), LongType(), TimestampNTZType()

BAR_FEED = _struct(
    ("row_id", L), ("symbol", S), ("bar_interval", S), ("ts", T),
    ("open", D), ("high", D), ("low", D), ("close", D), ("adj_close", D),
    ("volume", D), ("vwap", D), ("trade_count", L), ("arrival", T),
)

VN_QUOTES_RAW = _struct(
    ("quote_id", L), ("symbol", S), ("time", S), ("trading_date", S),
    ("open", S), ("high", S), ("low", S), ("close", S), ("volume", S),
    ("fetched_at", T),
)

KLINE_PAYLOADS = _struct(
    ("fetch_id", L), ("symbol", S), ("bar_interval", S), ("fetched_at", T), ("payload", S),
)

MACRO_SERIES = _struct(("series", S), ("ts", T), ("close", D))

INSTRUMENTS = _struct(
    ("symbol", S), ("market", S), ("currency", S), ("display_name", S),
    ("listed_on", DateType()), ("delisted_on", DateType()), ("fallback_symbol", S),
)

WATCHLIST = _struct(("entry_id", L), ("list_name", S), ("symbol", S), ("added_at", T))

MODEL_SCORES = _struct(
    ("score_id", L), ("model_name", S), ("symbol", S), ("ts", T), ("probability", D),
)

# Daily bar table produced by landing (one row per symbol and date).
DAILY_BARS = _struct(
    ("symbol", S), ("ts", T), ("open", D), ("high", D), ("low", D), ("close", D),
    ("adj_close", D), ("volume", D),
)

OHLCV = ("open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")

TABLES = {
    "bar_feed": BAR_FEED,
    "vn_quotes_raw": VN_QUOTES_RAW,
    "kline_payloads": KLINE_PAYLOADS,
    "macro_series": MACRO_SERIES,
    "instruments": INSTRUMENTS,
    "watchlist": WATCHLIST,
    "model_scores": MODEL_SCORES,
}

# Columns a table must carry for the jobs to run at all.
REQUIRED = {
    "bar_feed": ("row_id", "symbol", "bar_interval", "ts", "arrival") + OHLCV,
    "vn_quotes_raw": ("quote_id", "symbol", "fetched_at") + OHLCV,
    "kline_payloads": ("fetch_id", "symbol", "bar_interval", "fetched_at", "payload"),
    "macro_series": ("series", "ts", "close"),
    "instruments": ("symbol", "market", "currency"),
    "watchlist": ("entry_id", "list_name", "symbol"),
    "model_scores": ("model_name", "symbol", "ts", "probability"),
}
