"""Normalising raw vendor bar frames of any shape into the bar schema.

Vendors name columns differently (``Open``/``open``, ``Vol``/``volume``,
``Adj Close``), deliver numbers as text and dates as text or epoch values.
These functions map such a frame onto ``symbol, ts, open, high, low, close,
volume[, adj_close]`` with lenient parsing, in one projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from tickloom.functions.columns import all_not_null, date_start, finite_or_null, lenient_double

# Accepted spellings per bar column, compared case-insensitively after
# replacing spaces and dots with underscores.
ALIASES = {
    "open": ("open",),
    "high": ("high",),
    "low": ("low",),
    "close": ("close",),
    "adj_close": ("adj_close", "adjclose", "adjusted_close"),
    "volume": ("volume", "vol"),
}
# Time columns of stored tables, in the order they are looked for.
TIME_COLUMNS = ("Date", "date", "index", "Datetime", "time", "tradingDate", "trading_date", "ts")
REQUIRED = ("open", "high", "low", "close", "volume")


class MissingBarColumnsError(ValueError):
    """A raw frame lacks an OHLCV column."""


def _key(name: str) -> str:
    return name.strip().lower().replace(" ", "_").replace(".", "_")


def flatten_columns(df: DataFrame) -> DataFrame:
    """Flatten one level of struct columns (a two-level header) into
    ``parent_child`` names; leaf names are kept when they are unique."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "struct":
            for child in field.dataType.fieldNames():
                cols.append(F.col(f"`{field.name}`.`{child}`").alias(child))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def find_time_column(df: DataFrame, candidates: Sequence[str] = TIME_COLUMNS) -> str | None:
    present = set(df.columns)
    for name in candidates:
        if name in present:
            return name
    return None


def parse_time(df: DataFrame, name: str) -> F.Column:
    """Text, dates, timestamps or epoch milliseconds to a zone-less timestamp."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return c.cast("timestamp_ntz")
    if isinstance(dtype, NumericType):
        return F.timestamp_add("MILLISECOND", c.cast("long"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if dtype.typeName() == "date":
        return c.cast("timestamp_ntz")
    return F.coalesce(
        F.try_to_timestamp(F.substring(c, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd")),
    ).cast("timestamp_ntz")


def normalize_bars(raw: DataFrame, symbol: str | None = None, strict: bool = False,
                   time_candidates: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Map a raw frame onto the bar schema.

    Columns are matched by their accepted spellings; a missing OHLCV column
    raises :class:`MissingBarColumnsError`.  Values are parsed leniently:
    unparsable text and NaN become NULL.  By default such rows are kept with
    NULLs; ``strict`` drops rows missing the time or any OHLCV value.  Other
    columns are dropped.  ``symbol`` labels a single-instrument frame; a
    frame with a ``symbol`` column keeps it."""
    df = flatten_columns(raw)
    by_key = {_key(c): c for c in df.columns}
    found = {}
    for target, spellings in ALIASES.items():
        for s in spellings:
            if s in by_key:
                found[target] = by_key[s]
                break
    missing = [c for c in REQUIRED if c not in found]
    if missing:
        raise MissingBarColumnsError(f"raw bars lack columns {missing}")
    time_col = find_time_column(df, time_candidates)
    if time_col is None:
        raise MissingBarColumnsError("raw bars have no time column")
    sym = F.lit(symbol) if symbol is not None else F.col(by_key.get("symbol", "symbol"))
    values = []
    for target in ("open", "high", "low", "close", "volume", "adj_close"):
        if target not in found:
            continue
        src = F.col(f"`{found[target]}`")
        dtype = df.schema[found[target]].dataType
        values.append((finite_or_null(src) if isinstance(dtype, NumericType) else lenient_double(src)).alias(target))
    out = df.select(sym.alias("symbol"), parse_time(df, time_col).alias("ts"), *values)
    if strict:
        out = out.where(all_not_null("ts", *REQUIRED)).select("symbol", "ts", *REQUIRED)
    return out


def land_frames(frames: dict[str, DataFrame]) -> DataFrame:
    """Differing vendor frames in one table of standard columns, one row for each of
    theirs: (frame, symbol, ts, open, high, low, close, adj_close, volume).

    ``ts`` is the date at 00:00.  A cell that is missing or no number is NULL and its row
    stays.  A frame without a time or an OHLCV column is refused before any is read."""
    landed = []
    for name, frame in frames.items():
        bars = normalize_bars(frame)
        if "adj_close" not in bars.columns:
            bars = bars.withColumn("adj_close", F.lit(None).cast("double"))
        landed.append(bars.select(
            F.lit(name).alias("frame"), "symbol", date_start("ts").alias("ts"), "open", "high", "low", "close", "adj_close", "volume"
        ))
    return reduce(DataFrame.unionByName, landed)


def with_time_column(stored: DataFrame, candidates: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """A stored table with its time column (the first present of
    ``candidates``) parsed into ``ts``; unchanged when none is present."""
    name = find_time_column(stored, candidates)
    if name is None or name == "ts":
        return stored
    return stored.withColumn("ts", parse_time(stored, name)).drop(name)
