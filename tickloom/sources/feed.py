"""Landing bars from the vendor feed: first delivery per bar, NaN to NULL.

``bar_feed`` carries repeated deliveries of the same bar (redeliveries and
late corrections).  The first delivery wins: earliest ``arrival``, ties by the
smallest ``row_id``.  Picking it is an aggregate, not a window: the minimum of
a struct that leads with the ordering columns is the first delivery, and the
partial (map-side) aggregate collapses copies before the shuffle, so a bar
delivered very many times never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import all_not_null, nan_to_null
from tickloom.sources.schemas import OHLCV

DAILY_VALUES = ("open", "high", "low", "close", "adj_close", "volume")
DAILY_COLUMNS = ("symbol", "ts") + DAILY_VALUES
MINUTE_VALUES = ("open", "high", "low", "close", "volume")


def first_delivery(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = ("arrival", "row_id"),
) -> DataFrame:
    """One row per ``keys``: the values of the row that is smallest by ``order``
    (``values`` may include the ordering columns themselves)."""
    fields = [*order, *[v for v in values if v not in order]]
    pick = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return df.groupBy(*keys).agg(pick).select(
        *keys, *[F.col(f"_first.{v}").alias(v) for v in values]
    )


def daily_deliveries(feed: DataFrame) -> DataFrame:
    """Every delivery of a daily bar, NaN turned to NULL."""
    return feed.where(F.col("bar_interval") == "1d").select(
        "symbol", "ts", "arrival", "row_id",
        *[nan_to_null(c).alias(c) for c in DAILY_VALUES],
    )


def daily_bars(feed: DataFrame) -> DataFrame:
    """Daily bars: one row per (symbol, ts) from ``1d`` rows of the feed,
    first delivery kept, NaN turned to NULL, nulls and weekend bars kept."""
    return first_delivery(daily_deliveries(feed), ("symbol", "ts"), DAILY_VALUES)


def complete_bars(daily: DataFrame, keep_adj_close: bool = False) -> DataFrame:
    """Daily bars whose open, high, low, close and volume are all present."""
    cols = ("symbol", "ts") + OHLCV + (("adj_close",) if keep_adj_close else ())
    return daily.where(all_not_null(*OHLCV)).select(*cols)


def minute_bars(feed: DataFrame, interval: str = "1m") -> DataFrame:
    """Intraday bars of ``interval``: first delivery per (symbol, ts), NaN to NULL."""
    rows = feed.where(F.col("bar_interval") == interval).select(
        "symbol", "ts", "arrival", "row_id",
        *[nan_to_null(c).alias(c) for c in MINUTE_VALUES],
    )
    return first_delivery(rows, ("symbol", "ts"), MINUTE_VALUES)
