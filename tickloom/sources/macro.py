"""Macro series: a date-aligned panel of the dollar index and equity index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import nan_to_null

# Series feeding the model's macro columns, in anchor priority order:
# the first series with any row supplies the panel's dates.
DEFAULT_SERIES = (("DLRX", "dxy"), ("EQX500", "sp500"))


def macro_panel(macro: DataFrame, series: Sequence[tuple[str, str]] = DEFAULT_SERIES) -> DataFrame:
    """One row per anchor date with one column per series.

    Dates are those of the first listed series that has any row (rows with a
    NULL close included).  Each column takes its series' close on exactly
    that date, is forward-filled along the dates, and dates still missing a
    value are dropped.  The result has one row per calendar date, so it is
    bounded by the calendar and safe to broadcast; the forward fill runs as an
    unpartitioned window over those few thousand dates for the same reason.
    """
    names = [s for s, _ in series]
    rows = macro.where(F.col("series").isin(names)).select(
        "series", "ts", nan_to_null("close").alias("close")
    )
    priority = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("series"))
    anchor_rank = rows.select(F.min(priority)).scalar()
    anchor_dates = rows.where(priority == anchor_rank).select("ts").distinct()
    wide = rows.groupBy("ts").pivot("series", names).agg(F.first("close", ignorenulls=True))
    panel = anchor_dates.join(wide, "ts", "left")
    by_date = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    filled = panel.select(
        "ts",
        *[F.last(F.col(s), ignorenulls=True).over(by_date).alias(c) for s, c in series],
    )
    return filled.dropna(subset=[c for _, c in series])
