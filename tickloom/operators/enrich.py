"""Attaching the macro panel to bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.windows import SYMBOL, Keys, running, whole


# Most rows a panel may have and still be broadcast.  A panel has one row per
# calendar date (about 365 a year), so real panels sit far below this.
PANEL_BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else
    unchanged (the planner then shuffles both sides).  The check reads at most
    ``max_rows + 1`` rows, so it stays cheap whatever the size."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def join_panel(bars: DataFrame, panel: DataFrame, max_broadcast_rows: int = PANEL_BROADCAST_MAX_ROWS) -> DataFrame:
    """Exact-date left join of the panel.  The panel is broadcast after its
    row count is checked, so the bars are never shuffled by date; a panel
    over the bound is joined by a shuffle join instead."""
    return bars.join(broadcast_if_small(panel, max_broadcast_rows), "ts", "left")


def fill_along_series(df: DataFrame, cols: Sequence[str], keys: Keys = SYMBOL) -> DataFrame:
    """Forward-fill each column along the series, then fill leading gaps with
    the first later value (the whole-series frame, not a 'current to
    unbounded following' frame, which Spark evaluates row by row)."""
    return df.withColumns(
        {
            c: F.coalesce(
                F.last(c, ignorenulls=True).over(running(keys)),
                F.first(c, ignorenulls=True).over(whole(keys)),
            )
            for c in cols
        }
    )


def macro_enrich(bars: DataFrame, panel: DataFrame, cols: Sequence[str] = ("dxy", "sp500"),
                 keys: Keys = SYMBOL) -> DataFrame:
    """Macro values by exact date, then forward and backward filled per series.
    Not an as-of join: a value on a date the series lacks is never seen."""
    return fill_along_series(join_panel(bars, panel), cols, keys)
