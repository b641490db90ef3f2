"""Symbol normalisation: market suffixes, typed watchlist entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import strip_space

VN_SUFFIX = ".VN"


def qualify_vn(raw: Column, exempt: Sequence[str] = ()) -> Column:
    """Append ``.VN`` to a bare 3-character upper-case symbol that does not
    start with ``^``, unless it is exempt; otherwise keep it as is."""
    upper_case = (raw == F.upper(raw)) & (raw != F.lower(raw))
    rule = (
        (F.length(raw) == 3)
        & ~raw.startswith("^")
        & upper_case
        & ~raw.endswith(VN_SUFFIX)
    )
    if exempt:
        rule = rule & ~raw.isin(list(exempt))
    return F.when(rule, F.concat(raw, F.lit(VN_SUFFIX))).otherwise(raw)


def resolve_watchlist(watchlist: DataFrame, instruments: DataFrame) -> DataFrame:
    """Typed entries to clean symbols: trimmed and upper-cased; ``vn`` when
    the symbol contains ``.VN``; the bare symbol; currency VND or USD; and
    whether the instrument master knows the symbol.  Repeats are kept."""
    sym = F.upper(strip_space("symbol"))
    entries = watchlist.select("entry_id", "list_name", sym.alias("symbol"))
    vn = F.col("symbol").contains(VN_SUFFIX)
    entries = entries.withColumns(
        {
            "bare_symbol": F.replace(F.col("symbol"), F.lit(VN_SUFFIX), F.lit("")),
            "vn": vn,
            "currency": F.when(vn, F.lit("VND")).otherwise(F.lit("USD")),
        }
    )
    known = instruments.select(F.col("symbol").alias("_known")).distinct()
    joined = entries.join(known, entries["symbol"] == known["_known"], "left")
    return joined.select(
        "entry_id", "list_name", "symbol", "bare_symbol", "vn", "currency",
        F.col("_known").isNotNull().alias("known"),
    )


def union_lists(*lists: DataFrame, distinct: bool = False) -> DataFrame:
    """Watchlists combined by column name; repeats kept unless ``distinct``."""
    out = lists[0]
    for other in lists[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out.distinct() if distinct else out


def distinct_periods(df: DataFrame, period: str = "year", ts: str = "ts") -> DataFrame:
    """The calendar years (``year``) or weekdays (``weekday``, Monday = 0) present."""
    expr = F.year(ts) if period == "year" else F.weekday(ts)
    return df.select(expr.alias(period)).distinct()
