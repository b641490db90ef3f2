"""Window specifications keyed by series (default ``symbol``) and ordered by time.

Every per-series window partitions by the series key.  For daily bars the
key ``(symbol, ts)`` is unique and ``ts`` is a date, so one window partition
holds at most one row per calendar day: its size is bounded by the length of
the calendar, not by the volume of data landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.session import checkpoint_root

Keys = Sequence[str]
SYMBOL: tuple[str, ...] = ("symbol",)


def ordered(keys: Keys = SYMBOL, order: str = "ts") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(n: int, keys: Keys = SYMBOL, order: str = "ts") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return ordered(keys, order).rowsBetween(-(n - 1), 0)


def running(keys: Keys = SYMBOL, order: str = "ts") -> WindowSpec:
    """All rows up to and including the current one."""
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(keys: Keys = SYMBOL, order: str = "ts") -> WindowSpec:
    """The whole series.  It shares the ordered spec, so it is evaluated in the
    same window operator (one exchange, one sort) as the ordered frames."""
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def row_index(keys: Keys = SYMBOL, order: str = "ts") -> Column:
    """``t``: the 0-based row number within the series."""
    return F.row_number().over(ordered(keys, order)) - 1


def when_full(n: int, expr: Column, keys: Keys = SYMBOL, order: str = "ts") -> Column:
    """``expr`` once the trailing window holds ``n`` rows, NULL before."""
    return F.when(F.count(F.lit(1)).over(trailing(n, keys, order)) == n, expr)


def with_earlier_sums(rows: DataFrame, keys: Keys, order: str, sums: dict[str, str]) -> DataFrame:
    """Add, for each column of ``sums``, its sum over the rows of the key before this one.

    ``rows`` may hold any number of rows per key, each with an ``order`` of its own.  They
    are dealt by ranges, whose limits Spark draws from a sample, so that values which
    crowd together are split as evenly as others; sums of whole ranges then add to those
    within a range."""
    checkpoint_root(rows.sparkSession)
    # Stored, since a range is known by the task that holds it.
    ranges = rows.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_range", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in sums])
    within = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns({name: F.coalesce(F.sum(c).over(within), F.lit(0)) for c, name in sums.items()})
    same = F.col("of._range") == F.col("all._range")
    for key in keys:
        same = same & F.col(f"of.{key}").eqNullSafe(F.col(f"all.{key}"))
    joined = ranges.alias("of").join(totals.alias("all"), same)
    return joined.select(*[f"of.{c}" for c in rows.columns], *[(F.col(f"of.{name}") + F.col(f"all._{c}")).alias(name) for c, name in sums.items()])
