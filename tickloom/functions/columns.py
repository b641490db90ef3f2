"""Scalar column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch origin as a zone-less timestamp; adding milliseconds to it converts
# epoch times without going through the session time zone.
EPOCH_NTZ_TEXT = "1970-01-01 00:00:00"

# English weekday names, Monday first (Monday = 0 as in ``weekday``).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through (NaN sorts above every
    number in Spark, so it must not reach comparisons or windows)."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


# Plain decimal numbers; a cast alone also takes Java literals such as 12d or 0x1p3.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(c: str | Column) -> Column:
    """Text without leading and trailing white space, tabs and line ends included."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r"))


def lenient_double(c: str | Column) -> Column:
    """Text to double: surrounding white space is ignored; NULL, empty text,
    placeholders such as ``n/a`` or ``-`` and any other non-number, NaN or
    infinity become NULL."""
    text = strip_space(c)
    x = F.when(text.rlike(DECIMAL_NUMBER), text).try_cast("double")
    return F.when(F.abs(x) == float("inf"), F.lit(None).cast("double")).otherwise(x)


def finite_or_null(c: str | Column) -> Column:
    """A number as double; NaN and infinities become NULL."""
    x = col(c).cast("double")
    return F.when(F.abs(x) < float("inf"), x)


def wall_time(moment: dt.datetime) -> Column:
    """A zone-less timestamp that no time zone setting shifts."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_millis_to_ntz(ms: str | Column) -> Column:
    """Epoch milliseconds (UTC) to a zone-less timestamp."""
    return F.timestamp_add("MILLISECOND", col(ms).cast("long"), F.lit(EPOCH_NTZ_TEXT).cast("timestamp_ntz"))


def date_start(ts: str | Column) -> Column:
    """The calendar date of a timestamp, as a timestamp at 00:00."""
    return F.to_date(col(ts)).cast("timestamp_ntz")


def week_ending_sunday(ts: str | Column) -> Column:
    """The Sunday (00:00) closing the Monday-to-Sunday week of ``ts``."""
    d = F.to_date(col(ts))
    return F.date_add(d, 6 - F.weekday(d)).cast("timestamp_ntz")


def month_end(ts: str | Column) -> Column:
    """The last day (00:00) of the calendar month of ``ts``."""
    return F.last_day(F.to_date(col(ts))).cast("timestamp_ntz")


def weekday_name(ts: str | Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.weekday(col(ts)) + 1)


def all_not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
