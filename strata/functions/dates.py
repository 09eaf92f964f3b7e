"""Date rules: integer-coded dates, truncation and the load-time cut-off."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_time(as_of: _dt.datetime) -> Column:
    """``as_of`` as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_int_date(c: Column | str) -> Column:
    """Read a yyyyMMdd integer such as 20101229 as a date.

    NULL when the value is NULL or 0, when its decimal text is not exactly
    eight characters, or when no such calendar date exists (month 13,
    31 February).  Eight-character values that are dates are exactly the
    integers 10000000..99999999 whose digits form one, so the date is built
    arithmetically (no text formatting or parsing per row): the first of the
    month plus the day, kept only if it is still in that month.  The branch
    guard keeps ``make_date`` from seeing an invalid month.
    """
    v = _col(c)
    year, month, day = F.floor(v / 10000).cast("int"), (F.floor(v / 100) % 100).cast("int"), (v % 100).cast("int")
    plausible = (v >= F.lit(10_000_000)) & (v <= F.lit(99_999_999)) & month.between(1, 12) & (day >= 1)
    candidate = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    return F.when(plausible, F.when(F.month(candidate) == month, candidate))


def to_date(c: Column | str) -> Column:
    """Calendar date of a date-time without zone (no time-zone shift)."""
    return _col(c).cast("date")


def null_after(c: Column | str, as_of: _dt.datetime) -> Column:
    """The value, or NULL when it lies after ``as_of``.  There is no lower bound."""
    col = _col(c)
    return F.when(col <= load_time(as_of), col)
