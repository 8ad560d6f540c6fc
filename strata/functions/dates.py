"""Date rules: integer dates from the sales system, month arithmetic and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col


def parse_yyyymmdd(c) -> Column:
    """An integer ``yyyymmdd`` as a date.

    NULL when the value is NULL, not exactly eight digits (so zero and negatives), or not a real
    calendar date (20230230). Far-future dates are kept.
    """
    v = col(c)
    year = (v / 10000).cast("int")
    month = ((v / 100).cast("int") % 100)
    day = v % 100
    made = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.when(v.between(10000000, 99999999), made)


def is_calendar_yyyymmdd(c) -> Column:
    """True when an integer is an eight-digit real calendar date ``yyyymmdd``."""
    return parse_yyyymmdd(c).isNotNull()


def month_start(c) -> Column:
    return F.trunc(col(c), "month")


def months_between_calendar(start, end) -> Column:
    """Whole calendar months from ``start`` to ``end``, ignoring the day of month."""
    s, e = col(start), col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def full_years(born, on) -> Column:
    """Full years from ``born`` to ``on``; a birthday counts once reached."""
    b, d = col(born), col(on)
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")
