"""Predicates and generators for effective-dated records.

Validity intervals are closed: both the start and the end day belong to the
version. A NULL end never matches, as in the stored directories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str | Column


def as_date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def parse_day(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def valid_on(start: str, end: str, day: DateLike) -> Column:
    """start <= day <= end; NULL bounds never match."""
    d = as_date(day)
    return F.coalesce((F.col(start) <= d) & (d <= F.col(end)), F.lit(False))


def covers_period(start: str, end: str, period_start: DateLike, period_end: DateLike) -> Column:
    """The version is valid on every day of [period_start, period_end]."""
    return F.coalesce(
        (F.col(start) <= as_date(period_start)) & (F.col(end) >= as_date(period_end)), F.lit(False)
    )


def clipped_days(start: str, end: str, range_start: DateLike, range_end: DateLike) -> Column:
    """Days of [start, end] that fall inside [range_start, range_end], as an array.

    Clipping first keeps long-lived versions (open to 2050) from expanding to
    decades of days; an empty intersection gives an empty array, never a
    backwards sequence.
    """
    lo = F.greatest(F.col(start), as_date(range_start))
    hi = F.least(F.col(end), as_date(range_end))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def month_start(day: Column | str) -> Column:
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def report_period(report_date: dt.date | str) -> tuple[dt.date, dt.date]:
    """Form 101 period for a report date: one month back up to the day before."""
    rd = parse_day(report_date)
    from_year, from_month = (rd.year, rd.month - 1) if rd.month > 1 else (rd.year - 1, 12)
    last = _days_in_month(from_year, from_month)
    from_date = dt.date(from_year, from_month, min(rd.day, last))
    return from_date, rd - dt.timedelta(days=1)


def _days_in_month(year: int, month: int) -> int:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (nxt - dt.timedelta(days=1)).day
