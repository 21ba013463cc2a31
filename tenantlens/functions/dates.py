"""Calendar arithmetic: day, week and month buckets, week keys, month divisors.

Week conventions used by the reports:
  * ISO weeks start on Monday; their key is ISO year * 100 + ISO week.
  * Sunday weeks start on Sunday; their key is the Sunday's calendar year * 100
    + (day of year of that Sunday - 1) div 7 + 1.
  * A month's "calendar rows" is the number of lines in a Monday-first month
    calendar (4 to 6).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date_value(value) -> _dt.date:
    """Accepts a date, a datetime or text with dashes or slashes and unpadded parts."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip().replace("/", "-")
    year, month, day = (int(part) for part in text.split("-"))
    return _dt.date(year, month, day)


def parse_date(text: Column) -> Column:
    """Date from text written with dashes or slashes, padded or not; NULL otherwise."""
    return F.coalesce(F.try_to_date(text, "yyyy-M-d"), F.try_to_date(text, "yyyy/M/d"))


def monday_of(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def sunday_of(day: Column) -> Column:
    """The Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def iso_week_key(day: Column) -> Column:
    """ISO week-numbering year * 100 + ISO week number."""
    return (F.extract(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)).cast("int")


def sunday_week_key(day: Column) -> Column:
    """Year-week key of Sunday-start weeks (see module docstring)."""
    s = sunday_of(day)
    return (F.year(s) * 100 + F.floor((F.dayofyear(s) - 1) / 7) + 1).cast("int")


def month_start(day: Column) -> Column:
    """First day of the month of ``day`` as a DATE."""
    return F.trunc(day, "month")


def months_after(month: Column, first: Column) -> Column:
    """Whole months from ``first`` to ``month``, both first days of months."""
    return ((F.year(month) - F.year(first)) * 12 + F.month(month) - F.month(first)).cast("int")


def minutes_of(interval: Column) -> Column:
    """A day-time interval in minutes, with fractions."""
    part = lambda unit: F.extract(F.lit(unit), interval)
    return part("DAY") * 1440.0 + part("HOUR") * 60 + part("MINUTE") + part("SECOND").cast("double") / 60


def days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def calendar_rows(month: Column) -> Column:
    """Rows of a Monday-first calendar of the month starting at ``month`` (4..6)."""
    return F.floor((F.weekday(month) + days_in_month(month) + 6) / 7).cast("int")


def py_days_in_month(month: _dt.date) -> int:
    nxt = (month.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return (nxt - month.replace(day=1)).days


def py_calendar_rows(month: _dt.date) -> int:
    first = month.replace(day=1)
    return (first.weekday() + py_days_in_month(first) + 6) // 7


def add_months_clamped(day: _dt.date, months: int) -> _dt.date:
    """Calendar month shift that clamps to the month's last day (like ``add_months``)."""
    idx = day.year * 12 + day.month - 1 + months
    year, month = divmod(idx, 12)
    first = _dt.date(year, month + 1, 1)
    return first.replace(day=min(day.day, py_days_in_month(first)))


def month_starts(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """The first days of every month from ``first``'s month to ``last``'s month."""
    out = []
    cur = first.replace(day=1)
    while cur <= last:
        out.append(cur)
        cur = add_months_clamped(cur, 1)
    return out
