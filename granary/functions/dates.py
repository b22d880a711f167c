"""Day parsing and month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day texts of the store counters: day, month, four-digit year, '.' or '/'.
DAY_TEXT_FORMATS = ("dd.MM.yyyy", "dd/MM/yyyy")


def parse_day_text(col: Column) -> Column:
    """Date of a ``dd.MM.yyyy`` or ``dd/MM/yyyy`` text; anything else is NULL."""
    return F.coalesce(*[F.try_to_date(col, fmt) for fmt in DAY_TEXT_FORMATS])


def month_name_label(day: Column) -> Column:
    """English month name in lower case, blank-padded to 9 characters.

    The label carries no year, so the same month of two years merges.
    """
    return F.rpad(F.lower(F.date_format(day, "MMMM")), 9, " ")


def month_key(day: Column, calendar: bool = False) -> Column:
    """Month name label, or with ``calendar`` the ``yyyy-MM`` month (years kept apart, sorting by date)."""
    return F.date_format(day, "yyyy-MM") if calendar else month_name_label(day)


def month_start(day: Column) -> Column:
    """First day of the day's calendar month."""
    return F.trunc(day, "month")


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def month_starts(first: dt.date, end: dt.date) -> list[dt.date]:
    """Month starts m with first_month(first) <= m < end, in order."""
    m = dt.date(first.year, first.month, 1)
    out = []
    while m < end:
        out.append(m)
        m = dt.date(m.year + (m.month // 12), m.month % 12 + 1, 1)
    return out


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive wall-clock time, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
