"""Calendar and time-of-day expressions.

Times of day are integer seconds since midnight.  Date filters are written as
half-open ranges so that Parquet min/max statistics can skip row groups; an
expression such as ``year(date) = 2017`` would not be pushed to the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Route weekday names, 1 = Monday .. 7 = Sunday, as stored in `weekdays`.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
WEEKEND_NAMES = ("Saturday", "Sunday")


def tod(hours: int, minutes: int = 0, seconds: int = 0) -> int:
    """A time of day as seconds since midnight."""
    return hours * 3600 + minutes * 60 + seconds


def _month_ranges(years: Iterable[int], months: Iterable[int] | None):
    """Half-open [start, end) date ranges covering the given months, merged when adjacent."""
    months = sorted(set(months)) if months is not None else list(range(1, 13))
    spans = []
    for year in sorted(set(years)):
        for month in months:
            start = dt.date(year, month, 1)
            end = dt.date(year + (month == 12), month % 12 + 1, 1)
            if spans and spans[-1][1] == start:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def in_months(col: str | Column, years: int | Iterable[int],
              months: Iterable[int] | None = None) -> Column:
    """True when a date falls in one of ``months`` of one of ``years``."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(years, int):
        years = [years]
    cond = None
    for start, end in _month_ranges(years, months):
        part = (c >= F.lit(start)) & (c < F.lit(end))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def in_date_range(col: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive date range."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(_as_date(start))) & (c <= F.lit(_as_date(end)))


def _as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def iso_weekday(col: str | Column) -> Column:
    """Calendar weekday, 1 = Monday .. 7 = Sunday (the numbering of route weekdays)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.weekday(c) + 1).cast("int")


def is_calendar_weekend(col: str | Column) -> Column:
    return iso_weekday(col) >= 6


def week_of_year_sunday(col: str | Column) -> Column:
    """Week number where weeks start on Sunday and week 1 holds 1 January.

    2016-01-02 (a Saturday) is week 1 and 2016-01-03 week 2.
    """
    c = F.col(col) if isinstance(col, str) else col
    first_dow = F.dayofweek(F.trunc(c, "year"))  # 1 = Sunday
    return (F.floor((F.dayofyear(c) + first_dow - 2) / 7) + 1).cast("int")


def minute_boundaries(start_tod: str | Column, end_tod: str | Column) -> Column:
    """Minute boundaries crossed from one time of day to another (10:00:59 -> 10:01:00 is 1)."""
    a = F.col(start_tod) if isinstance(start_tod, str) else start_tod
    b = F.col(end_tod) if isinstance(end_tod, str) else end_tod
    return (F.floor(b / 60) - F.floor(a / 60)).cast("int")


def hour_of(tod_col: str | Column) -> Column:
    """Hour of a time of day; values past midnight give 24 or more."""
    c = F.col(tod_col) if isinstance(tod_col, str) else tod_col
    return F.floor(c / 3600).cast("int")


def years_crossed(start: str | Column, end: str | Column) -> Column:
    """Calendar years crossed between two dates: year(end) - year(start)."""
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    return (F.year(b) - F.year(a)).cast("int")


def completed_years(birth: str | Column, as_of: str | Column) -> Column:
    """Age in completed years on ``as_of``.

    A 29 February birthday counts on 28 February in other years, which is
    exactly what ``add_months`` does when it clamps to the month's end.
    """
    b = F.col(birth) if isinstance(birth, str) else birth
    a = F.col(as_of) if isinstance(as_of, str) else as_of
    n = F.year(a) - F.year(b)
    return (n - F.when(F.add_months(b, n * 12) > a, 1).otherwise(0)).cast("int")


def month_start(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def week_start_monday(col: str | Column) -> Column:
    """The Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c, F.weekday(c))


def month_name(col: str | Column) -> Column:
    """Full English month name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM")


def wall_clock_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal with exactly this wall-clock time.

    Built from text, so the session time zone cannot shift it (a Python
    datetime literal would pass through the session zone).
    """
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")
