"""Calendar and time-of-day expressions on hand-picked dates."""

from __future__ import annotations

import datetime as dt

from farebox.functions import dates


def _one(spark, expr, **cols):
    row = spark.createDataFrame([tuple(cols.values())], ", ".join(
        f"{n} {'date' if isinstance(v, dt.date) else 'int'}" for n, v in cols.items()))
    return row.select(expr.alias("v")).first().v


def test_weeks_start_on_sunday_and_week_one_holds_january_first(spark):
    cases = {dt.date(2016, 1, 1): 1, dt.date(2016, 1, 2): 1, dt.date(2016, 1, 3): 2,
             dt.date(2016, 12, 31): 53, dt.date(2017, 1, 1): 1, dt.date(2017, 1, 7): 1,
             dt.date(2017, 1, 8): 2}
    for day, week in cases.items():
        assert _one(spark, dates.week_of_year_sunday("d"), d=day) == week, day


def test_completed_years_count_leap_day_birthdays_on_february_28(spark):
    age = dates.completed_years("b", "a")
    assert _one(spark, age, b=dt.date(2000, 2, 29), a=dt.date(2001, 2, 28)) == 1
    assert _one(spark, age, b=dt.date(2000, 2, 29), a=dt.date(2001, 2, 27)) == 0
    assert _one(spark, age, b=dt.date(1994, 12, 31), a=dt.date(2017, 1, 1)) == 22
    assert _one(spark, dates.years_crossed("b", "a"), b=dt.date(1994, 12, 31),
                a=dt.date(2017, 1, 1)) == 23


def test_minute_boundaries_and_hours(spark):
    assert _one(spark, dates.minute_boundaries("s", "e"), s=36059, e=36060) == 1
    assert _one(spark, dates.minute_boundaries("s", "e"), s=85800, e=600) == -1420
    assert _one(spark, dates.hour_of("t"), t=86400) == 24


def test_calendar_weekday_and_week_start(spark):
    monday = dt.date(2017, 10, 2)
    assert _one(spark, dates.iso_weekday("d"), d=monday) == 1
    assert _one(spark, dates.iso_weekday("d"), d=dt.date(2017, 10, 8)) == 7
    assert _one(spark, dates.week_start_monday("d"), d=dt.date(2017, 10, 8)) == monday
    assert _one(spark, dates.month_name("d"), d=monday) == "October"


def test_month_ranges_merge_adjacent_months():
    spans = dates._month_ranges([2016, 2017], [1, 2, 3, 12])
    assert spans == [(dt.date(2016, 1, 1), dt.date(2016, 4, 1)),
                     (dt.date(2016, 12, 1), dt.date(2017, 4, 1)),
                     (dt.date(2017, 12, 1), dt.date(2018, 1, 1))]
