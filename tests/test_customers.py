"""Ranks and distinct counts over all customers equal Spark's own on small data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators import daily_sets
from farebox.operators.ranking import with_percent_rank


@pytest.mark.parametrize("partitions", [1, 7])
def test_percent_rank_equals_a_window(spark, partitions):
    rng = random.Random(partitions)
    rows = spark.createDataFrame([(i, rng.choice([None, 0, 0, 0, rng.randrange(50)])) for i in range(600)], "id long, below int")
    got = with_percent_rank(rows, "below", "rank", partitions).orderBy("id").collect()
    assert got == rows.withColumn("rank", F.percent_rank().over(Window.orderBy("below"))).orderBy("id").collect()
    assert with_percent_rank(rows.limit(1), "below", "rank").first()["rank"] == 0
    assert with_percent_rank(rows.limit(0), "below", "rank").count() == 0


def test_daily_sets_give_exact_counts_for_any_days(spark):
    rng, day = random.Random(1), dt.date(2016, 1, 1)
    # Customers of one city are numbered past the first bitmap.
    members = [(rng.choice("ab"), i) for i in range(40_000)]
    seen = [(rng.randrange(41_000), day + dt.timedelta(days=rng.randrange(40))) for _ in range(3_000)] * 2
    sets = daily_sets.daily_sets(spark.createDataFrame(members, "city string, id long"), "city", "id",
                                 spark.createDataFrame(seen, "id long, day date")).cache()
    city = {i: c for c, i in members}

    def plain(first, last):
        found = {c: len({i for i, d in seen if first <= d <= last and city.get(i) == c}) for c in "ab"}
        return {c: n for c, n in found.items() if n}
    for first, last in ((0, 39), (5, 5), (3, 20), (50, 60)):
        span = day + dt.timedelta(days=first), day + dt.timedelta(days=last)
        assert {r[0]: r[1] for r in daily_sets.members_between(sets, "city", *span, "n").collect()} == plain(*span)
    first, last = day + dt.timedelta(days=2), day + dt.timedelta(days=45)
    rolling = {(r["city"], r["day"]): r["n"] for r in daily_sets.rolling_members(sets, "city", 7, first, last, "n").collect()}
    days = [first + dt.timedelta(days=i) for i in range(44)]
    assert rolling == {(c, d): n for d in days for c, n in plain(d - dt.timedelta(days=6), d).items()}
