"""Exact distinct counts that can be added up over any days.

Counts of different members can't be summed over days, since a member may come
again.  Sets can be united: per group and day the members are bits of a bitmap, and
any period's number is the bits of its days' bitmaps taken together.  Members are
numbered group by group, so a group's bits lie close together in few bitmaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.identity import consecutive_ids


def daily_sets(members: DataFrame, group: str, member: str, seen: DataFrame, day: str = "day") -> DataFrame:
    """group, day, part and bitmap: who of ``members`` (group, member) is in ``seen`` (member, day) on each day."""
    numbered = consecutive_ids(members.select(group, member), [group, member], "_number")
    number = F.col("_number")
    return (seen.select(member, day).distinct().join(numbered, member)
            .groupBy(group, day, F.bitmap_bucket_number(number).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bitmap")))


def members_between(sets: DataFrame, group: str, first: dt.date, last: dt.date, name: str, day: str = "day") -> DataFrame:
    """group and the exact number of its different members seen from ``first`` to ``last``."""
    united = sets.where(F.col(day).between(first, last)).groupBy(group, "part").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    return united.groupBy(group).agg(F.sum(F.bitmap_count("bitmap")).alias(name))


def rolling_members(sets: DataFrame, group: str, days: int, first: dt.date, last: dt.date, name: str,
                    day: str = "day") -> DataFrame:
    """group, day and the different members seen in the ``days`` days that end with it, for each day with any.

    One window holds the days of one part of a group, a bitmap each.
    """
    earliest = first - dt.timedelta(days=days - 1)
    known = sets.where(F.col(day).between(earliest, last)).select(group, day, "part", "bitmap", F.lit(False).alias("_asked"))
    asked = known.select(group, "part").distinct().withColumn(
        day, F.explode(F.sequence(F.lit(first), F.lit(last)))).select(
        group, day, "part", F.lit(None).cast("binary").alias("bitmap"), F.lit(True).alias("_asked"))
    latest = Window.partitionBy(group, "part").orderBy(F.unix_date(day)).rangeBetween(1 - days, 0)
    united = known.unionByName(asked).withColumn("_united", F.bitmap_or_agg("bitmap").over(latest)).where("_asked")
    return (united.groupBy(group, day).agg(F.sum(F.bitmap_count("_united")).alias(name)).where(F.col(name) > 0))
