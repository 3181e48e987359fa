"""Keeping the best of each group current while scores change.

Counting every score again for a ranking of ten is wasteful when few scores change.
Besides the ranking itself, a reserve of runners-up is kept per group, with a floor:
nothing outside the reserve ranks above it.  After a change, the reserve's own scores
are adjusted, and only outsiders that may have risen into the ranking are counted.  A
group is counted anew only when so many of its reserve fell below the floor that the
ranking could miss someone.

A reserve has the columns group, key, score and ``floor`` (less, key), the lowest
place up to which it is whole; NULL where it holds everyone with a score.  Scores are
whole numbers, higher is better, equal ones go by key (a whole number, too, that stays in
its group); a score of 0 has no place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLOOR = "struct<less:bigint,key:bigint>"


def _place() -> Column:
    return F.struct((-F.col("score")).alias("less"), F.col("key").alias("key"))


def _above_floor() -> Column:
    return F.col("floor").isNull() | (_place() <= F.col("floor"))


def reserve_of(scores: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` of each group of ``scores`` (group, key, score and perhaps a floor)."""
    if "floor" not in scores.columns:
        scores = scores.withColumn("floor", F.lit(None).cast(FLOOR))
    everyone = Window.partitionBy("group")
    last = F.max(F.when(F.col("_at") == keep, _place())).over(everyone)
    return (scores.where("score > 0").withColumn("_at", F.row_number().over(everyone.orderBy(_place()))).where(F.col("_at") <= keep + 1)
            .withColumn("floor", F.when(F.max("_at").over(everyone) > keep, last).otherwise(F.col("floor")))
            .where(F.col("_at") <= keep).drop("_at"))


def ranked(reserve: DataFrame, k: int, name: str) -> DataFrame:
    """The first ``k`` of each group with their place in column ``name``."""
    place = F.row_number().over(Window.partitionBy("group").orderBy(_place()))
    return reserve.select("group", "key", "score", place.alias(name)).where(F.col(name) <= k)


def refresh_reserve(reserve: DataFrame, changes: DataFrame, members: DataFrame,
                    score_of: Callable[[DataFrame], DataFrame], k: int, keep: int) -> DataFrame:
    """``reserve`` after ``changes`` (group, key, change), again whole for a ranking of ``k``.

    ``members`` (group, key) lists everyone.  ``score_of`` takes a table of keys and
    returns key and score after the changes; it is asked about outsiders that may have
    risen into the first ``k``, and about all members of groups whose reserve ran out.
    """
    floors = reserve.groupBy("group").agg(F.first("floor").alias("floor"))
    adjusted = (reserve.drop("floor").join(changes, ["group", "key"], "full").join(floors, "group", "left")
                .select("group", "key", "floor", F.col("score").isNotNull().alias("inside"), F.coalesce("change", F.lit(0)).alias("change"),
                        (F.coalesce("score", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("score"))).checkpoint()
    # Someone new to a group that is held whole had no score before, so the change is the score.
    known = adjusted.where((F.col("inside") | F.col("floor").isNull()) & (F.col("score") > 0) & _above_floor())
    needed = ranked(known, k, "at").where(F.col("at") == k).select("group", F.col("score").alias("needed"))
    # An outsider had the floor's score at most.
    risen = (adjusted.where(~F.col("inside") & F.col("floor").isNotNull() & (F.col("change") > 0)).join(needed, "group", "left")
             .select("group", "key", (F.col("change") - F.col("floor.less")).alias("at_most"), "needed"))
    in_reach = F.coalesce(F.col("at_most") >= F.col("needed"), F.lit(True))
    entrants = risen.where(in_reach).select("group", "key")
    # Those out of reach aren't counted; the floor rises above what they may have.
    hidden = risen.where(~in_reach).groupBy("group").agg(F.min(F.struct(
        (-F.col("at_most")).alias("less"), F.lit(None).cast("bigint").alias("key"))).alias("hidden"))
    floors = floors.join(hidden, "group", "left").select("group", F.least("floor", "hidden").alias("floor"))
    found = (known.select("group", "key", "score").unionByName(
        entrants.join(score_of(entrants.select("key")), "key").select("group", "key", "score"))
        .join(floors, "group", "left").where(_above_floor())).checkpoint()
    # Only groups that weren't whole can run out.
    short = (floors.where("floor is not null").join(found.groupBy("group").agg(F.count("*").alias("n")), "group", "left")
             .where(F.coalesce("n", F.lit(0)) < k).select("group")).checkpoint()
    refilled = members.join(short, "group", "left_semi").select("group", "key")
    counted = refilled.join(score_of(refilled.select("key")), "key").select("group", "key", "score")
    return reserve_of(found.join(short, "group", "left_anti").unionByName(
        counted.withColumn("floor", F.lit(None).cast(FLOOR))), keep)
