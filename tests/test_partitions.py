"""How much of the ticket table a task holds, and how often the table is shuffled."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from farebox.operators.compare import compare_versions
from farebox.operators.dedup import unique_tickets


@pytest.fixture
def large(spark):
    """Joins are planned as for tables too large to broadcast."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_tickets_of_trips_are_not_merged_into_few_tasks(large):
    tickets = large.range(1000).select(F.col("id").alias("ticket_id"), (F.col("id") % 100).alias("trip_id"))
    trips = large.range(50).select(F.col("id").alias("trip_id"))
    found = unique_tickets(tickets.union(tickets), "trip_id", on_trips=trips)
    assert found.select(F.spark_partition_id()).distinct().count() >= 8
    assert found.count() == 500


def test_versions_are_shuffled_by_key_alone(large):
    old = large.range(100).select("id", F.lit("a").alias("name"))
    new = old.withColumn("name", F.when(F.col("id") == 7, "b").otherwise(F.col("name")))
    found = compare_versions(old, new, "id", ["name"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(_slice", plan)
    assert [tuple(r) for r in found.collect()] == [(7, "changed", "name")]
