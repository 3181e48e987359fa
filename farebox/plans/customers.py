"""Customers as a whole: how each spends against all others, and how many travel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import daily_sets
from farebox.operators.dedup import unique_tickets
from farebox.operators.ranking import with_percent_rank
from farebox.session import checkpoint_dir
from farebox.sources.store import job_root, publish
from farebox.sources.tables import as_tables


def customer_spend_ranks(source, base_dir=None) -> DataFrame:
    """Every customer's spending and the share of the other customers who spent less, as a basis for loyalty levels."""
    t = as_tables(source, base_dir)
    checkpoint_dir(t.spark)
    spent = (unique_tickets(t.tickets, "customer_id", "final_price", where=F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("final_price").alias("spent")))
    totals = t.customers.select("customer_id").join(spent, "customer_id", "left").select(
        "customer_id", F.coalesce("spent", F.lit(0)).cast("decimal(20,2)").alias("total_spent")).checkpoint()
    return with_percent_rank(totals, "total_spent", "spend_percent_rank")


def rolling_city_travellers(source, base_dir=None, *, first=dt.date(2016, 1, 1), last=dt.date(2017, 12, 31), days=28,
                            out_dir: str | None = None) -> DataFrame:
    """Different customers of each home city who travelled in the ``days`` days up to each day.

    The travellers of each day are published as ``city_travellers_daily``, from
    which ``daily_sets.members_between`` gives the exact number for any other period.
    """
    t = as_tables(source, base_dir)
    trips = t.trips.where(F.col("date").between(first - dt.timedelta(days=days - 1), last)).select("trip_id", F.col("date").alias("day"))
    travelled = t.tickets.where("customer_id is not null").select("trip_id", "customer_id").join(trips, "trip_id")
    sets = daily_sets.daily_sets(t.customers, "city_state_id", "customer_id", travelled)
    stored = t.spark.read.parquet(publish(sets, job_root(t.spark, out_dir), "city_travellers_daily"))
    return daily_sets.rolling_members(stored, "city_state_id", days, first, last, "travellers")
