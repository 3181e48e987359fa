"""Corrections that run through several tables at once.

Each job publishes the next state of every table it changes and returns what
it did, one row per account, trip or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import month_start
from farebox.operators.change_feed import merge_changes
from farebox.operators.changes import delete_set_null, remove_keys
from farebox.operators.dedup import unique_changes, unique_tickets
from farebox.plans.analytics import customer_duplicate_clusters
from farebox.plans.changes import PROTECTED_TICKET_COLUMNS
from farebox.session import checkpoint_dir
from farebox.sources.schemas import TICKET_VALUE_COLUMNS
from farebox.sources.store import job_root, publish
from farebox.sources.tables import as_tables


def _rows_per(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(name))


def _count(name: str):
    return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)


def merge_duplicate_customers(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Keep one account per person and move the others' tickets and cancellations to it.

    Accounts of one person share contact details (see ``customer_duplicate_clusters``);
    the smallest id stays.  The next tables are published as ``merged_customers``,
    ``merged_tickets`` and ``merged_cancellations``.  Returns a row per absorbed account.
    """
    t = as_tables(source, base_dir)
    checkpoint_dir(t.spark)
    absorbed = (customer_duplicate_clusters(t).where("customer_id <> cluster_id")
                .select("customer_id", F.col("cluster_id").alias("kept_customer_id")).checkpoint())
    root = job_root(t.spark, out_dir)
    publish(remove_keys(t.customers, "customer_id", absorbed), root, "merged_customers")
    for name in ("tickets", "cancellations"):
        rows = t.table(name)
        moved = rows.join(absorbed, "customer_id", "left").withColumn(
            "customer_id", F.coalesce("kept_customer_id", "customer_id"))
        publish(moved.select(*rows.columns), root, f"merged_{name}")
    return (absorbed
            .join(_rows_per(unique_tickets(t.tickets, "customer_id"), "customer_id", "tickets_moved"),
                  "customer_id", "left")
            .join(_rows_per(t.cancellations, "customer_id", "cancellations_moved"), "customer_id", "left")
            .select("customer_id", "kept_customer_id", _count("tickets_moved"), _count("cancellations_moved")))


def purge_old_trips(source, base_dir=None, *, cutoff="2016-07-01", out_dir: str | None = None) -> DataFrame:
    """Delete trips before ``cutoff`` with their tickets, those tickets' payments and the payments' refunds.

    A trip stays as it is when a cancellation names one of its tickets, or a
    refund does that would not go with it.  Cancellations of a deleted trip stay
    without their trip.  The next tables are published as ``purged_<table>``.
    Returns a row per old trip with what went.
    """
    t = as_tables(source, base_dir)
    checkpoint_dir(t.spark)
    old = t.trips.where(F.col("date") < F.lit(cutoff).cast("date")).select("trip_id")
    tickets = unique_tickets(t.tickets, "trip_id", on_trips=old).checkpoint()
    payments = t.payments.select("payment_id", "ticket_id").join(tickets, "ticket_id").select("payment_id", "trip_id")
    refunds = t.refunds.select("refund_id", "payment_id", "ticket_id").join(payments, "payment_id", "left")
    left_behind = (refunds.join(tickets.withColumnRenamed("trip_id", "named_trip"), "ticket_id")
                   .where("not named_trip <=> trip_id").select(F.col("named_trip").alias("trip_id")))
    cancelled = t.cancellations.select("ticket_id").join(tickets, "ticket_id").select("trip_id")
    refused = left_behind.unionByName(cancelled).distinct().withColumn("refused", F.lit(True))
    judged = old.join(refused, "trip_id", "left").select(
        "trip_id", F.coalesce("refused", F.lit(False)).alias("refused")).checkpoint()

    gone = judged.where("not refused").select("trip_id")
    root = job_root(t.spark, out_dir)
    for name, key, deleted in (("trips", "trip_id", gone), ("tickets", "trip_id", gone),
                               ("payments", "payment_id", payments.join(gone, "trip_id")),
                               ("refunds", "refund_id", refunds.join(gone, "trip_id"))):
        publish(remove_keys(t.table(name), key, deleted), root, f"purged_{name}")
    publish(delete_set_null(t.cancellations, "trip_id", gone).drop("_cleared"), root, "purged_cancellations")

    counts = {"tickets_deleted": tickets, "payments_deleted": payments, "refunds_deleted": refunds,
              "cancellations_cleared": t.cancellations}
    deleted = gone
    for name, rows in counts.items():
        deleted = deleted.join(_rows_per(rows, "trip_id", name), "trip_id", "left")
    return judged.join(deleted, "trip_id", "left").select("trip_id", "refused", *map(_count, counts))


def restate_monthly_revenue(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Routes and months whose tickets or revenue the change feed altered, before and after.

    Only tickets named in the feed are merged with it; the difference they make
    is added to the totals before.  The summary with these months restated and
    all others as they were is published as ``route_revenue_restated``.
    """
    t = as_tables(source, base_dir)
    checkpoint_dir(t.spark)
    changes = unique_changes(t.ticket_changes)
    named = unique_tickets(t.tickets.join(changes.select("ticket_id").distinct(), "ticket_id", "left_semi"))
    merged = merge_changes(named, changes, "ticket_id", TICKET_VALUE_COLUMNS, PROTECTED_TICKET_COLUMNS)

    def totals(tickets: DataFrame, **sides: int) -> DataFrame:
        """Per trip: tickets, those with a price and revenue, added to or taken from each side."""
        price = F.col("final_price")
        return tickets.groupBy("trip_id").agg(*(column for side, sign in sides.items() for column in (
            (F.count("*") * sign).alias(f"tickets_{side}"), (F.count(price) * sign).alias(f"priced_{side}"),
            (F.coalesce(F.sum(price), F.lit(0)) * sign).cast("decimal(20,2)").alias(f"revenue_{side}"))))

    per_trip = (totals(unique_tickets(t.tickets, "trip_id", "final_price"), before=1, after=1)
                .unionByName(totals(named, before=0, after=-1)).unionByName(totals(merged, before=0, after=1)))
    trips = t.trips.where(F.col("route_id").isNotNull()).select("trip_id", "route_id", "date")
    summary = (per_trip.join(trips, "trip_id").groupBy("route_id", month_start("date").alias("month"))
               .agg(*(F.sum(c).alias(c) for c in per_trip.columns if c != "trip_id"))
               .select("route_id", "month", "tickets_before", "tickets_after", *(
                   F.when(F.col(f"priced_{side}") > 0, F.col(f"revenue_{side}")).cast("decimal(20,2)")
                   .alias(f"revenue_{side}") for side in ("before", "after")))).checkpoint()
    publish(summary.where("tickets_after > 0").select(
        "route_id", "month", F.col("tickets_after").alias("tickets"), F.col("revenue_after").alias("revenue")),
        job_root(t.spark, out_dir), "route_revenue_restated")
    return summary.where("tickets_before <> tickets_after or not revenue_before <=> revenue_after")
