"""The ticket table over time: its history, differences between versions, and
reports that the change feed keeps current.

Only tickets that the feed names can differ, so these jobs merge the feed with
those tickets alone and add the difference to what held before.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.dates import wall_clock_literal
from farebox.operators.change_feed import merge_changes, replay_changes
from farebox.operators.compare import compare_versions
from farebox.operators.dedup import unique_changes, unique_tickets
from farebox.operators.standings import ranked, refresh_reserve, reserve_of
from farebox.plans import model
from farebox.plans.changes import PROTECTED_TICKET_COLUMNS
from farebox.session import checkpoint_dir, join_path
from farebox.sources.schemas import SCHEMAS, TICKET_COLUMNS, TICKET_VALUE_COLUMNS
from farebox.sources.store import job_root, new_run_id, publish, publish_bucketed, read_parts
from farebox.sources.tables import Tables, as_tables


def touched_tickets(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The tickets that the feed names, before and after it."""
    checkpoint_dir(t.spark)
    changes = unique_changes(t.ticket_changes)
    before = unique_tickets(t.tickets.join(changes.select("ticket_id").distinct(), "ticket_id", "left_semi")).checkpoint()
    after = merge_changes(before, changes, "ticket_id", TICKET_VALUE_COLUMNS, PROTECTED_TICKET_COLUMNS).checkpoint()
    return before, after


def compare_ticket_versions(source, base_dir=None) -> DataFrame:
    """How the ticket table before the change feed differs from the one after it, found without the feed."""
    t = as_tables(source, base_dir)
    # Stored by ticket, so neither the merge nor the comparison shuffles the old version again.
    old = publish_bucketed(unique_tickets(t.tickets, by_key=True), checkpoint_dir(t.spark), "compared_tickets", "ticket_id",
                           int(t.spark.conf.get("spark.sql.shuffle.partitions")))
    new = merge_changes(old, unique_changes(t.ticket_changes), "ticket_id", TICKET_VALUE_COLUMNS, PROTECTED_TICKET_COLUMNS)
    return compare_versions(old, new.checkpoint(), "ticket_id", TICKET_VALUE_COLUMNS)


def ticket_history(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Every ticket's versions with the time from which and up to which (excluded) each holds; published as ``ticket_history``.

    NULL stands for "from the start" and "still".  ``tickets_as_of`` reads the
    table as it was at any moment.
    """
    t = as_tables(source, base_dir)
    changes = unique_changes(t.ticket_changes)
    named = changes.select("ticket_id").distinct()
    start = unique_tickets(t.tickets.join(named, "ticket_id", "left_semi"))

    def state(side: str):
        return F.struct(F.col(f"_present_{side}").alias("present"), *(F.col(f"_{side}_{c}").alias(c) for c in TICKET_VALUE_COLUMNS))

    # What changes at one moment counts as one step, from the state before all of it to the state after.
    steps = (replay_changes(start, changes, "ticket_id", TICKET_VALUE_COLUMNS, PROTECTED_TICKET_COLUMNS)
             .groupBy("ticket_id", "changed_at").agg(F.min_by(state("before"), "change_id").alias("before"),
                                                     F.max_by(state("after"), "change_id").alias("state"))
             .where("not before <=> state").select("ticket_id", F.col("changed_at").alias("valid_from"), "state.*"))
    first = start.withColumn("present", F.lit(True)).withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    until = F.lead("valid_from").over(Window.partitionBy("ticket_id").orderBy("valid_from"))
    versions = first.unionByName(steps).withColumn("valid_to", until).where("present").drop("present")
    never = F.lit(None).cast("timestamp_ntz")
    unchanged = unique_tickets(t.tickets.join(named, "ticket_id", "left_anti")).withColumns({"valid_from": never, "valid_to": never})
    columns = [*TICKET_COLUMNS, "valid_from", "valid_to"]
    return t.spark.read.parquet(publish(
        versions.select(*columns).unionByName(unchanged.select(*columns)), job_root(t.spark, out_dir), "ticket_history"))


def tickets_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ticket table after all changes up to and including ``moment``."""
    at = wall_clock_literal(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*TICKET_COLUMNS)


def orphaned_references(t: Tables, *tickets: DataFrame) -> dict[str, DataFrame]:
    """Per reference rule, the keys in any of ``tickets`` that the parent table lacks.

    Each is a written table, whose size Spark knows: few keys are then looked up
    without dealing tickets by a column such as the cabin type, of which there are three.
    """
    found = {}
    for rule, (column, parent, key) in model.TICKET_REFERENCES.items():
        named = reduce(DataFrame.unionByName, (some.select(column) for some in tickets)).where(F.col(column).isNotNull()).distinct()
        lacking = named.join(t.table(parent).select(F.col(key).alias(column)), column, "left_anti")
        found[rule] = t.spark.read.parquet(publish(lacking, checkpoint_dir(t.spark), rule))
    return found


def broken_ticket_rules(tickets: DataFrame, orphans: dict[str, DataFrame]) -> DataFrame:
    """ticket_id and rule for each rule a ticket breaks; ``tickets`` may hold copies."""
    own = F.array_compact(F.array(*(F.when(r.failed(), F.lit(r.name)) for r in model.ticket_rules())))
    found = tickets.select("ticket_id", F.explode(own).alias("rule"))
    for rule, keys in orphans.items():
        found = found.unionByName(tickets.select("ticket_id", *keys.columns).join(keys, keys.columns, "left_semi")
                                  .select("ticket_id", F.lit(rule).alias("rule")))
    return found.distinct()


def track_ticket_violations(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Tickets breaking each rule before and after the change feed, and how many it repaired and broke.

    The current counts are published as ``ticket_violations``.
    """
    t = as_tables(source, base_dir)
    start, merged = touched_tickets(t)
    orphans = orphaned_references(t, t.tickets, merged)
    everything = broken_ticket_rules(t.tickets, orphans).groupBy("rule").agg(F.count("*").alias("before"))
    was = broken_ticket_rules(start, orphans).withColumn("was", F.lit(1))
    moved = (was.join(broken_ticket_rules(merged, orphans).withColumn("now", F.lit(1)), ["ticket_id", "rule"], "full")
             .groupBy("rule").agg(F.count_if(F.col("now").isNull()).alias("repaired"), F.count_if(F.col("was").isNull()).alias("broken")))
    names = [r.name for r in model.ticket_rules()] + list(model.TICKET_REFERENCES)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    tracked = (t.spark.createDataFrame([(n,) for n in names], "rule string").join(everything, "rule", "left").join(moved, "rule", "left")
               .select("rule", count("before").alias("violations_before"), count("repaired").alias("repaired"), count("broken").alias("broken"))
               .withColumn("violations_after", F.expr("violations_before - repaired + broken")))
    return t.spark.read.parquet(publish(tracked, job_root(t.spark, out_dir), "ticket_violations"))


def refresh_city_top_customers(source, base_dir=None, *, k: int = 10, keep: int = 50, reserve: DataFrame | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Each home city's ``k`` customers with most tickets before and after the change feed.

    The new ranking is published as ``city_top_customers``, and the best ``keep`` of
    each city as ``city_customer_reserve``.  The next run takes those as ``reserve``
    and then counts only customers who may have risen into a ranking; without it,
    the ranking before the feed is counted from the tickets.
    """
    t = as_tables(source, base_dir)
    root = job_root(t.spark, out_dir)
    start, merged = touched_tickets(t)
    members = t.customers.select(F.col("city_state_id").alias("group"), F.col("customer_id").alias("key"))

    def counted(tickets: DataFrame, by: int = 1) -> DataFrame:
        return (tickets.where("customer_id is not null").groupBy(F.col("customer_id").alias("key"))
                .agg((F.count("*") * by).alias("score")))

    moved = (counted(merged).unionByName(counted(start, -1)).groupBy("key").agg(F.sum("score").alias("change"))
             .where("change <> 0")).checkpoint()

    def tickets_now(keys: DataFrame) -> DataFrame:
        theirs = t.tickets.join(keys.withColumnRenamed("key", "customer_id"), "customer_id", "left_semi")
        changed = moved.join(keys, "key", "left_semi").withColumnRenamed("change", "score")
        return (counted(unique_tickets(theirs, "customer_id")).unionByName(changed).groupBy("key").agg(F.sum("score").alias("score")))

    before = reserve
    if before is None:
        before = reserve_of(counted(unique_tickets(t.tickets, "customer_id")).join(members, "key"), keep).checkpoint()
    after = t.spark.read.parquet(publish(
        refresh_reserve(before, moved.join(members, "key"), members, tickets_now, k, keep), root, "city_customer_reserve"))
    now = ranked(after, k, "rank_after").withColumnRenamed("score", "now")
    change = F.coalesce("change", F.lit(0))
    both = (ranked(before, k, "rank_before").join(now, ["group", "key"], "full").join(moved, "key", "left").select(
        F.col("group").alias("city_state_id"), F.col("key").alias("customer_id"),
        F.coalesce("score", F.col("now") - change).alias("tickets_before"),
        F.coalesce("now", F.col("score") + change).alias("tickets_after"), "rank_before", "rank_after"))
    stored = t.spark.read.parquet(publish(both, root, "city_top_customers_changes"))
    publish(stored.where("rank_after is not null").select("city_state_id", F.col("rank_after").alias("rank"), "customer_id",
                                                          F.col("tickets_after").alias("tickets")), root, "city_top_customers")
    return stored


def _by_month(name: str) -> T.StructType:
    return T.StructType([*SCHEMAS[name].fields, T.StructField("month", T.DateType())])


def store_by_month(rows: DataFrame, root: str, name: str) -> None:
    """Write tickets or their changes with a folder per purchase month, large months in several files."""
    months = rows.withColumn("month", F.trunc("purchase_date", "month").cast("date"))
    publish(months.hint("rebalance", F.col("month")), root, name, partition_by=("month",))


def clear_old_names(spark, root: str, name: str, cutoff: dt.date) -> DataFrame:
    """Clear the passenger names of purchases before ``cutoff`` in a table stored by month.

    Only months with such a name are written anew.  Returns month and the number
    of different keys (the table's first column) cleared.
    """
    rows = read_parts(spark, root, name, _by_month(name))
    old = F.col("purchase_date") < F.lit(cutoff)
    checkpoint_dir(spark)
    cleared = (rows.where(old & F.col("customer_name").isNotNull()).groupBy("month")
               .agg(F.count_distinct(rows.columns[0]).alias("names_cleared"))).checkpoint()
    if months := [r["month"] for r in cleared.select("month").collect()]:  # one row per month of the calendar
        store_by_month(rows.where(F.col("month").isin(months)).drop("month").withColumn(
            "customer_name", F.when(~old | F.col("purchase_date").isNull(), F.col("customer_name"))), root, name)
    return cleared


def redact_old_names(source, base_dir=None, *, cutoff=dt.date(2017, 1, 1), out_dir: str | None = None) -> DataFrame:
    """Names cleared per month in the tickets and in the row images of their changes.

    Both tables' next states are stored by purchase month in a folder of this run's own.
    """
    t = as_tables(source, base_dir)
    root = join_path(job_root(t.spark, out_dir), "names_cleared", new_run_id())
    found = []
    for name in ("tickets", "ticket_changes"):
        store_by_month(t.table(name), root, name)
        found.append(clear_old_names(t.spark, root, name, cutoff).select(F.lit(name).alias("table_name"), "month", "names_cleared"))
    return found[0].unionByName(found[1])
