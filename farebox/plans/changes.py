"""Guarded batch changes to the ticketing tables.

Each job states its batch, computes the next state of the target table and
the rows that refused it; nothing is changed in place.  Jobs that must
persist their result publish a new run folder (see ``farebox.sources.store``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import wall_clock_literal
from farebox.functions.values import as_text
from farebox.operators import changes as ops
from farebox.operators.change_feed import latest_images, merge_changes, replay_changes
from farebox.operators.identity import consecutive_ids
from farebox.operators.dedup import unique_changes, unique_tickets
from farebox.plans import model
from farebox.session import checkpoint_dir
from farebox.sources.schemas import TICKET_COLUMNS, TICKET_VALUE_COLUMNS
from farebox.sources.store import job_root, publish
from farebox.sources.tables import as_tables

PROTECTED_TICKET_COLUMNS = ("final_price",)


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def publish_if_accepted(outcome: ops.Outcome, spark, out_dir: str | None, name: str) -> str | None:
    """Publish the next state when nothing refused the change; otherwise write
    nothing, so readers keep the previous table.  Returns the new run folder."""
    if not outcome.violations.isEmpty():
        return None
    return publish(outcome.next_state, job_root(spark, out_dir), name)


def insert_trips_guarded(target: DataFrame, batch: DataFrame, lo=2016, hi=2017) -> ops.Outcome:
    """Insert a trip batch unless a trip date's year lies outside lo..hi."""
    return ops.guard_year_range(target, batch, "trip_id", "date", lo, hi)


def guard_trip_year_range(source, base_dir=None, *, lo=2016, hi=2017,
                          out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Offer all trips as one insert into a new trip table; list the trips that refuse it.

    When no trip refuses, the new trip table is published; otherwise nothing
    is written.
    """
    t = as_tables(source, base_dir)
    empty = t.trips.limit(0)
    outcome = insert_trips_guarded(empty, t.trips, lo, hi)
    if write:
        publish_if_accepted(outcome, t.spark, out_dir, "trips_guarded")
    return outcome.violations


def refuse_bus_changes(buses: DataFrame, attempts: DataFrame) -> ops.Outcome:
    """The bus table is read-only: every attempted change is refused with its reason."""
    return ops.guard_read_only(buses, attempts, "buses", "bus_id")


def guarded_customer_write(source, base_dir=None, *, column="first_name", max_len=20,
                           out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Offer all customers as one update by key; list the names that are too long.

    When no name is too long, the updated customer table is published;
    otherwise nothing is written.
    """
    t = as_tables(source, base_dir)
    outcome = ops.guarded_write(t.customers, t.customers, "customer_id", column, max_len,
                                mode="update")
    if write:
        publish_if_accepted(outcome, t.spark, out_dir, "customers_guarded")
    return outcome.violations


def update_tickets_from_changes(source, base_dir=None) -> DataFrame:
    """Overwrite matching tickets with the latest update image; NULLs overwrite."""
    t = as_tables(source, base_dir)
    target = unique_tickets(t.tickets, by_key=True)
    updates = latest_images(unique_changes(t.ticket_changes, F.col("op") == "U"),
                            "ticket_id", TICKET_VALUE_COLUMNS)
    return ops.update_from(target, updates, "ticket_id", TICKET_VALUE_COLUMNS)


def repair_trip_dates(source, base_dir=None, *, lo=2016, hi=2017,
                      replacement="2016-01-01") -> DataFrame:
    """Set trip dates outside lo..hi to ``replacement``; NULL dates stay NULL."""
    t = as_tables(source, base_dir)
    year = F.year("date")
    return ops.repair_where(t.trips, (year < lo) | (year > hi),
                            {"date": F.lit(_date(replacement))})


def realign_trip_weekdays(source, base_dir=None, *, lo=2016, hi=2017, out_dir: str | None = None) -> DataFrame:
    """Move trips run off their route's weekday to its next day, one batch per month of their present date.

    A batch is refused whole when one of its new dates lies outside the years
    lo..hi.  The next trip table is published as ``trips_realigned``.
    """
    t = as_tables(source, base_dir)
    today = F.weekday("date") + 1
    ahead = F.pmod(F.col("weekday_id") - today, F.lit(7)).cast("int")
    moved = F.when(F.col("weekday_id").between(1, 7) & (ahead > 0), F.date_add("date", ahead))
    planned = (t.trips.join(t.routes.select("route_id", "weekday_id"), "route_id", "left")
               .withColumn("new_date", moved).withColumn("month", F.trunc("date", "month")))
    refused = (planned.where(~F.year("new_date").between(lo, hi)).select("month").distinct()
               .withColumn("refused", F.lit(True)))
    judged = planned.join(refused, "month", "left").withColumn(
        "applied", F.col("new_date").isNotNull() & F.col("refused").isNull())
    publish(ops.repair_where(judged, F.col("applied"), {"date": F.col("new_date")}).select(*t.trips.columns),
            job_root(t.spark, out_dir), "trips_realigned")
    return judged.where("new_date is not null").select(
        "trip_id", F.col("date").alias("old_date"), "new_date", "applied")


def delete_customers_cascade(source, base_dir=None, *, cutoff="2010-07-01",
                             out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Delete customers registered before ``cutoff`` and, by cascade, their tickets.

    Publishes the next customer and ticket tables (unless ``write`` is False)
    and returns rows before, deleted and after per table.
    """
    t = as_tables(source, base_dir)
    gone = t.customers.where(F.col("registration_date") < F.lit(_date(cutoff)))
    after = {"customers": ops.remove_keys(t.customers, "customer_id", gone),
             "tickets": unique_tickets(ops.remove_keys(t.tickets, "customer_id", gone))}
    if write:  # what remains is counted from the written tables
        root = job_root(t.spark, out_dir)
        after = {name: t.spark.read.parquet(publish(rows, root, name)) for name, rows in after.items()}

    def counts(name: str, key: str) -> DataFrame:
        return t.table(name).agg(F.count_distinct(key).alias("rows_before")).select(
            F.lit(name).alias("table_name"), "rows_before",
            after[name].select(F.count("*")).scalar().alias("rows_after"))

    return counts("customers", "customer_id").unionByName(counts("tickets", "ticket_id")).select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after")


def delete_set_null(source, base_dir=None, *, parent="buses") -> DataFrame:
    """Delete unusable buses (no positive capacity), keep their trips and clear the bus.

    Returns each trip whose bus was cleared, with the trip rules it breaks
    after the change (``bus_present`` at least).
    """
    t = as_tables(source, base_dir)
    gone = t.buses.where(F.coalesce(F.col("capacity") <= 0, F.lit(True))).select("bus_id")
    cleared = ops.delete_set_null(
        t.trips.withColumn("_old_bus_id", F.col("bus_id")), "bus_id", gone)
    rules = model.trip_rules()
    broken = F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))
    return (cleared.where("_cleared")
            .select("trip_id", F.col("_old_bus_id").alias("deleted_bus_id"),
                    F.array_join(broken, ",").alias("broken_rules")))


def restrict_delete_routes(source, base_dir=None, *, out_dir: str | None = None,
                           write: bool = True) -> DataFrame:
    """Try to delete routes without a weekday or with origin = destination; list blocking trips.

    When no trip blocks, the route table without those routes is published;
    otherwise nothing is deleted or written.
    """
    t = as_tables(source, base_dir)
    roots = t.routes.where(F.col("weekday_id").isNull()
                           | (F.col("city_state_id_origin") == F.col("city_state_id_destination")))
    outcome = ops.restrict_delete(t.routes, "route_id", roots, t.trips, "trip_id", "route_id")
    if write:
        publish_if_accepted(outcome, t.spark, out_dir, "routes_after_delete")
    return outcome.violations


def merged_tickets(t) -> DataFrame:
    """The ticket table after the whole change feed, sale price protected."""
    return merge_changes(unique_tickets(t.tickets, by_key=True), unique_changes(t.ticket_changes),
                         "ticket_id", TICKET_VALUE_COLUMNS, PROTECTED_TICKET_COLUMNS)


def price_change_attempts(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Inserts and updates of existing tickets whose price differs from the stored price.

    The latest image of each such ticket is applied with its price kept, and the
    resulting ticket table is published as ``tickets_price_kept``.
    """
    t = as_tables(source, base_dir)
    tried = unique_changes(t.ticket_changes, F.col("op").isin("U", "I"))
    current = unique_tickets(t.tickets, by_key=True)
    named = tickets_in_feed(t, "final_price").withColumnRenamed("final_price", "old_price")
    checkpoint_dir(t.spark)
    refused = tried.join(named, "ticket_id").where("not final_price <=> old_price").checkpoint()
    attempts = refused.select("change_id", "ticket_id", "old_price", F.col("final_price").alias("attempted_price"))
    images = latest_images(refused, "ticket_id", TICKET_VALUE_COLUMNS, ("U", "I"))
    publish(ops.update_protected(current, images, "ticket_id", PROTECTED_TICKET_COLUMNS).next_state,
            job_root(t.spark, out_dir), "tickets_price_kept")
    return attempts.withColumn("attempt_count", attempts.select(F.count("*")).scalar())


def tickets_in_feed(t, *columns: str) -> DataFrame:
    """Unique tickets that the change feed names: all that a replay of the feed can need."""
    named = t.ticket_changes.select("ticket_id").distinct()
    return unique_tickets(t.tickets.join(named, "ticket_id", "left_semi"), *columns)


def guard_message(refused: str) -> Column:
    """The price guard's message for a number of prices not updated; NULL for none."""
    return F.when(F.col(refused) > 0, F.format_string("%d rows not updated in final_price column due to trigger.", refused))


def _changes_in_order(t) -> DataFrame:
    """Each change of an existing ticket; ``_tries_price``: its price differs from the ticket's at that moment."""
    replayed = replay_changes(tickets_in_feed(t), unique_changes(t.ticket_changes), "ticket_id",
                              TICKET_VALUE_COLUMNS, PROTECTED_TICKET_COLUMNS)
    return replayed.where("_present_before").withColumn(
        "_tries_price", ~F.col("final_price").eqNullSafe(F.col("_before_final_price")))


def price_attempts_in_order(t) -> DataFrame:
    """Changes that tried to alter the price their ticket had when they came."""
    return _changes_in_order(t).where(F.col("op").isin("U", "I") & F.col("_tries_price"))


def price_guard_notices(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Per user, their ticket updates and the guard's message about prices not updated.

    The updates' other columns are applied with the rest of the feed, and the
    next ticket table is published as ``tickets_price_guarded``.
    """
    t = as_tables(source, base_dir)
    publish(merged_tickets(t).select(*TICKET_COLUMNS), job_root(t.spark, out_dir), "tickets_price_guarded")
    counted = (_changes_in_order(t).where("op = 'U'").groupBy("username")
               .agg(F.count("*").alias("updates"), F.count_if("_tries_price").alias("refused_prices")))
    return counted.withColumn("message", guard_message("refused_prices"))


def restrict_ticket_renumbering(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Which tickets may get a new number: those that no payment, refund or cancellation names.

    They are numbered on after every ticket id in use; the next ticket table,
    refused tickets unchanged, is published as ``tickets_renumbered``.
    """
    t = as_tables(source, base_dir)
    named = (t.payments.select("ticket_id").unionByName(t.refunds.select("ticket_id"))
             .unionByName(t.cancellations.select("ticket_id")).where("ticket_id is not null"))
    judged = (unique_tickets(t.tickets, by_key=True)
              .join(named.groupBy("ticket_id").agg(F.count("*").alias("n")), "ticket_id", "left")
              .withColumn("naming_rows", F.coalesce("n", F.lit(0)).cast("bigint"))
              .withColumn("refused", F.col("naming_rows") > 0))
    highest = (t.tickets.select("ticket_id").unionByName(named)
               .select(F.coalesce(F.max("ticket_id"), F.lit(0))).scalar())
    renumbered = consecutive_ids(judged.where("not refused"), ["ticket_id"], "new_id", start_after=highest,
                                 follow_order=False).withColumn("ticket_id", F.col("new_id"))
    publish(judged.where("refused").select(*TICKET_COLUMNS).unionByName(renumbered.select(*TICKET_COLUMNS)),
            job_root(t.spark, out_dir), "tickets_renumbered")
    return judged.select("ticket_id", "naming_rows", "refused")


def apply_ticket_changes(source, base_dir=None, *, out_dir: str | None = None,
                         write: bool = True) -> DataFrame:
    """Merge the change feed into the ticket table and publish the next version.

    Also publishes how many changes tried to alter the protected price.
    Reruns on the same inputs give the same table (the merge is a pure
    function of the deduplicated inputs).
    """
    t = as_tables(source, base_dir)
    merged = merged_tickets(t).select(*TICKET_COLUMNS)
    if not write:
        return merged
    root = job_root(t.spark, out_dir)
    path = publish(merged, root, "tickets_merged")
    publish(price_attempts_in_order(t).agg(F.count("*").alias("price_change_attempts")),
            root, "tickets_merged_report")
    return t.spark.read.parquet(path).select(*TICKET_COLUMNS)


AUDIT_USER = "feed_loader"
AUDIT_AS_OF = dt.datetime(2018, 2, 1)


def audit_ticket_changes(source, base_dir=None, *, as_of=AUDIT_AS_OF, user=AUDIT_USER,
                         mode: str = "net", out_dir: str | None = None,
                         write: bool = True) -> DataFrame:
    """Column-level audit of the ticket table before and after the change feed.

    Only tickets the feed names can differ, so both states are restricted to
    those tickets before they are compared: the work follows the feed's size,
    not the ticket table's.
    """
    t = as_tables(source, base_dir)
    changes = unique_changes(t.ticket_changes)
    touched = changes.select("ticket_id").distinct()
    before = unique_tickets(t.tickets.join(touched, "ticket_id", "left_semi"))
    after = merge_changes(before, changes, "ticket_id", TICKET_VALUE_COLUMNS,
                          PROTECTED_TICKET_COLUMNS)
    log = ops.audit_changes(before, after, "ticket_id", TICKET_VALUE_COLUMNS, "tickets",
                            wall_clock_literal(as_of), F.lit(user), as_text, mode=mode,
                            touched=touched if mode == "literal" else None)
    if write:
        name = "tb_audit" if mode == "net" else "tb_audit_literal"
        path = publish(log, job_root(t.spark, out_dir), name)
        return t.spark.read.parquet(path)
    return log


def audit_ticket_changes_literal(source, base_dir=None, **kwargs) -> DataFrame:
    """The audit in its literal form: every touched ticket logs I and D rows for all
    columns, and U rows only when a column changed between two non-NULL values."""
    return audit_ticket_changes(source, base_dir, mode="literal", **kwargs)


def ticket_inserts_with_defaults(batch: DataFrame, as_of="2018-02-01") -> DataFrame:
    """Complete an insert batch of tickets: omitted columns take their declared
    default ("today" is ``as_of``); explicit NULLs stay NULL."""
    from farebox.sources.schemas import SCHEMAS

    columns = [f.name for f in SCHEMAS["tickets"].fields]
    return ops.fill_omitted(batch, columns, model.today_defaults("tickets", _date(as_of)))


def assign_identity(source, base_dir=None) -> DataFrame:
    """New ticket ids for the feed's inserts, continuing after the current maximum.

    Inserts are numbered by (changed_at, change_id); the current maximum is
    a scalar subquery, so the plan stays lazy and the numbering distributed.
    """
    t = as_tables(source, base_dir)
    inserts = unique_changes(t.ticket_changes, F.col("op") == "I", "changed_at")
    current_max = t.tickets.select(F.coalesce(F.max("ticket_id"), F.lit(0))).scalar()
    numbered = consecutive_ids(inserts, ["changed_at", "change_id"], "new_ticket_id",
                               start_after=current_max)
    return numbered.select("change_id", "new_ticket_id")


def ticket_change_audit(source, base_dir=None) -> DataFrame:
    """Per change of the feed that alters a ticket: its column values before and after."""
    from farebox.operators.change_feed import change_audit_rows

    t = as_tables(source, base_dir)
    return change_audit_rows(tickets_in_feed(t), unique_changes(t.ticket_changes),
                             "ticket_id", TICKET_VALUE_COLUMNS, PROTECTED_TICKET_COLUMNS, as_text)
