"""Guarded writes, deletes and audits on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.values import as_text
from farebox.operators import changes as ops
from farebox.plans import changes
from farebox.sources.schemas import TICKET_VALUE_COLUMNS
from farebox.sources.store import read_current
from farebox.sources.tables import Tables
from tests.frames import D, M, frame, ticket, tables


def _trips(spark, rows):
    return frame(spark, "trips", rows)


def test_year_guard_refuses_the_whole_batch(spark):
    target = _trips(spark, [])
    batch = _trips(spark, [dict(trip_id=1, date=D(2017, 5, 1)),
                           dict(trip_id=999999, date=D(2020, 1, 1))])
    out = changes.insert_trips_guarded(target, batch)
    assert [r.trip_id for r in out.violations.collect()] == [999999]
    assert out.next_state.count() == 0
    ok = changes.insert_trips_guarded(target, batch.where("trip_id = 1"))
    assert ok.violations.count() == 0 and ok.next_state.count() == 1


def test_null_dates_pass_the_year_guard(spark):
    batch = _trips(spark, [dict(trip_id=1, date=None)])
    assert changes.insert_trips_guarded(_trips(spark, []), batch).next_state.count() == 1


def test_read_only_table_refuses_every_change(spark):
    buses = frame(spark, "buses", [dict(bus_id=1, license_plate="A", capacity=40)])
    attempts = spark.createDataFrame([(99999, "I"), (1, "U"), (1, "D")], "bus_id long, op string")
    out = changes.refuse_bus_changes(buses, attempts)
    assert out.violations.count() == 3
    assert {r.reason for r in out.violations.collect()} == {"buses is read-only"}
    assert out.next_state.collect() == buses.collect()


def test_price_guard_applies_other_columns_and_counts_attempts(spark):
    target = frame(spark, "tickets", [ticket(100, 1), ticket(101, 1), ticket(102, 1)])
    updates = frame(spark, "tickets", [ticket(100, 1, final_price=M("1400.00"), cabin_type_id=2),
                                       ticket(101, 1, final_price=M("1400.00"), cabin_type_id=2)])
    out = ops.update_protected(target, updates, "ticket_id", ["final_price"])
    rows = {r.ticket_id: (r.cabin_type_id, r.final_price) for r in out.next_state.collect()}
    assert rows == {100: (2, M("10.00")), 101: (2, M("10.00")), 102: (1, M("10.00"))}
    assert out.violations.count() == 2


def test_name_guard_ignores_trailing_spaces_only(spark):
    base = dict(last_name="B", email="a", registration_date=D(2010, 1, 1), city_state_id=1)
    target = frame(spark, "customers", [dict(customer_id=3, first_name="Old", **base)])
    too_long = frame(spark, "customers", [dict(customer_id=3, first_name="x" * 21, **base)])
    padded = frame(spark, "customers", [dict(customer_id=3, first_name="x" * 20 + " ", **base)])
    refused = ops.guarded_write(target, too_long, "customer_id", "first_name", 20)
    assert refused.violations.count() == 1
    assert [r.first_name for r in refused.next_state.collect()] == ["Old"]
    accepted = ops.guarded_write(target, padded, "customer_id", "first_name", 20)
    assert [r.first_name for r in accepted.next_state.collect()] == ["x" * 20 + " "]
    leading = frame(spark, "customers", [dict(customer_id=3, first_name=" " + "x" * 20, **base)])
    assert ops.guarded_write(target, leading, "customer_id", "first_name", 20).violations.count() == 1


def test_update_from_overwrites_with_nulls_and_ignores_unmatched(spark):
    target = frame(spark, "tickets", [ticket(1, 1, customer_id=5)])
    source = frame(spark, "tickets", [ticket(1, 2, customer_id=None), ticket(9, 9)])
    rows = ops.update_from(target, source, "ticket_id", ["trip_id", "customer_id"]).collect()
    assert [(r.ticket_id, r.trip_id, r.customer_id) for r in rows] == [(1, 2, None)]


def test_audit_of_one_changed_bus(spark):
    before = frame(spark, "buses", [dict(bus_id=99999, brand="A", license_plate="P", capacity=None)])
    after = frame(spark, "buses", [dict(bus_id=99999, brand="B", license_plate="P", capacity=None)])
    cols = ["brand", "model", "license_plate", "capacity"]
    net = ops.audit_changes(before, after, "bus_id", cols, "buses", F.lit(dt.datetime(2018, 1, 1)),
                            F.lit("u"), as_text)
    assert net.count() == 4 and {r.audit_type for r in net.collect()} == {"U"}
    literal = ops.audit_changes(before, after, "bus_id", cols, "buses",
                                F.lit(dt.datetime(2018, 1, 1)), F.lit("u"), as_text,
                                mode="literal", touched=after.select("bus_id"))
    kinds = sorted(r.audit_type for r in literal.collect())
    assert kinds == ["D"] * 4 + ["I"] * 4 + ["U"] * 4
    assert sorted(r.audit_id for r in literal.collect()) == list(range(1, 13))


def test_literal_audit_skips_changes_to_or_from_null(spark):
    before = frame(spark, "buses", [dict(bus_id=1, brand="A", license_plate="P", capacity=None)])
    after = frame(spark, "buses", [dict(bus_id=1, brand="A", license_plate="P", capacity=40)])
    cols = ["brand", "capacity"]
    literal = ops.audit_changes(before, after, "bus_id", cols, "buses",
                                F.lit(dt.datetime(2018, 1, 1)), F.lit("u"), as_text,
                                mode="literal", touched=after.select("bus_id"))
    assert sorted(r.audit_type for r in literal.collect()) == ["D", "D", "I", "I"]
    net = ops.audit_changes(before, after, "bus_id", cols, "buses",
                            F.lit(dt.datetime(2018, 1, 1)), F.lit("u"), as_text)
    assert net.count() == 2


def test_cascade_restrict_and_set_null(spark):
    t = tables(spark,
               customers=[dict(customer_id=i, first_name="A", last_name="B", email=str(i),
                               registration_date=D(2005 + i, 1, 1), city_state_id=1)
                          for i in (1, 2, 10)],
               tickets=[ticket(1, 1, customer_id=1), ticket(2, 1, customer_id=2),
                        ticket(3, 1, customer_id=None), ticket(3, 1, customer_id=None)])
    summary = {r.table_name: (r.rows_before, r.rows_deleted, r.rows_after)
               for r in changes.delete_customers_cascade(t, write=False).collect()}
    assert summary == {"customers": (3, 2, 1), "tickets": (3, 2, 1)}
    routes = frame(spark, "routes", [dict(route_id=1, weekday_id=None), dict(route_id=2, weekday_id=1)])
    trips = _trips(spark, [dict(trip_id=5, route_id=1), dict(trip_id=6, route_id=None)])
    out = ops.restrict_delete(routes, "route_id", routes.where("weekday_id is null"), trips,
                              "trip_id", "route_id")
    assert [(r.route_id, r.trip_id) for r in out.violations.collect()] == [(1, 5)]
    assert out.next_state.count() == 2
    free = ops.restrict_delete(routes, "route_id", routes.where("route_id = 2"), trips,
                               "trip_id", "route_id")
    assert [r.route_id for r in free.next_state.collect()] == [1]
    cleared = ops.delete_set_null(trips, "route_id",
                                  spark.createDataFrame([(1,)], "route_id long"))
    assert {r.trip_id: r.route_id for r in cleared.collect()} == {5: None, 6: None}


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, None)], "ticket_id long, discount_id long")
    out = changes.ticket_inserts_with_defaults(batch, "2018-02-01").collect()[0]
    assert out.purchase_date == D(2018, 2, 1) and out.discount_id is None


def test_replaying_the_net_audit_gives_the_state_after(spark, sf_small):
    from farebox.sources.tables import Tables

    t = Tables(spark, sf_small)
    log = changes.audit_ticket_changes(t, write=False)
    before = changes.unique_tickets(t.tickets)
    after = changes.merged_tickets(t)
    text = {c: as_text(before, c) for c in TICKET_VALUE_COLUMNS}
    # Rebuild "after" from "before" and the log, all values as text.
    as_rows = lambda df: {(str(r[0]),) + tuple(r[1:]) for r in
                          df.select(F.col("ticket_id").cast("string"),
                                    *[text[c].alias(c) for c in TICKET_VALUE_COLUMNS]).collect()}
    state = {r[0]: r for r in as_rows(before)}
    by_key: dict = {}
    for r in log.collect():
        by_key.setdefault((r.key_value, r.audit_type), {})[r.column_name] = r.new_value
    for (key, kind), values in by_key.items():
        if kind == "D":
            state.pop(key, None)
        else:
            state[key] = (key,) + tuple(values[c] for c in TICKET_VALUE_COLUMNS)
    assert set(state.values()) == as_rows(after)
    ids = [r.audit_id for r in log.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def _schema_tables(spark):
    # A small made-up booking schema: customers own tickets, tickets own
    # payments, exchanges restrict deleting tickets, cancellations clear theirs.
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    tickets = spark.createDataFrame([(10, 1), (11, 1), (20, 2)], "ticket_id long, customer_id long")
    payments = spark.createDataFrame([(100, 10), (101, 20)], "payment_id long, ticket_id long")
    exchanges = spark.createDataFrame([(7, 20, 11)],
                                      "exchange_id long, old_ticket_id long, new_ticket_id long")
    cancels = spark.createDataFrame([(5, 10, None), (6, 11, 3)],
                                    "cancellation_id long, ticket_id long, trip_id long")
    tables = {"customers": customers, "tickets": tickets, "payments": payments,
              "exchanges": exchanges, "cancellations": cancels}
    keys = {"customers": "customer_id", "tickets": "ticket_id", "payments": "payment_id",
            "exchanges": "exchange_id", "cancellations": "cancellation_id"}
    edges = [ops.Edge("customers", "customer_id", "tickets", "customer_id"),
             ops.Edge("tickets", "ticket_id", "payments", "ticket_id"),
             ops.Edge("tickets", "ticket_id", "exchanges", "old_ticket_id", "restrict"),
             ops.Edge("tickets", "ticket_id", "exchanges", "new_ticket_id", "restrict"),
             ops.Edge("tickets", "ticket_id", "cancellations", "ticket_id", "set_null")]
    return tables, keys, edges


def test_cascade_through_levels_with_restrict_and_set_null(spark):
    tables, keys, edges = _schema_tables(spark)
    roots = {"customers": tables["customers"].where("customer_id = 1")}
    refused = ops.delete_with_references(tables, keys, roots, edges)
    assert [(r.child_table, r.child_key) for r in refused.blocking.collect()] == [("exchanges", "7")]
    assert refused.next_tables["tickets"].count() == 3
    free_tables = dict(tables, exchanges=tables["exchanges"].limit(0))
    done = ops.delete_with_references(free_tables, keys, roots, edges)
    assert done.blocking.count() == 0
    assert sorted(r.ticket_id for r in done.next_tables["tickets"].collect()) == [20]
    assert sorted(r.payment_id for r in done.next_tables["payments"].collect()) == [101]
    cancels = {r.cancellation_id: (r.ticket_id, r.trip_id)
               for r in done.next_tables["cancellations"].collect()}
    assert cancels == {5: (None, None), 6: (None, 3)}
    # A cancellation needs a trip or a ticket: clearing the only reference breaks it.
    broken = done.next_tables["cancellations"].where("ticket_id IS NULL AND trip_id IS NULL")
    assert [r.cancellation_id for r in broken.collect()] == [5]


def test_guard_jobs_write_only_accepted_batches(spark, odd_dir):
    import tempfile

    from farebox.sources.store import runs
    from farebox.sources.tables import Tables

    out = tempfile.mkdtemp(prefix="farebox-guard-")
    t = Tables(spark, odd_dir)
    assert changes.guard_trip_year_range(t, out_dir=out).count() > 0
    assert runs(spark, out, "trips_guarded") == []
    good = t.with_table("trips", t.trips.where("year(date) BETWEEN 2016 AND 2017"))
    assert changes.guard_trip_year_range(good, out_dir=out).count() == 0
    written = runs(spark, out, "trips_guarded")
    assert len(written) == 1 and spark.read.parquet(written[0]).count() == good.trips.count()


def test_audit_date_does_not_depend_on_the_session_time_zone(spark, sf_small):
    from farebox.sources.tables import Tables

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = changes.audit_ticket_changes(Tables(spark, sf_small), write=False).first()
            assert row.audit_date == dt.datetime(2018, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_price_attempts_count_against_the_price_at_that_moment(spark):
    """A ticket deleted and inserted again has the new price from then on."""
    at = lambda minute: dt.datetime(2018, 1, 1, 10, minute)
    change = lambda n, op, price: dict(ticket(1, 1, final_price=M(price)), change_id=n, op=op,
                                       changed_at=at(n), username="ann")
    t = tables(spark, tickets=[ticket(1, 1)], ticket_changes=[
        change(1, "U", "12.00"), change(2, "D", "10.00"), change(3, "I", "20.00"),
        change(4, "U", "20.00"), change(5, "U", "10.00")])
    assert sorted(r["change_id"] for r in changes.price_attempts_in_order(t).collect()) == [1, 5]
    assert [tuple(r) for r in changes.price_guard_notices(t).collect()] == [
        ("ann", 3, 2, "2 rows not updated in final_price column due to trigger.")]


def test_renumbered_tickets_stay_distinct(spark, odd_dir):
    from farebox.session import output_root
    from farebox.sources.store import read_current

    judged = changes.restrict_ticket_renumbering(spark, odd_dir)
    after = read_current(spark, output_root(spark), "tickets_renumbered")
    assert after.count() == after.select("ticket_id").distinct().count() == judged.count()
    assert after.join(judged.where("refused"), "ticket_id").count() == judged.where("refused").count()
    assert after.join(judged.where("not refused"), "ticket_id").count() == 0


def test_year_guard_on_an_update_batch(spark):
    trips = spark.sql("select * from values (1, date'2016-05-01', 7), (2, date'2017-05-01', 8) as t(trip_id, date, bus_id)")
    fine = spark.sql("select 1 as trip_id, date'2016-06-01' as date")
    late = fine.union(spark.sql("select 2, date'2018-01-01'"))
    updated = ops.guard_year_range(trips, fine, "trip_id", "date", 2016, 2017, mode="update").next_state
    assert sorted((r[0], str(r[1]), r[2]) for r in updated.collect()) == [(1, "2016-06-01", 7), (2, "2017-05-01", 8)]
    refused = ops.guard_year_range(trips, late, "trip_id", "date", 2016, 2017, mode="update")
    assert sorted(refused.next_state.collect()) == sorted(trips.collect()) and refused.violations.count() == 1


def test_trips_move_to_their_weekday_unless_their_month_is_refused(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    moves = {(r["trip_id"], r["new_date"]) for r in changes.realign_trip_weekdays(t, out_dir=str(tmp_path)).where(
        "applied").collect()}
    after = read_current(spark, str(tmp_path), "trips_realigned")
    changed = after.exceptAll(t.trips).select("trip_id", "date").collect()
    assert after.count() == t.trips.count() and moves and {tuple(r) for r in changed} == moves
