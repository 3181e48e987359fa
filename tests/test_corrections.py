"""Corrections through several tables, on rows with known answers."""

from __future__ import annotations

import datetime as dt

from farebox.plans import corrections
from farebox.sources.store import read_current
from tests.frames import D, M, tables, ticket


def _booked(spark, payments=(), refunds=(), cancellations=(), **rows):
    """Tables with payments, refunds and cancellations made up for the test."""
    return (tables(spark, **rows)
            .with_table("payments", spark.createDataFrame(list(payments), "payment_id long, ticket_id long"))
            .with_table("refunds", spark.createDataFrame(
                list(refunds), "refund_id long, payment_id long, ticket_id long"))
            .with_table("cancellations", spark.createDataFrame(
                list(cancellations), "cancellation_id long, trip_id long, ticket_id long, customer_id long")))


def _ids(spark, folder, table, *columns):
    return sorted(map(tuple, read_current(spark, str(folder), table).select(*columns).collect()), key=str)


def test_old_trips_go_with_their_bookings_unless_other_rows_need_a_ticket(spark, tmp_path):
    days = {1: D(2016, 1, 1), 2: D(2016, 1, 2), 3: D(2016, 1, 3), 4: D(2016, 8, 1), 5: D(2016, 2, 1), 6: None}
    t = _booked(
        spark, trips=[dict(trip_id=i, date=d) for i, d in days.items()],
        tickets=[ticket(10, 1), ticket(10, 1), ticket(20, 2), ticket(30, 3), ticket(40, 4)],
        payments=[(100, 10), (101, 10), (200, 20), (300, 30), (400, 40)],
        # The refund of payment 200 names ticket 30 of another trip, so trip 3 must stay and trip 2 may go.
        refunds=[(1, 100, 10), (2, 200, 30), (3, None, 40), (4, 101, None)],
        cancellations=[(1, 1, None, None), (2, 3, None, None), (3, None, None, None)])
    found = {r.trip_id: tuple(r)[1:] for r in corrections.purge_old_trips(t, out_dir=str(tmp_path)).collect()}
    assert found == {1: (False, 1, 2, 2, 1), 2: (False, 1, 1, 1, 0), 3: (True, 0, 0, 0, 0), 5: (False, 0, 0, 0, 0)}
    assert _ids(spark, tmp_path, "purged_trips", "trip_id") == [(3,), (4,), (6,)]
    assert _ids(spark, tmp_path, "purged_tickets", "ticket_id") == [(30,), (40,)]
    assert _ids(spark, tmp_path, "purged_payments", "payment_id") == [(300,), (400,)]
    assert _ids(spark, tmp_path, "purged_refunds", "refund_id") == [(3,)]
    assert _ids(spark, tmp_path, "purged_cancellations", "cancellation_id", "trip_id") == [(1, None), (2, 3), (3, None)]


def test_a_cancelled_ticket_keeps_its_trip(spark, tmp_path):
    t = _booked(spark, trips=[dict(trip_id=1, date=D(2016, 1, 1))], tickets=[ticket(10, 1)],
                cancellations=[(1, None, 10, None)])
    assert [tuple(r) for r in corrections.purge_old_trips(t, out_dir=str(tmp_path)).collect()] == [(1, True, 0, 0, 0, 0)]
    assert _ids(spark, tmp_path, "purged_tickets", "ticket_id") == [(10,)]


def test_accounts_of_one_person_become_the_oldest(spark, tmp_path):
    people = [(1, "a@x.org", None), (2, " A@x.org", "555-123-4567"), (3, "c@x.org", "(555) 1234567"), (4, "d@x.org", None)]
    t = _booked(spark, customers=[dict(customer_id=i, email=e, phone1=p) for i, e, p in people],
                tickets=[ticket(10, 1, customer_id=3), ticket(10, 1, customer_id=3), ticket(11, 1, customer_id=4),
                         ticket(12, 1)],
                cancellations=[(1, None, None, 2), (2, None, None, None)])
    found = sorted(map(tuple, corrections.merge_duplicate_customers(t, out_dir=str(tmp_path)).collect()))
    assert found == [(2, 1, 0, 1), (3, 1, 1, 0)]
    assert _ids(spark, tmp_path, "merged_customers", "customer_id") == [(1,), (4,)]
    assert _ids(spark, tmp_path, "merged_tickets", "ticket_id", "customer_id") == [(10, 1), (10, 1), (11, 4), (12, None)]
    assert _ids(spark, tmp_path, "merged_cancellations", "cancellation_id", "customer_id") == [(1, 1), (2, None)]


def test_only_altered_months_are_restated(spark, tmp_path):
    def change(number, op, ticket_id, trip_id, **kw):
        return dict(ticket(ticket_id, trip_id, **kw), change_id=number, op=op, username="u",
                    changed_at=dt.datetime(2017, 1, 1, 0, number))

    t = tables(
        spark, trips=[dict(trip_id=1, date=D(2016, 1, 9), route_id=7), dict(trip_id=2, date=D(2016, 2, 9), route_id=7),
                      dict(trip_id=3, date=D(2016, 3, 9), route_id=7), dict(trip_id=4, date=D(2016, 4, 9), route_id=7)],
        tickets=[ticket(10, 1), ticket(11, 2), ticket(12, 3), ticket(13, 3, final_price=None)],
        ticket_changes=[change(1, "U", 10, 1, cabin_type_id=2),  # no month changes
                        change(2, "D", 12, 3),  # leaves only a ticket without a price
                        change(3, "I", 14, 4, final_price=M("5.00"))])
    found = sorted(map(tuple, corrections.restate_monthly_revenue(t, out_dir=str(tmp_path)).collect()))
    assert found == [(7, D(2016, 3, 1), 2, 1, M("10.00"), None), (7, D(2016, 4, 1), 0, 1, None, M("5.00"))]
    assert len(_ids(spark, tmp_path, "route_revenue_restated", "month")) == 4
