"""Buses and seats, against plain Python that takes passengers one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from farebox.plans import dispatch
from farebox.sources.store import read_current
from farebox.sources.tables import Tables
from tests.frames import D, tables, ticket


def one_by_one(t: Tables) -> dict[int, tuple]:
    """New trip of each ticket, by going through tickets and trips in order."""
    get = lambda name: [r.asDict() for r in t.table(name).distinct().collect()]
    cancelled = get("cancellations")
    off = {c["trip_id"] for c in cancelled if c["trip_id"] is not None and c["ticket_id"] is None}
    withdrawn = {c["ticket_id"] for c in cancelled}
    routes, buses = {r["route_id"]: r for r in get("routes")}, {b["bus_id"]: b["capacity"] or 0 for b in get("buses")}
    trips = {r["trip_id"]: r for r in get("trips")}
    tickets = {r["ticket_id"]: r["trip_id"] for r in get("tickets") if r["ticket_id"] not in withdrawn}
    held, between = defaultdict(int), defaultdict(list)
    for trip in tickets.values():
        held[trip] += 1
    cities = lambda trip: (r := routes.get(trip["route_id"])) and (r["city_state_id_origin"], r["city_state_id_destination"])
    for number, trip in trips.items():
        if cities(trip) and number not in off:
            between[cities(trip)].append((trip["date"], routes[trip["route_id"]]["scheduled_start_time"], number))
    found = {}
    for number in sorted((n for n, trip in tickets.items() if trip in off and trip in trips), key=lambda n: (trips[tickets[n]]["date"], n)):
        old = trips[tickets[number]]
        last = old["date"] + dt.timedelta(days=7)
        fits = (k for day, _, k in sorted(between[cities(old)]) if old["date"] < day <= last and held[k] < buses.get(trips[k]["bus_id"], 0))
        new = next(fits, None)
        held[new] += 1
        found[number] = (old["trip_id"], new)
    return found


@pytest.mark.parametrize("folder", ["odd_dir", "sf_mid"])
def test_passengers_are_rebooked_in_order(spark, folder, request, tmp_path):
    t = Tables(spark, request.getfixturevalue(folder))
    found = {r["ticket_id"]: (r["old_trip_id"], r["new_trip_id"]) for r in dispatch.rebook_cancelled_trips(t, out_dir=str(tmp_path)).collect()}
    assert found == one_by_one(t) and any(new for _, new in found.values())


def test_full_buses_pass_passengers_on(spark, tmp_path):
    days = {1: 1, 2: 2, 3: 3, 4: 4, 5: 9, 6: 2}
    t = tables(spark, trips=[dict(trip_id=i, date=D(2016, 1, d), route_id=1, bus_id=9 if i == 6 else 1) for i, d in days.items()],
               routes=[dict(route_id=1, city_state_id_origin=1, city_state_id_destination=2, scheduled_start_time=5)],
               buses=[dict(bus_id=1, capacity=2)],
               tickets=[ticket(i, 1) for i in (14, 11, 12, 13, 15, 11)] + [ticket(20, 2), ticket(21, 3), ticket(22, 3)])
    t = t.with_table("cancellations", spark.createDataFrame(
        [(1, None), (2, None), (3, 22), (None, 15), (None, None)], "trip_id long, ticket_id long"))
    found = {r["ticket_id"]: r["new_trip_id"] for r in dispatch.rebook_cancelled_trips(t, out_dir=str(tmp_path)).collect()}
    # Trip 3 has one seat since ticket 22 was withdrawn, and trip 5 is more than a week after trip 1.
    assert found == {k: new for k, (_, new) in one_by_one(t).items()} == {11: 3, 12: 4, 13: 4, 14: None, 20: 5}
    now = {r["ticket_id"]: r["trip_id"] for r in read_current(spark, str(tmp_path), "tickets_rebooked").collect()}
    assert now == {11: 3, 12: 4, 13: 4, 14: 1, 15: 1, 20: 5, 21: 3, 22: 3}


def test_a_bus_may_leave_when_it_arrives(spark):
    times = {1: (10, 20), 2: (20, 30), 3: (15, 25), 4: (23, 2), 5: (5, 5)}
    hour = 3600
    t = tables(spark, routes=[dict(route_id=i, scheduled_start_time=a * hour // 2, scheduled_end_time=b * hour // 2) for i, (a, b) in times.items()],
               trips=[dict(trip_id=i, date=D(2016, 1, 1), route_id=i, bus_id=7) for i in (1, 2, 3, 4)] +
                     [dict(trip_id=5, date=D(2016, 1, 2), route_id=5, bus_id=7), dict(trip_id=6, date=D(2016, 1, 2), route_id=1, bus_id=8),
                      dict(trip_id=7, date=D(2016, 1, 2), route_id=1, bus_id=None)])
    assert {r["trip_id"]: r["conflicts"] for r in dispatch.bus_conflicts(t).collect()} == {1: 1, 2: 2, 3: 3, 4: 2}
