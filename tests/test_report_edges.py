"""Boundary cases of the reports, on tables built row by row."""

from __future__ import annotations

from farebox.plans import reports, views
from tests.frames import D, M, ticket, tables


def _trip(trip_id, date, bus_id=1, route_id=1, start=43200):
    return dict(trip_id=trip_id, date=date, route_id=route_id, bus_id=bus_id,
                start_time_actual=start)


def test_occupancy_band_keeps_both_ends(spark):
    trips = [_trip(i, D(2016, 3, 1)) for i in (1, 2, 3, 4)]
    sold = {1: 9, 2: 10, 3: 30, 4: 31}
    rows, tid = [], 0
    for trip, n in sold.items():
        for _ in range(n):
            tid += 1
            rows.append(ticket(tid, trip))
    rows.append(ticket(1, 1))  # a repeated delivery of ticket 1
    t = tables(spark, trips=trips, tickets=rows,
               buses=[dict(bus_id=1, license_plate="A", capacity=40)])
    got = [(r.trip_id, r.quantity) for r in reports.trips_in_occupancy_band(t).collect()]
    assert got == [(3, 30), (2, 10)]


def test_age_uses_calendar_years_and_empty_input_gives_one_row(spark):
    t = tables(spark,
               customers=[dict(customer_id=1, first_name="A", last_name="B", email="a",
                               registration_date=D(2010, 1, 1), city_state_id=1,
                               birth_date=D(1994, 12, 31))],
               discounts=[dict(discount_id=1, name="S", percentage=M("15.00"))],
               tickets=[ticket(1, 1, customer_id=1, discount_id=1,
                               purchase_date=D(2017, 1, 1))])
    row = reports.age_discount_total(t).collect()
    assert [(r.total_discounted_amount, r.tickets_with_discount) for r in row] == [(None, 0)]


def test_ratio_is_null_without_guests_and_eleven_oclock_is_excluded(spark):
    routes = [dict(route_id=1, weekday_id=6, scheduled_start_time=36000,
                   scheduled_end_time=40000, city_state_id_origin=1,
                   city_state_id_destination=2)]
    trips = [_trip(1, D(2017, 3, 4), start=39601), _trip(2, D(2017, 4, 1), start=39600)]
    t = tables(spark, routes=routes, trips=trips,
               tickets=[ticket(1, 1, customer_id=5), ticket(2, 2)])
    got = [(r.MonthNumber, r.Ratio_Registered_To_NonRegistered)
           for r in reports.monthly_registered_ratio(t).collect()]
    assert got == [(3, None)]


def test_afternoon_window_is_inclusive_at_twenty(spark):
    routes = [dict(route_id=r, weekday_id=1, scheduled_start_time=50000,
                   scheduled_end_time=60000, city_state_id_origin=1,
                   city_state_id_destination=2) for r in (1, 2)]
    trips = [_trip(1, D(2016, 7, 4), route_id=1, start=72000),
             _trip(2, D(2016, 7, 4), route_id=2, start=72001)]
    tk = [ticket(1, 1), ticket(2, 2), ticket(3, 2)]
    t = tables(spark, routes=routes, trips=trips, tickets=tk)
    got = [(r.route_id, r.tickets_sold) for r in reports.busiest_route_per_weekday(t).collect()]
    assert got == [(1, 1)]


def test_underfilled_includes_empty_trips(spark):
    trips = [_trip(i, D(2017, 5, 1)) for i in (1, 2, 3)]
    tk = [ticket(10 + i, 2) for i in range(4)] + [ticket(20 + i, 3) for i in range(5)]
    t = tables(spark, trips=trips, tickets=tk,
               buses=[dict(bus_id=1, license_plate="A", capacity=45)])
    got = sorted((r.trip_id, r.tickets_sold, r.minimum_required_passengers)
                 for r in reports.underfilled_trips(t).collect())
    assert got == [(1, 0, 5), (2, 4, 5)]


def test_week_numbers_start_on_sunday(spark):
    dates = [D(2016, 1, 2), D(2016, 1, 3), D(2016, 12, 31)]
    trips = [_trip(i, d) for i, d in enumerate(dates, 1)]
    tk = [ticket(i, i) for i in (1, 2, 3)]
    t = tables(spark, trips=trips, tickets=tk,
               buses=[dict(bus_id=1, license_plate="A", capacity=5)])
    got = [(r.week_number, r.load_ratio) for r in reports.weekend_load_by_week(t).collect()]
    assert got == [(1, 0.2), (2, 0.2), (53, 0.2)]


def test_orphan_customer_is_dropped_by_one_report_and_counted_by_another(spark):
    t = tables(spark,
               customers=[dict(customer_id=1, first_name="A", last_name="B", email="a",
                               registration_date=D(2010, 1, 1), city_state_id=1)],
               locations=[dict(location_id=1, name="Web", location_type_id=1)],
               discounts=[dict(discount_id=2, name="S", percentage=M("10.00"))],
               tickets=[ticket(1, 1, customer_id=99, discount_id=2,
                               purchase_date=D(2017, 2, 1))])
    assert reports.top_location_types(t).count() == 0
    got = reports.top_guest_discounts(t).collect()
    assert [(r.discount_id, r.discount_count, r.total_discount) for r in got] == \
        [(2, 1, M("1.000000"))]


def test_delay_counts_minute_boundaries_without_midnight_wrap(spark):
    routes = [dict(route_id=r, weekday_id=6, scheduled_start_time=s, scheduled_end_time=s + 60,
                   city_state_id_origin=1, city_state_id_destination=2)
              for r, s in ((1, 36059), (2, 85800), (3, 36000))]
    trips = [_trip(1, D(2017, 1, 7), route_id=1, start=36060),
             _trip(2, D(2017, 1, 7), route_id=2, start=600),
             _trip(3, D(2017, 1, 7), route_id=3, start=None)]
    t = tables(spark, routes=routes, trips=trips)
    got = {r.route_id: r.TotalDelayedMinutes for r in reports.most_delayed_routes(t).collect()}
    assert got == {1: 1, 2: 0, 3: 0}


def test_leap_day_birthday_counts_on_february_28(spark):
    t = tables(spark, customers=[dict(customer_id=1, first_name="A", last_name="B", email="a",
                                      registration_date=D(2010, 1, 1), city_state_id=1,
                                      birth_date=D(2000, 2, 29))])
    row = views.customer_ticket_summary(t, as_of="2001-02-28").collect()[0]
    assert (row.age, row.tickets_bought) == (1, 0)


def test_age_groups(spark):
    births = {1: D(1996, 5, 1), 2: D(1995, 5, 1), 3: D(1951, 5, 1), 4: D(1950, 5, 1), 5: None}
    customers = [dict(customer_id=i, first_name="A", last_name="B", email=str(i),
                      registration_date=D(2010, 1, 1), city_state_id=i, birth_date=b)
                 for i, b in births.items()]
    cities = [dict(city_state_id=i, name=f"C{i}") for i in births]
    t = tables(spark, customers=customers, cities_states=cities,
               trips=[_trip(1, D(2016, 6, 1))],
               tickets=[ticket(i, 1, customer_id=i) for i in births])
    got = sorted((r.name, r.age_group) for r in views.top_cities_by_age_group(t).collect())
    assert got == [("C1", "20 or younger"), ("C2", "21 to 35"), ("C3", "36 to 65"),
                   ("C4", "65 or older"), ("C5", "65 or older")]
