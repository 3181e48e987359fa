"""Sales, occupancy, punctuality and customer reports.

Each report has the constants of the company's standard report as defaults
and accepts other values.  Joins are inner unless a report says otherwise,
so a ticket whose trip, route, bus or other parent is missing drops out.
Ties that the business question leaves open are broken by the key, so the
output is repeatable.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.dates import (
    WEEKDAY_NAMES, WEEKEND_NAMES, hour_of, in_date_range, in_months,
    is_calendar_weekend, minute_boundaries, month_name, week_of_year_sunday)
from farebox.operators.dedup import unique_tickets
from farebox.operators.topk import top_k, top_k_per_group
from farebox.plans.common import (count_if, dec, missed, ratio, route_days,
                                  tickets_per_trip)
from farebox.sources.tables import as_tables

DISCOUNT_SCALE = Decimal(100)


def trips_in_occupancy_band(source, base_dir=None, *, years=(2016, 2017),
                            lo=Decimal("0.25"), hi=Decimal("0.75")) -> DataFrame:
    """Trips whose sold tickets lie between ``lo`` and ``hi`` times their bus capacity."""
    t = as_tables(source, base_dir)
    trips = t.trips.where(in_months("date", years)).select("trip_id", "bus_id")
    q = F.col("quantity")
    cap = F.col("capacity")
    return (tickets_per_trip(t, on_trips=trips).withColumnRenamed("n", "quantity")
            .join(trips, "trip_id")
            .join(t.buses.select("bus_id", "capacity"), "bus_id")
            .where((q >= cap * dec(lo)) & (q <= cap * dec(hi)))
            .select("trip_id", "capacity", "quantity")
            .orderBy(F.desc("quantity"), "trip_id"))


def top_trips_by_revenue(source, base_dir=None, *, year=2016, months=(1, 2, 3),
                         k=10) -> DataFrame:
    """The k trips with most ticket revenue on calendar Monday-Friday dates."""
    t = as_tables(source, base_dir)
    trips = (t.trips.where(in_months("date", year, months) & ~is_calendar_weekend("date"))
             .select("trip_id"))
    per_trip = tickets_per_trip(t, revenue=True, on_trips=trips).join(trips, "trip_id")
    return top_k(per_trip.select(F.col("revenue").alias("max_revenue"), "trip_id"), k,
                 [F.desc_nulls_last("max_revenue"), F.asc("trip_id")])


def route_revenue_tails(source, base_dir=None, *, year=2017, lo=0.1, hi=0.9) -> DataFrame:
    """Routes in the top and bottom tails of a year's ticket revenue by percent rank."""
    t = as_tables(source, base_dir)
    per_trip = tickets_per_trip(t, where=in_months("purchase_date", year), revenue=True)
    per_route = (per_trip.join(t.trips.select("trip_id", "route_id"), "trip_id")
                 .join(t.routes.select("route_id"), "route_id")
                 .groupBy("route_id").agg(F.sum("revenue").cast("decimal(20,2)").alias("total_revenue")))
    # One row per route: the unpartitioned window sees at most the route count.
    ranked = per_route.withColumn(
        "pr", F.percent_rank().over(Window.orderBy(F.asc_nulls_first("total_revenue"))))
    category = (F.when(F.col("pr") >= hi, "Top 10%")
                 .when(F.col("pr") <= lo, "Bottom 10%"))
    return (ranked.withColumn("revenue_category", category)
            .where(F.col("revenue_category").isNotNull())
            .select("route_id", "total_revenue", "revenue_category"))


def age_discount_total(source, base_dir=None, *, year=2017, under=23, over=65) -> DataFrame:
    """Discount given in a year to registered buyers younger than ``under`` or older than ``over``."""
    t = as_tables(source, base_dir)
    # Pre-aggregate per (customer, discount, year) so the hot corporate account
    # reaches the customer join as a handful of rows.
    per_customer = (unique_tickets(t.tickets, "customer_id", "discount_id", "purchase_date",
                                   "final_price",
                                   where=in_months("purchase_date", year)
                                   & F.col("customer_id").isNotNull()
                                   & F.col("discount_id").isNotNull())
                    .groupBy("customer_id", "discount_id",
                             F.year("purchase_date").alias("purchase_year"))
                    .agg(F.count("*").alias("n"), F.sum("final_price").alias("price_sum")))
    customers = t.customers.select("customer_id", "birth_date")
    age = F.col("purchase_year") - F.year("birth_date")
    kept = (per_customer.join(customers, "customer_id")
            .where((age < under) | (age > over))
            .join(t.discounts.select("discount_id", "percentage"), "discount_id"))
    return kept.agg(
        (F.sum(F.col("price_sum") * F.col("percentage")) / DISCOUNT_SCALE)
        .cast("decimal(38,6)").alias("total_discounted_amount"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tickets_with_discount"))


def monthly_registered_ratio(source, base_dir=None, *, year=2017, after=39600) -> DataFrame:
    """Per month, registered / guest tickets on weekend-route trips that left after ``after``."""
    t = as_tables(source, base_dir)
    trips = (t.trips.where(in_months("date", year) & (F.col("start_time_actual") > after))
             .select("trip_id", "date", "route_id")
             .join(route_days(t, names=WEEKEND_NAMES).select("route_id"), "route_id"))
    sold = unique_tickets(t.tickets.join(trips, "trip_id"), "date", F.col("customer_id").isNotNull().alias("registered"))
    per_month = (sold.groupBy(F.month("date").alias("MonthNumber"))
                 .agg(count_if(F.col("registered")).alias("reg"), count_if(~F.col("registered")).alias("guest"),
                      F.first("date").alias("d")))
    return (per_month.select(month_name("d").alias("Month"),
                             F.col("MonthNumber").cast("int").alias("MonthNumber"),
                             ratio("reg", "guest").alias("Ratio_Registered_To_NonRegistered"))
            .orderBy("MonthNumber"))


def busiest_route_per_weekday(source, base_dir=None, *, year=2016, months=(6, 7, 8),
                              start=50400, end=72000) -> DataFrame:
    """Per weekday route day, the route selling most tickets on afternoon departures."""
    t = as_tables(source, base_dir)
    trips = (t.trips.where(in_months("date", year, months)
                           & F.col("start_time_actual").between(start, end))
             .select("trip_id", "route_id")
             .join(route_days(t, names=WEEKDAY_NAMES), "route_id"))
    per_route = (unique_tickets(t.tickets.join(trips, "trip_id"), "route_id", "weekday_name")
                 .groupBy("route_id", "weekday_name").agg(F.count("*").alias("tickets_sold")))
    best = top_k_per_group(per_route, ["weekday_name"],
                           [F.desc("tickets_sold"), F.asc("route_id")])
    return best.select("route_id", "weekday_name", "tickets_sold").orderBy("weekday_name")


def best_departure_per_weekday(source, base_dir=None, *, origin=1,
                               weekday_ids=(1, 2, 3, 4, 5)) -> DataFrame:
    """Per weekday, the scheduled departure time earning most revenue on routes from ``origin``."""
    t = as_tables(source, base_dir)
    routes = (t.routes.where((F.col("city_state_id_origin") == origin)
                             & F.col("weekday_id").isin(list(weekday_ids)))
              .select("route_id", "weekday_id", "scheduled_start_time")
              .join(t.weekdays.select("weekday_id", F.col("name").alias("weekday_name")),
                    "weekday_id"))
    trips = t.trips.select("trip_id", "route_id").join(routes, "route_id")
    slot = ["weekday_id", "weekday_name", "scheduled_start_time"]
    per_slot = (unique_tickets(t.tickets.join(trips, "trip_id"), *slot, "final_price")
                .groupBy(*slot).agg(F.sum("final_price").cast("decimal(20,2)").alias("Generated_Revenue")))
    best = top_k_per_group(per_slot, ["weekday_id"],
                           [F.desc_nulls_last("Generated_Revenue"),
                            F.asc("scheduled_start_time")])
    return (best.orderBy("weekday_id")
            .select("weekday_name", "scheduled_start_time", "Generated_Revenue"))


def underfilled_trips(source, base_dir=None, *, years=(2016, 2017),
                      share=Decimal("0.10")) -> DataFrame:
    """Trips that sold fewer tickets than ``share`` of capacity rounded up, empty trips included."""
    t = as_tables(source, base_dir)
    trips = (t.trips.where(in_months("date", years)).select("trip_id", "date", "bus_id")
             .join(t.buses.select("bus_id", "capacity"), "bus_id"))
    sold = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    minimum = F.ceil(F.col("capacity") * dec(share)).cast("int")
    return (trips.join(tickets_per_trip(t, on_trips=trips), "trip_id", "left")
            .select("trip_id", "date", "bus_id", sold.alias("tickets_sold"), "capacity",
                    minimum.alias("minimum_required_passengers"))
            .where(F.col("tickets_sold") < F.col("minimum_required_passengers")))


def weekend_load_by_week(source, base_dir=None, *, year=2016, lo=0.10, hi=0.30) -> DataFrame:
    """Weeks whose calendar-weekend trips filled between ``lo`` and ``hi`` of their seats."""
    t = as_tables(source, base_dir)
    trips = (t.trips.where(in_months("date", year) & is_calendar_weekend("date"))
             .select("trip_id", "date", "bus_id")
             .join(t.buses.select("bus_id", "capacity"), "bus_id"))
    per_week = (tickets_per_trip(t, on_trips=trips).join(trips, "trip_id")
                .groupBy(week_of_year_sunday("date").alias("week_number"))
                .agg(F.sum("n").alias("tickets"), F.sum("capacity").alias("seats")))
    load = ratio("tickets", "seats")
    return (per_week.select("week_number", load.alias("load_ratio"))
            .where(F.col("load_ratio").between(lo, hi))
            .orderBy("week_number"))


def _with_employee(per_employee: DataFrame, t) -> DataFrame:
    return per_employee.join(
        t.employees.select("employee_id", "first_name", "last_name"), "employee_id")


def top_sellers_full_fare(source, base_dir=None, *, start="2017-10-01", end="2017-12-31",
                          k=5) -> DataFrame:
    """The k employees who sold most undiscounted tickets between two purchase dates."""
    t = as_tables(source, base_dir)
    per_employee = (unique_tickets(t.tickets, "employee_id",
                                   where=F.col("discount_id").isNull()
                                   & in_date_range("purchase_date", start, end))
                    .groupBy("employee_id").agg(F.count("*").alias("TicketsSold")))
    ranked = _with_employee(per_employee, t)
    return top_k(ranked, k, [F.desc("TicketsSold"), F.asc("employee_id")]).select(
        "employee_id", "first_name", "last_name", "TicketsSold")


def top_sellers_discount_revenue(source, base_dir=None, *, year=2017, k=5) -> DataFrame:
    """The k employees with most revenue from discounted tickets on weekday routes."""
    t = as_tables(source, base_dir)
    per_trip = (unique_tickets(t.tickets, "trip_id", "employee_id", "final_price",
                               where=F.col("discount_id").isNotNull()
                               & in_months("purchase_date", year))
                .groupBy("trip_id", "employee_id")
                .agg(F.sum("final_price").alias("revenue")))
    weekday_trips = (t.trips.select("trip_id", "route_id")
                     .join(route_days(t, names=WEEKEND_NAMES, exclude=True)
                           .select("route_id"), "route_id"))
    per_employee = (per_trip.join(weekday_trips, "trip_id")
                    .groupBy("employee_id").agg(F.sum("revenue").cast("decimal(20,2)").alias("TotalRevenue")))
    return top_k(_with_employee(per_employee, t), k,
                 [F.desc_nulls_last("TotalRevenue"), F.asc("employee_id")]).select(
        "employee_id", "first_name", "last_name", "TotalRevenue")


def top_cabin_type(source, base_dir=None, *, year=2017, months=(1, 2, 3), k=1) -> DataFrame:
    """The cabin type with most full-fare tickets bought by registered customers."""
    t = as_tables(source, base_dir)
    per_cabin = (unique_tickets(t.tickets, "cabin_type_id",
                                where=F.col("customer_id").isNotNull()
                                & F.col("discount_id").isNull()
                                & in_months("purchase_date", year, months))
                 .groupBy("cabin_type_id").agg(F.count("*").alias("n"))
                 .join(t.cabin_types.select("cabin_type_id", F.col("name").alias("cabin_type")),
                       "cabin_type_id")
                 .groupBy("cabin_type").agg(F.sum("n").alias("tickets_sold")))
    return top_k(per_cabin, k, [F.desc("tickets_sold"), F.asc("cabin_type")])


def top_guest_location_per_weekday(source, base_dir=None, *, start="2016-01-01",
                                   end="2016-06-30",
                                   weekday_ids=(1, 2, 3, 4, 5)) -> DataFrame:
    """Per weekday route day, the sales location name selling most guest tickets."""
    t = as_tables(source, base_dir)
    per_trip = tickets_per_trip(t, where=F.col("customer_id").isNull()
                                & in_date_range("purchase_date", start, end),
                                by=("purchase_location_id",))
    trips = (t.trips.select("trip_id", "route_id")
             .join(route_days(t, ids=weekday_ids), "route_id"))
    locations = t.locations.select(F.col("location_id").alias("purchase_location_id"),
                                   F.col("name").alias("purchase_location"))
    per_name = (per_trip.join(trips, "trip_id").join(locations, "purchase_location_id")
                .groupBy("weekday_id", "weekday_name", "purchase_location")
                .agg(F.sum("n").alias("total_tickets")))
    best = top_k_per_group(per_name, ["weekday_id"],
                           [F.desc("total_tickets"), F.asc("purchase_location")])
    return best.select("weekday_id", "weekday_name", "purchase_location",
                       "total_tickets").orderBy("weekday_id")


def registered_majority_trips(source, base_dir=None, *, year=2017,
                              months=(7, 8, 9, 10, 11, 12)) -> DataFrame:
    """Trips carrying more registered than guest tickets."""
    t = as_tables(source, base_dir)
    trips = t.trips.where(in_months("date", year, months)).select("trip_id")
    per_trip = (unique_tickets(t.tickets, "trip_id",
                               F.col("customer_id").isNotNull().alias("registered"),
                               on_trips=trips)
                .groupBy("trip_id")
                .agg(count_if(F.col("registered")).alias("registered_count"),
                     count_if(~F.col("registered")).alias("non_registered_count")))
    return (per_trip.join(trips, "trip_id")
            .where(F.col("registered_count") > F.col("non_registered_count"))
            .select("trip_id", "registered_count", "non_registered_count"))


def top_location_types(source, base_dir=None, *, years=(2016, 2017), months=(1, 2),
                       k=3) -> DataFrame:
    """The k location types selling most tickets to existing customers."""
    t = as_tables(source, base_dir)
    per_customer = (unique_tickets(t.tickets, "customer_id", "purchase_location_id",
                                   where=F.col("customer_id").isNotNull()
                                   & in_months("purchase_date", years, months))
                    .groupBy("customer_id", "purchase_location_id")
                    .agg(F.count("*").alias("n")))
    existing = per_customer.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    locations = t.locations.select(F.col("location_id").alias("purchase_location_id"),
                                   "location_type_id")
    per_type = (existing.join(locations, "purchase_location_id")
                .groupBy("location_type_id").agg(F.sum("n").alias("tickets_sold")))
    return top_k(per_type, k, [F.desc("tickets_sold"), F.asc("location_type_id")])


def peak_guest_hour_per_weekday(source, base_dir=None, *, year=2017, after=39600) -> DataFrame:
    """Per weekday route day, the departure hour after ``after`` with most guest tickets."""
    t = as_tables(source, base_dir)
    trips = (t.trips.where(in_months("date", year) & (F.col("start_time_actual") > after))
             .select("trip_id", "route_id", hour_of("start_time_actual").alias("DepartureHour"))
             .join(route_days(t, names=WEEKEND_NAMES, exclude=True), "route_id"))
    per_hour = (tickets_per_trip(t, where=F.col("customer_id").isNull(), on_trips=trips)
                .join(trips, "trip_id")
                .groupBy(F.col("weekday_name").alias("WeekdayName"), "DepartureHour")
                .agg(F.sum("n").alias("TicketsSold")))
    best = top_k_per_group(per_hour, ["WeekdayName"],
                           [F.desc("TicketsSold"), F.asc("DepartureHour")])
    return best.select("WeekdayName", "DepartureHour", "TicketsSold").orderBy("WeekdayName")


def top_guest_discounts(source, base_dir=None, *, year=2017, months=(2, 4, 6, 8, 10, 12),
                        k=2) -> DataFrame:
    """The k discounts used most by buyers without a matching customer record."""
    t = as_tables(source, base_dir)
    per_buyer = (unique_tickets(t.tickets, "customer_id", "discount_id", "final_price",
                                where=F.col("discount_id").isNotNull()
                                & in_months("purchase_date", year, months))
                 .groupBy("customer_id", "discount_id")
                 .agg(F.count("*").alias("n"), F.sum("final_price").alias("price_sum")))
    # Guest rows bypass the customer join: NULL keys would all land in one task.
    guests = per_buyer.where(F.col("customer_id").isNull())
    unknown = (per_buyer.where(F.col("customer_id").isNotNull())
               .join(t.customers.select("customer_id"), "customer_id", "left_anti"))
    per_discount = (guests.unionByName(unknown)
                    .join(t.discounts.select("discount_id", F.col("name").alias("discount_name"),
                                             "percentage"), "discount_id")
                    .groupBy("discount_id", "discount_name")
                    .agg(F.sum("n").alias("discount_count"),
                         (F.sum(F.col("price_sum") * F.col("percentage")) / DISCOUNT_SCALE)
                         .cast("decimal(38,6)").alias("total_discount")))
    return top_k(per_discount, k, [F.desc("discount_count"), F.asc("discount_id")])


def missed_by_purchase_hour(source, base_dir=None) -> DataFrame:
    """Missed guest tickets per hour of purchase, over all dates."""
    t = as_tables(source, base_dir)
    guests = unique_tickets(t.tickets, "purchase_time",
                            where=F.col("customer_id").isNull() & missed())
    return (guests.groupBy(hour_of("purchase_time").alias("purchase_hour"))
            .agg(F.count("*").alias("missed_tickets_count"))
            .orderBy(F.desc("missed_tickets_count"), "purchase_hour"))


def top_customers(source, base_dir=None, *, year=2016, months=(1, 2, 3, 4), after=39600,
                  k=3) -> DataFrame:
    """The k customers who boarded most tickets on trips leaving after ``after``."""
    t = as_tables(source, base_dir)
    trips = t.trips.where(F.col("start_time_actual") > after).select("trip_id")
    per_trip = (unique_tickets(t.tickets, "trip_id", "customer_id", "final_price",
                               where=F.col("customer_id").isNotNull()
                               & in_months("boarding_date", year, months), on_trips=trips)
                .groupBy("trip_id", "customer_id")
                .agg(F.count("*").alias("n"), F.sum("final_price").alias("revenue")))
    per_customer = (per_trip.join(trips, "trip_id").groupBy("customer_id")
                    .agg(F.sum("n").alias("tickets_bought"),
                         F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"))
                    .join(t.customers.select("customer_id", "first_name", "last_name"),
                          "customer_id"))
    return top_k(per_customer, k, [F.desc("tickets_bought"), F.asc("customer_id")]).select(
        "customer_id", "first_name", "last_name", "tickets_bought", "total_revenue")


def most_delayed_routes(source, base_dir=None, *, year=2017, k=3) -> DataFrame:
    """The k weekend routes with most delayed departure minutes in a year."""
    t = as_tables(source, base_dir)
    routes = (t.routes.select("route_id", "weekday_id", "scheduled_start_time")
              .join(t.weekdays.where(F.col("name").isin(list(WEEKEND_NAMES)))
                    .select("weekday_id"), "weekday_id"))
    delay = minute_boundaries("scheduled_start_time", "start_time_actual")
    per_route = (t.trips.where(in_months("date", year)).select("route_id", "start_time_actual")
                 .join(routes, "route_id")
                 .groupBy("route_id")
                 .agg(F.sum(F.coalesce(F.greatest(delay, F.lit(0)), F.lit(0)))
                      .cast("bigint").alias("TotalDelayedMinutes")))
    return top_k(per_route, k, [F.desc("TotalDelayedMinutes"), F.asc("route_id")])


def fewest_missed_routes(source, base_dir=None, *, year=2017, months=(1, 2, 3, 4, 5, 6),
                         k=3) -> DataFrame:
    """The k routes with fewest missed registered tickets; routes with none are not listed."""
    t = as_tables(source, base_dir)
    trips = (t.trips.where(in_months("date", year, months)).select("trip_id", "route_id")
             .join(t.routes.select("route_id"), "route_id"))
    per_trip = tickets_per_trip(t, where=F.col("customer_id").isNotNull() & missed(),
                                on_trips=trips)
    per_route = (per_trip.join(trips, "trip_id").groupBy("route_id")
                 .agg(F.sum("n").alias("missed_trips")))
    return top_k(per_route, k, [F.asc("missed_trips"), F.asc("route_id")])
