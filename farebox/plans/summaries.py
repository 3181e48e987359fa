"""Operational summaries over all dates: per route, trip, customer, employee and location.

These feed dashboards and planning (staffing, capacity, punctuality) and
complement the fixed-parameter reports.  Each one pre-aggregates tickets on
the key it joins by, so dimension joins see one row per trip or customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.dates import hour_of, iso_weekday, minute_boundaries, month_start
from farebox.operators.dedup import unique_tickets
from farebox.plans.common import count_if, missed, ratio
from farebox.plans.reports import DISCOUNT_SCALE
from farebox.sources.tables import as_tables


def _per_trip_mix(t) -> DataFrame:
    """Per trip: tickets, revenue, guest, discounted and missed tickets."""
    return (unique_tickets(t.tickets, "trip_id", "customer_id", "discount_id", "final_price",
                           "boarding_date", "boarding_time")
            .groupBy("trip_id")
            .agg(F.count("*").alias("tickets"),
                 F.sum("final_price").alias("revenue"),
                 count_if(F.col("customer_id").isNull()).alias("guest_tickets"),
                 count_if(F.col("discount_id").isNotNull()).alias("discounted_tickets"),
                 count_if(missed()).alias("missed_tickets")))


def route_monthly_revenue(source, base_dir=None) -> DataFrame:
    """Tickets, revenue, guest and discounted tickets per route and month of travel."""
    t = as_tables(source, base_dir)
    trips = t.trips.where(F.col("route_id").isNotNull()).select("trip_id", "route_id", "date")
    return (_per_trip_mix(t).join(trips, "trip_id")
            .groupBy("route_id", month_start("date").alias("month"))
            .agg(F.sum("tickets").alias("tickets"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.sum("guest_tickets").alias("guest_tickets"),
                 F.sum("discounted_tickets").alias("discounted_tickets")))


def trip_load_factor(source, base_dir=None) -> DataFrame:
    """Tickets sold, capacity and load factor for every trip, empty trips included."""
    t = as_tables(source, base_dir)
    sold = (unique_tickets(t.tickets, "trip_id").groupBy("trip_id")
            .agg(F.count("*").alias("n")))
    rows = (t.trips.select("trip_id", "date", "route_id", "bus_id")
            .join(sold, "trip_id", "left")
            .join(t.buses.select("bus_id", "capacity"), "bus_id", "left")
            .withColumn("tickets_sold", F.coalesce("n", F.lit(0)).cast("bigint")))
    return rows.select("trip_id", "date", "route_id", "bus_id", "tickets_sold", "capacity",
                       ratio("tickets_sold", "capacity").alias("load_factor"))


def route_delay_profile(source, base_dir=None, *, late_after=5) -> DataFrame:
    """Departure punctuality per route: measured trips, mean and worst delay, late trips."""
    t = as_tables(source, base_dir)
    delay = minute_boundaries("scheduled_start_time", "start_time_actual")
    return (t.trips.where(F.col("start_time_actual").isNotNull())
            .select("route_id", "start_time_actual")
            .join(t.routes.select("route_id", "scheduled_start_time"), "route_id")
            .withColumn("delay", delay)
            .groupBy("route_id")
            .agg(F.count("*").alias("trips_measured"),
                 F.avg("delay").cast("double").alias("avg_delay_minutes"),
                 count_if(F.col("delay") > late_after).alias("late_trips"),
                 F.max("delay").cast("int").alias("max_delay_minutes")))


def customer_purchase_summary(source, base_dir=None) -> DataFrame:
    """Per customer: tickets, money spent, first and last purchase and missed tickets."""
    t = as_tables(source, base_dir)
    per_customer = (unique_tickets(t.tickets, "customer_id", "purchase_date", "final_price",
                                   "boarding_date", "boarding_time",
                                   where=F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count("*").alias("n"),
                         F.sum("final_price").alias("total_spent"),
                         F.min("purchase_date").alias("first_purchase_date"),
                         F.max("purchase_date").alias("last_purchase_date"),
                         count_if(missed()).alias("m")))
    return (t.customers.select("customer_id").join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("tickets_bought"),
                    F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
                    "first_purchase_date", "last_purchase_date",
                    F.coalesce("m", F.lit(0)).cast("bigint").alias("missed_tickets")))


def employee_sales_by_year(source, base_dir=None) -> DataFrame:
    """Per employee and purchase year: tickets, revenue, discounted and guest tickets."""
    t = as_tables(source, base_dir)
    per_employee = (unique_tickets(t.tickets, "employee_id", "purchase_date", "customer_id",
                                   "discount_id", "final_price")
                    .groupBy("employee_id", F.year("purchase_date").cast("int").alias("year"))
                    .agg(F.count("*").alias("tickets_sold"),
                         F.sum("final_price").cast("decimal(20,2)").alias("revenue"),
                         count_if(F.col("discount_id").isNotNull()).alias("discounted_tickets"),
                         count_if(F.col("customer_id").isNull()).alias("guest_tickets")))
    return per_employee.join(t.employees.select("employee_id"), "employee_id", "left_semi")


def missed_rate_by_route(source, base_dir=None) -> DataFrame:
    """Share of tickets that missed the bus, per route."""
    t = as_tables(source, base_dir)
    trips = t.trips.where(F.col("route_id").isNotNull()).select("trip_id", "route_id")
    return (_per_trip_mix(t).join(trips, "trip_id")
            .groupBy("route_id")
            .agg(F.sum("tickets").alias("tickets"), F.sum("missed_tickets").alias("missed_tickets"))
            .withColumn("missed_share", ratio("missed_tickets", "tickets")))


def discount_usage_by_month(source, base_dir=None) -> DataFrame:
    """Per discount and purchase month: tickets sold with it and the amount discounted."""
    t = as_tables(source, base_dir)
    per_month = (unique_tickets(t.tickets, "discount_id", "purchase_date", "final_price",
                                where=F.col("discount_id").isNotNull())
                 .groupBy("discount_id", month_start("purchase_date").alias("month"))
                 .agg(F.count("*").alias("tickets"), F.sum("final_price").alias("price_sum")))
    discounts = t.discounts.select("discount_id", F.col("name").alias("discount_name"),
                                   "percentage")
    return (per_month.join(discounts, "discount_id")
            .select("discount_id", "month", "discount_name", "tickets",
                    (F.col("price_sum") * F.col("percentage") / DISCOUNT_SCALE)
                    .cast("decimal(38,6)").alias("total_discount")))


def booking_lead_time_by_route(source, base_dir=None) -> DataFrame:
    """How far ahead tickets are bought, per route: mean lead days and same-day purchases."""
    t = as_tables(source, base_dir)
    per_day = (unique_tickets(t.tickets, "trip_id", "purchase_date")
               .groupBy("trip_id", "purchase_date").agg(F.count("*").alias("n")))
    trips = t.trips.where(F.col("route_id").isNotNull()).select("trip_id", "route_id", "date")
    lead = F.datediff("date", "purchase_date")
    return (per_day.join(trips, "trip_id").withColumn("lead", lead)
            .groupBy("route_id")
            .agg(F.sum("n").alias("tickets"),
                 (F.sum(F.col("lead") * F.col("n")) / F.sum("n")).cast("double")
                 .alias("avg_lead_days"),
                 F.coalesce(F.sum(F.when(F.col("lead") == 0, F.col("n"))), F.lit(0))
                 .alias("same_day_tickets"),
                 F.coalesce(F.sum(F.when(F.col("lead") < 0, F.col("n"))), F.lit(0))
                 .alias("late_purchases")))


def sales_by_weekday_hour(source, base_dir=None) -> DataFrame:
    """Ticket sales by calendar weekday and hour of purchase, for staffing sales points."""
    t = as_tables(source, base_dir)
    return (unique_tickets(t.tickets, "purchase_date", "purchase_time", "final_price")
            .groupBy(iso_weekday("purchase_date").alias("weekday"),
                     hour_of("purchase_time").alias("hour"))
            .agg(F.count("*").alias("tickets"),
                 F.sum("final_price").cast("decimal(20,2)").alias("revenue")))


def guest_share_by_location(source, base_dir=None) -> DataFrame:
    """Per sales location: tickets sold, guest tickets and the guest share."""
    t = as_tables(source, base_dir)
    per_location = (unique_tickets(t.tickets, "purchase_location_id", "customer_id")
                    .groupBy(F.col("purchase_location_id").alias("location_id"))
                    .agg(F.count("*").alias("tickets"),
                         count_if(F.col("customer_id").isNull()).alias("guest_tickets")))
    return (per_location.join(t.locations.select("location_id", "name"), "location_id")
            .select("location_id", "name", "tickets", "guest_tickets",
                    ratio("guest_tickets", "tickets").alias("guest_share")))


def route_pair_demand(source, base_dir=None) -> DataFrame:
    """Demand between cities: trips with tickets, tickets and revenue per
    origin city, destination city and month of travel."""
    t = as_tables(source, base_dir)
    per_trip = (unique_tickets(t.tickets, "trip_id", "final_price").groupBy("trip_id")
                .agg(F.count("*").alias("n"), F.sum("final_price").alias("revenue")))
    routes = t.routes.select("route_id", F.col("city_state_id_origin").alias("origin_city_id"),
                             F.col("city_state_id_destination").alias("destination_city_id"))
    trips = t.trips.select("trip_id", "route_id", "date").join(routes, "route_id")
    return (per_trip.join(trips, "trip_id")
            .groupBy("origin_city_id", "destination_city_id", month_start("date").alias("month"))
            .agg(F.count("*").alias("trips"), F.sum("n").alias("tickets"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def customer_cohort_retention(source, base_dir=None) -> DataFrame:
    """Per registration quarter (cohort) and purchase quarter: how many of the
    cohort's customers bought a ticket, and that share of the cohort."""
    t = as_tables(source, base_dir)
    active = (unique_tickets(t.tickets, "customer_id", "purchase_date",
                             where=F.col("customer_id").isNotNull())
              .groupBy("customer_id", F.trunc("purchase_date", "quarter").alias("activity_quarter"))
              .agg(F.count("*").alias("_n")))
    customers = t.customers.select(
        "customer_id", F.trunc("registration_date", "quarter").alias("cohort_quarter"))
    sizes = customers.groupBy("cohort_quarter").agg(F.count("*").alias("cohort_size"))
    per_cell = (active.join(customers, "customer_id")
                .groupBy("cohort_quarter", "activity_quarter")
                .agg(F.count("*").alias("active_customers")))
    return (per_cell.join(sizes, "cohort_quarter")
            .select("cohort_quarter", "activity_quarter", "cohort_size", "active_customers",
                    ratio("active_customers", "cohort_size").alias("retention")))


def top_sellers_per_month(source, base_dir=None, *, k: int = 3) -> DataFrame:
    """Per purchase month, the k employees with most ticket revenue (ties: lower id)."""
    t = as_tables(source, base_dir)
    per_employee = (unique_tickets(t.tickets, "employee_id", "purchase_date", "final_price")
                    .groupBy(month_start("purchase_date").alias("month"), "employee_id")
                    .agg(F.count("*").alias("tickets"),
                         F.sum("final_price").cast("decimal(20,2)").alias("revenue")))
    named = per_employee.join(t.employees.select("employee_id", "first_name", "last_name"),
                              "employee_id")
    ranked = named.withColumn("rank", F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc_nulls_last("revenue"), "employee_id")))
    return (ranked.where(F.col("rank") <= k)
            .select("month", "rank", "employee_id", "first_name", "last_name", "tickets",
                    "revenue"))


def trip_profit(source, base_dir=None) -> DataFrame:
    """Revenue less refunds and fuel cost for every trip, trips without any included.

    Refunds count once processed.  Refunds and fuel readings are summed per
    ticket and per trip before they are joined, so each counts once.
    """
    t = as_tables(source, base_dir)
    refunds = (t.refunds.where(F.lower(F.trim("status")) == "processed")
               .groupBy("ticket_id").agg(F.sum("amount").alias("refunded")))
    sold = (unique_tickets(t.tickets, "ticket_id", "trip_id", "final_price")
            .join(refunds, "ticket_id", "left").groupBy("trip_id")
            .agg(F.sum("final_price").alias("revenue"), F.sum("refunded").alias("refunded")))
    fuel = (t.fuel_log.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
            .agg(F.sum(F.col("fuel_used") * F.col("cost_per_gallon")).alias("fuel_cost")))

    def amount(name: str, kind: str):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return (t.trips.select("trip_id", "route_id").join(sold, "trip_id", "left").join(fuel, "trip_id", "left")
            .select("trip_id", "route_id", amount("revenue", "decimal(20,2)"),
                    amount("refunded", "decimal(20,2)"), amount("fuel_cost", "decimal(25,4)"))
            .withColumn("profit", (F.col("revenue") - F.col("refunded") - F.col("fuel_cost"))
                        .cast("decimal(26,4)")))


def reconcile_payments(source, base_dir=None) -> DataFrame:
    """Money received and refunded per ticket against its price, and whether it is settled.

    Only completed payments and processed refunds count.  Both are summed per
    ticket before they meet the price, so each counts once.
    """
    t = as_tables(source, base_dir)

    def moved(rows: DataFrame, name: str, status: str) -> DataFrame:
        counts = F.lower(F.trim("status")) == status
        return rows.where("ticket_id is not null").groupBy("ticket_id").agg(
            F.sum(F.when(counts, F.col("amount"))).alias(name))

    money = (moved(t.payments, "paid", "completed").join(moved(t.refunds, "refunded", "processed"), "ticket_id", "full")
             .select("ticket_id", *(F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c) for c in ("paid", "refunded"))))
    prices = unique_tickets(t.tickets, "final_price").withColumn("known", F.lit(True))
    finding = (F.when(F.col("known").isNull(), "unknown ticket").when(F.col("final_price").isNull(), "no price")
               .when(F.col("refunded") > F.col("paid"), "over-refunded")
               .when(F.col("paid") < F.col("final_price"), "underpaid")
               .when(F.col("paid") > F.col("final_price"), "overpaid").otherwise("settled"))
    return money.join(prices, "ticket_id", "left").select(
        "ticket_id", "final_price", "paid", "refunded", finding.alias("finding"))
