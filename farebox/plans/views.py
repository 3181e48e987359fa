"""Customer, route and city views.

Views are functions returning a DataFrame; ``publish_views`` registers them
as temporary views for SQL users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import completed_years, in_months
from farebox.operators.dedup import unique_tickets
from farebox.operators.topk import top_k, top_k_per_group
from farebox.sources.tables import as_tables


def customer_ticket_summary(source, base_dir=None, *, as_of="2018-01-01", k=50) -> DataFrame:
    """The k customers with most tickets, with their exact age on ``as_of``."""
    t = as_tables(source, base_dir)
    as_of_date = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    # Count before joining: the corporate account arrives as one row per task.
    per_customer = (unique_tickets(t.tickets, "customer_id",
                                   where=F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count("*").alias("n")))
    rows = (t.customers.select("customer_id", "first_name", "last_name", "birth_date")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "birth_date",
                    completed_years("birth_date", F.lit(as_of_date)).alias("age"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("tickets_bought")))
    return top_k(rows, k, [F.desc("tickets_bought"), F.asc("customer_id")])


def top_routes_by_weekday(source, base_dir=None, *, year=2016, k=5) -> DataFrame:
    """Per route weekday, the k routes with most trips in a year, with their origin city."""
    t = as_tables(source, base_dir)
    per_route = (t.trips.where(in_months("date", year)).groupBy("route_id")
                 .agg(F.count("*").alias("trip_count")))
    routes = (t.routes.select("route_id", "weekday_id", "city_state_id_origin")
              .join(t.weekdays.select("weekday_id", F.col("name").alias("weekday_name")),
                    "weekday_id")
              .join(t.cities_states.select(F.col("city_state_id").alias("city_state_id_origin"),
                                           F.col("name").alias("origin_city")),
                    "city_state_id_origin"))
    best = top_k_per_group(per_route.join(routes, "route_id"), ["weekday_id"],
                           [F.desc("trip_count"), F.asc("route_id")], k=k)
    return best.select("route_id", "origin_city", "weekday_id", "weekday_name", "trip_count")


def _travel_per_customer(t, year) -> DataFrame:
    """Distinct tickets per customer on trips dated in ``year``."""
    trips = t.trips.where(in_months("date", year)).select("trip_id")
    per_trip = (unique_tickets(t.tickets, "trip_id", "customer_id",
                               where=F.col("customer_id").isNotNull(), on_trips=trips)
                .groupBy("trip_id", "customer_id").agg(F.count("*").alias("n")))
    return (per_trip.join(trips, "trip_id").groupBy("customer_id")
            .agg(F.sum("n").alias("n")))


def city_trips_by_gender(source, base_dir=None, *, year=2016, k=10) -> DataFrame:
    """The k home cities whose customers travelled most in a year, split by gender."""
    t = as_tables(source, base_dir)
    rows = (_travel_per_customer(t, year)
            .join(t.customers.select("customer_id", "gender", "city_state_id"), "customer_id")
            .join(t.cities_states.select("city_state_id", "name"), "city_state_id"))
    g = F.col("gender")
    per_city = rows.groupBy("name").agg(
        F.sum("n").alias("trips_total"),
        F.coalesce(F.sum(F.when(g == "M", F.col("n"))), F.lit(0)).alias("trips_male"),
        F.coalesce(F.sum(F.when(g == "F", F.col("n"))), F.lit(0)).alias("trips_female"))
    return top_k(per_city, k, [F.desc("trips_total"), F.asc("name")])


AGE_GROUPS = ("20 or younger", "21 to 35", "36 to 65", "65 or older")


def top_cities_by_age_group(source, base_dir=None, *, year=2016, k=2) -> DataFrame:
    """Per age group, the k home cities with most distinct travelling customers."""
    t = as_tables(source, base_dir)
    age = F.lit(year) - F.year("birth_date")
    group = (F.when(age <= 20, AGE_GROUPS[0])
              .when(age.between(21, 35), AGE_GROUPS[1])
              .when(age.between(36, 65), AGE_GROUPS[2])
              .otherwise(AGE_GROUPS[3]))
    # One row per customer after the first aggregation, so counting rows
    # counts distinct customers without a distinct aggregate.
    rows = (_travel_per_customer(t, year)
            .join(t.customers.select("customer_id", "birth_date", "city_state_id"),
                  "customer_id")
            .join(t.cities_states.select("city_state_id", "name"), "city_state_id")
            .withColumn("age_group", group))
    per_city = rows.groupBy("name", "age_group").agg(
        F.count("*").alias("customers_cnt"), F.sum("n").alias("trip_cnt"))
    best = top_k_per_group(per_city, ["age_group"],
                           [F.desc("customers_cnt"), F.desc("trip_cnt"), F.asc("name")], k=k)
    return best.select("name", "customers_cnt", "trip_cnt", "age_group")


VIEWS = {
    "customer_ticket_summary": customer_ticket_summary,
    "top_routes_by_weekday": top_routes_by_weekday,
    "city_trips_by_gender": city_trips_by_gender,
    "top_cities_by_age_group": top_cities_by_age_group,
}


def publish_views(source, base_dir=None) -> list[str]:
    """Register every view as a temporary view under its own name."""
    t = as_tables(source, base_dir)
    for name, view in VIEWS.items():
        view(t).createOrReplaceTempView(name)
    return list(VIEWS)


__all__ = [*VIEWS, "publish_views"]
