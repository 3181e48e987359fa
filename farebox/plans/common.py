"""Small building blocks shared by the report jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.dedup import unique_tickets
from farebox.sources.tables import Tables


def dec(value) -> Column:
    """A decimal literal, so thresholds compare exactly instead of as doubles."""
    return F.lit(Decimal(str(value)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when the denominator is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def missed(prefix: str = "") -> Column:
    """A ticket missed its bus: no boarding date or no boarding time."""
    return F.col(prefix + "boarding_date").isNull() | F.col(prefix + "boarding_time").isNull()


def route_days(t: Tables, names: tuple[str, ...] | None = None,
               ids: tuple[int, ...] | None = None, exclude: bool = False) -> DataFrame:
    """Routes joined to their weekday name, optionally restricted by name or id."""
    routes = t.routes.select("route_id", "weekday_id")
    days = t.weekdays.select("weekday_id", F.col("name").alias("weekday_name"))
    if ids is not None:
        days = days.where(F.col("weekday_id").isin(list(ids)))
    if names is not None:
        cond = F.col("weekday_name").isin(list(names))
        days = days.where(~cond if exclude else cond)
    return routes.join(days, "weekday_id")


def tickets_per_trip(t: Tables, where: Column | None = None,
                     by: tuple[str, ...] = (), revenue: bool = False,
                     on_trips: DataFrame | None = None) -> DataFrame:
    """Distinct tickets per trip (and optional ticket attributes), optionally with revenue.

    Tickets are filtered (and semi-joined to ``on_trips``) first, copies are
    removed, and the count per trip is a partial aggregation, so joins to
    trips see one row per trip.
    """
    cols = ["trip_id", *by] + (["final_price"] if revenue else [])
    aggs = [F.count("*").alias("n")]
    if revenue:
        aggs.append(F.sum("final_price").alias("revenue"))
    return (unique_tickets(t.tickets, *cols, where=where, on_trips=on_trips)
            .groupBy("trip_id", *by).agg(*aggs))
