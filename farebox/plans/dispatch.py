"""Planning buses and seats: buses needed twice at a time, and passengers of trips called off."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.dedup import unique_tickets
from farebox.session import checkpoint_dir
from farebox.sources.schemas import TICKET_COLUMNS
from farebox.sources.store import job_root, publish
from farebox.sources.tables import as_tables

DAY = 86400
PAIR = ["origin", "destination"]


def bus_conflicts(source, base_dir=None) -> DataFrame:
    """Trips whose bus is planned for other trips at the same time, with the number of those.

    A trip meets all that start before its end, less those that end by its start.
    Both are running counts over a bus's starts and ends, taken within each day and
    added to the totals of the days before, so a busy bus is spread over tasks.
    """
    t = as_tables(source, base_dir)
    begin, end = F.col("scheduled_start_time"), F.col("scheduled_end_time")
    midnight = F.unix_date("date").cast("long") * DAY
    # At one moment ends come first: a trip may start when another ends.
    moments = (t.trips.where("bus_id is not null").join(t.routes, "route_id").select("trip_id", "bus_id", F.inline(F.array(
        F.struct((midnight + end + F.when(end <= begin, DAY).otherwise(0)).alias("at"), F.lit(0).alias("starts")),
        F.struct((midnight + begin).alias("at"), F.lit(1).alias("starts"))))).withColumn("day", F.floor(F.col("at") / DAY)))
    totals = (F.sum("starts").alias("starts"), F.sum(1 - F.col("starts")).alias("ends"))
    days = moments.groupBy("bus_id", "day").agg(*totals)
    earlier = Window.partitionBy("bus_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("bus_id", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("starts", "ends")))
    so_far = Window.partitionBy("bus_id", "day").orderBy("at", "starts")
    counted = (moments.withColumns({"_started": F.sum("starts").over(so_far), "_ended": F.sum(1 - F.col("starts")).over(so_far)})
               .join(before, ["bus_id", "day"]))
    met = F.when(F.col("starts") == 0, F.col("_started") + F.col("starts_before")).otherwise(-F.col("_ended") - F.col("ends_before"))
    return (counted.groupBy("trip_id", "bus_id").agg((F.sum(met) - 1).alias("conflicts")).where("conflicts > 0"))


def _allot(days: pd.DataFrame, within: int) -> pd.DataFrame:
    """Seats for one pair of cities, day by day: the next ``wanted`` free seats of the following days.

    Has a row per calendar day with wanted or free seats, and gives rows of
    consecutive passengers who take consecutive seats of one day.
    """
    free = defaultdict(int, zip(days["date"], days["free"]))
    taken, found = defaultdict(int), []
    for day, wanted in sorted(zip(days["date"], days["wanted"])):
        first = 0
        for later in (day + dt.timedelta(days=n) for n in range(1, within + 1)):
            if seats := min(wanted - first, free[later] - taken[later]):
                found.append((day, first, later, taken[later], seats))
                first, taken[later] = first + seats, taken[later] + seats
    out = pd.DataFrame(found, columns=["date", "first", "new_date", "first_seat", "seats"])
    return out.assign(origin=days["origin"].iloc[0], destination=days["destination"].iloc[0])


def rebook_cancelled_trips(source, base_dir=None, *, within: int = 7, out_dir: str | None = None) -> DataFrame:
    """Which trip takes each passenger of a trip called off: the next with a free seat, up to ``within`` days later.

    Passengers of one day between two cities may take the same trips and do so in
    order of their ticket, so who gets a seat on which day follows from daily totals
    alone; passengers and seats are then matched by their number.  The next ticket
    table is published as ``tickets_rebooked``.
    """
    t = as_tables(source, base_dir)
    checkpoint_dir(t.spark)
    called_off = t.cancellations.where("trip_id is not null and ticket_id is null").select("trip_id").distinct()
    withdrawn = t.cancellations.where("ticket_id is not null").select("ticket_id")
    seated = unique_tickets(t.tickets, "trip_id").join(withdrawn, "ticket_id", "left_anti")
    cities = t.routes.select("route_id", F.col("city_state_id_origin").alias("origin"),
                             F.col("city_state_id_destination").alias("destination"), "scheduled_start_time")
    planned = t.trips.select("trip_id", "date", "route_id", "bus_id").join(cities, "route_id", "left")

    passengers = seated.join(planned.join(called_off, "trip_id", "left_semi"), "trip_id")
    in_turn = Window.partitionBy(*PAIR, "date").orderBy("ticket_id")
    passengers = passengers.select("ticket_id", "trip_id", *PAIR, "date", (F.row_number().over(in_turn) - 1).alias("turn")).checkpoint()

    capacity = t.buses.select("bus_id", "capacity")
    held = seated.groupBy("trip_id").agg(F.count("*").alias("held"))
    free = F.greatest(F.col("capacity") - F.coalesce("held", F.lit(0)), F.lit(0))
    by_start = Window.partitionBy(*PAIR, "date").orderBy("scheduled_start_time", "trip_id")
    trips = (planned.where("origin is not null and destination is not null").join(called_off, "trip_id", "left_anti")
             .join(capacity, "bus_id").join(held, "trip_id", "left").select("trip_id", "scheduled_start_time", *PAIR, "date", free.alias("free"))
             .where("free > 0").withColumn("upto", F.sum("free").over(by_start))).checkpoint()

    none = F.lit(0).cast("long")
    daily = (passengers.where("origin is not null").groupBy(*PAIR, "date").agg(F.count("*").alias("wanted"), none.alias("free"))
             .unionByName(trips.groupBy(*PAIR, "date").agg(none.alias("wanted"), F.sum("free").alias("free")))
             .groupBy(*PAIR, "date").agg(F.sum("wanted").alias("wanted"), F.sum("free").alias("free")))
    allotted = daily.groupBy(*PAIR).applyInPandas(
        lambda days: _allot(days, within), "date date, first long, new_date date, first_seat long, seats long, origin long, destination long").checkpoint()
    used = allotted.groupBy(*PAIR, F.col("new_date").alias("date")).agg(F.max(F.col("first_seat") + F.col("seats")).alias("used"))
    seats = (trips.join(used, [*PAIR, "date"]).where(F.col("upto") - F.col("free") < F.col("used"))
             .select(F.col("trip_id").alias("new_trip_id"), *PAIR, F.col("date").alias("new_date"), F.explode(F.sequence(
                 F.col("upto") - F.col("free"), F.least("upto", "used") - 1)).alias("seat")))
    places = (allotted.withColumn("n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("seats") - 1)))
              .select(*PAIR, "date", "new_date", (F.col("first") + F.col("n")).alias("turn"), (F.col("first_seat") + F.col("n")).alias("seat")))
    moves = (passengers.join(places.join(seats, [*PAIR, "new_date", "seat"]), [*PAIR, "date", "turn"], "left")
             .select("ticket_id", F.col("trip_id").alias("old_trip_id"), "new_trip_id")).checkpoint()
    moved = t.tickets.join(moves.where("new_trip_id is not null").select("ticket_id", "new_trip_id"), "ticket_id", "left")
    publish(moved.withColumn("trip_id", F.coalesce("new_trip_id", "trip_id")).select(*TICKET_COLUMNS), job_root(t.spark, out_dir), "tickets_rebooked")
    return moves
