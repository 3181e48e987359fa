"""Finding trips and change-feed rows that break operating expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.dates import iso_weekday
from farebox.operators.dedup import unique_changes, unique_tickets
from farebox.session import checkpoint_dir
from farebox.sources.tables import as_tables


def trips_off_route_weekday(source, base_dir=None) -> DataFrame:
    """Trips run on a calendar weekday other than the one their route is scheduled for."""
    t = as_tables(source, base_dir)
    routes = (t.routes.where(F.col("weekday_id").isNotNull())
              .select("route_id", F.col("weekday_id").alias("route_weekday_id")))
    return (t.trips.select("trip_id", "date", "route_id").join(routes, "route_id")
            .withColumn("calendar_weekday", iso_weekday("date"))
            .where(F.col("calendar_weekday") != F.col("route_weekday_id"))
            .select("trip_id", "date", "route_id", "route_weekday_id", "calendar_weekday"))


def overbooked_trips(source, base_dir=None) -> DataFrame:
    """Trips that sold more tickets than their bus has seats."""
    t = as_tables(source, base_dir)
    sold = unique_tickets(t.tickets, "trip_id").groupBy("trip_id").agg(F.count("*").alias("n"))
    buses = t.buses.where(F.col("capacity").isNotNull()).select("bus_id", "capacity")
    rows = (t.trips.select("trip_id", "date", "bus_id").join(buses, "bus_id")
            .join(sold, "trip_id", "left")
            .withColumn("tickets_sold", F.coalesce("n", F.lit(0)).cast("bigint")))
    return (rows.where(F.col("tickets_sold") > F.col("capacity"))
            .select("trip_id", "date", "bus_id", "capacity", "tickets_sold",
                    (F.col("tickets_sold") - F.col("capacity")).alias("excess")))


def late_change_rows(source, base_dir=None, *, blocks: int | None = None) -> DataFrame:
    """Change-feed rows whose change time is earlier than a row delivered before them.

    The running maximum of ``changed_at`` in arrival order is a prefix scan,
    computed without a single-partition window over the feed: the feed is
    range-partitioned on change_id into ``blocks`` balanced blocks (default:
    the shuffle partition count); each block's maximum is combined over the
    blocks before it (a window over at most ``blocks`` rows), and the
    in-block running maximum is a window partitioned by block.  The numbered
    feed is checkpointed, since it is used twice and range bounds are sampled.
    """
    t = as_tables(source, base_dir)
    spark = t.spark
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    changes = (unique_changes(t.ticket_changes, None, "changed_at")
               .repartitionByRange(n, "change_id")
               .withColumn("block", F.spark_partition_id())
               .checkpoint(eager=True))
    block_max = changes.groupBy("block").agg(F.max("changed_at").alias("block_max"))
    before = block_max.select(
        "block", F.max("block_max").over(
            Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior_max"))
    in_block = Window.partitionBy("block").orderBy("change_id").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = (changes.withColumn("block_prefix", F.max("changed_at").over(in_block))
               .join(F.broadcast(before), "block")
               .withColumn("latest_earlier", F.greatest("block_prefix", "prior_max")))
    return (scanned.where(F.col("changed_at") < F.col("latest_earlier"))
            .select("change_id", "changed_at", "latest_earlier",
                    F.expr("timestampdiff(SECOND, changed_at, latest_earlier)")
                    .cast("bigint").alias("lateness_seconds")))
