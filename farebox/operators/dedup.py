"""Removing repeated deliveries of the same record.

Repeated rows share a key and are exact copies, so removing copies is a
``distinct`` over the projected columns: a hash aggregation keyed by the whole
row, whose shuffle spreads evenly even when a customer, trip or route is hot
(grouping by such a hot attribute afterwards uses partial, map-side
aggregation, so no task receives a whole hot group).  Keeping other columns
with ``first()`` instead would force a sort-based aggregation whenever a
string column is kept.  Filters and semi-joins are applied before removing
copies, so only qualifying rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

PARTS_PER_SCAN_TASK = 8  # a scan task reads up to 128 MB of Parquet, some millions of tickets


def distinct_by_key(df: DataFrame, key: str | Sequence[str],
                    columns: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per key, keeping only ``columns`` (the key is always kept)."""
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        names = [c for c in columns if isinstance(c, str)]
        extra = [c for c in columns if not isinstance(c, str)]
        df = df.select(*[k for k in keys if k not in names], *names, *extra)
    return df.distinct()


def _partitions(table: DataFrame) -> int:
    """A number of partitions that grows with the table."""
    fewest = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(fewest, PARTS_PER_SCAN_TASK * table.rdd.getNumPartitions())


def unique_tickets(tickets: DataFrame, *columns: str | Column,
                   where: Column | None = None, on_trips: DataFrame | None = None,
                   by_key: bool = False) -> DataFrame:
    """Tickets with copies of a ticket_id removed, restricted to ``columns``.

    ``on_trips`` (a frame with ``trip_id``) keeps only tickets of those trips,
    as a semi-join before the copies are removed: a broadcast when the trips
    are few, else a shuffle on trip_id that the deduplication and any per-trip
    aggregation reuse.  All of these then work in the same task, so the number of
    partitions is fixed by the size of the ticket table: tickets compress so well
    that partitions merged by their bytes would hold tens of millions of them.

    ``by_key`` hash-partitions on ticket_id first: the deduplication accepts
    that partitioning, and so does a following join or merge on ticket_id,
    which then needs no second shuffle of the ticket table.
    """
    if where is not None:
        tickets = tickets.where(where)
    if on_trips is not None:
        # Given for the trips, the number holds for both sides of the join.
        trips = on_trips.select("trip_id").repartition(_partitions(tickets), "trip_id")
        tickets = tickets.join(trips, "trip_id", "left_semi")
    if by_key:
        tickets = tickets.repartition("ticket_id")
    return distinct_by_key(tickets, "ticket_id", list(columns) if columns else None)


def unique_changes(changes: DataFrame, where: Column | None = None, *columns: str) -> DataFrame:
    """Change-feed rows with repeated deliveries of a change_id removed, restricted to ``columns``."""
    if where is not None:
        changes = changes.where(where)
    return distinct_by_key(changes, "change_id", list(columns) if columns else None)
