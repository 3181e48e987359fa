"""Streaming jobs: daily sales, change counts, price alerts, and the change-feed
processor that keeps the ticket table and its audit current.

Progress lives in a checkpoint under the shared checkpoint folder; results
are written per micro-batch (``write_batch``), so a stopped job restarts
where it left off without losing or repeating output.  Each ``*_job``
function runs its stream until the available input is consumed and returns
the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.values import as_text
from farebox.operators.change_feed import change_audit_rows, merge_changes
from farebox.operators.dedup import unique_tickets
from farebox.plans.changes import PROTECTED_TICKET_COLUMNS, guard_message
from farebox.plans.common import count_if
from farebox.session import checkpoint_dir, join_path
from farebox.sources.schemas import SCHEMAS, TICKET_COLUMNS, TICKET_VALUE_COLUMNS
from farebox.sources.store import (compact_batches, job_root, publish, read_batches, runs,
                                   write_batch)
from farebox.sources.tables import Tables
from farebox.streaming.sources import event_time, feed_id, table_stream, wall_clock

LATE_ROWS = "72 hours"
COMPACT_EVERY = 100  # micro-batches between compactions of tables that each batch adds to


class StreamPlaces:
    """Where a stream keeps its output and its checkpoint.

    The checkpoint records what has been written to the output, so the two
    belong together: its default location is keyed by the source folder and
    by the output folder, and a new output folder starts from the beginning.
    """

    def __init__(self, spark: SparkSession, base_dir: str, job: str,
                 out_dir: str | None = None, checkpoint: str | None = None):
        root = job_root(spark, out_dir)
        self.spark = spark
        self.sink = join_path(root, "streams", job, feed_id(base_dir.rstrip("/"), job))
        self.checkpoint = checkpoint or join_path(
            checkpoint_dir(spark), "streams", job, feed_id(base_dir.rstrip("/"), job, self.sink))


def _run(writer, trigger: dict | None) -> StreamingQuery:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    return query


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --- daily revenue ------------------------------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("purchase_date", T.DateType()), T.StructField("tickets", T.LongType()),
    T.StructField("revenue", T.DecimalType(20, 2)), T.StructField("guest_tickets", T.LongType()),
    T.StructField("_batch", T.LongType())])


def start_daily_revenue(tickets: DataFrame, places: StreamPlaces,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running tickets, revenue and guest tickets per purchase day.

    Repeated deliveries of a ticket are dropped by the stream's deduplication
    state (the seen ticket ids live in the checkpoint); each batch emits the
    days it changed, with their new totals.
    """
    daily = (tickets.dropDuplicates(["ticket_id"]).groupBy("purchase_date")
             .agg(F.count("*").alias("tickets"),
                  F.sum("final_price").cast("decimal(20,2)").alias("revenue"),
                  count_if(F.col("customer_id").isNull()).alias("guest_tickets")))

    def sink(df: DataFrame, batch_id: int):
        write_batch(df.withColumn("_batch", F.lit(batch_id).cast("long")),
                    places.sink, "daily_revenue", batch_id)

    return _run(daily.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", places.checkpoint), trigger)


def read_daily_revenue(spark: SparkSession, places: StreamPlaces) -> DataFrame:
    rows = read_batches(spark, places.sink, "daily_revenue", DAILY_SCHEMA)
    latest = rows.groupBy("purchase_date").agg(
        F.max_by(F.struct("tickets", "revenue", "guest_tickets"), "_batch").alias("v"))
    return latest.select("purchase_date", "v.tickets", "v.revenue", "v.guest_tickets")


def stream_daily_revenue(spark: SparkSession, base_dir: str, *, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    places = StreamPlaces(spark, base_dir, "daily_revenue", out_dir)
    stream = table_stream(spark, base_dir, "tickets", max_files_per_trigger)
    _finish(start_daily_revenue(stream, places), True)
    return read_daily_revenue(spark, places)


# --- change counts per hour --------------------------------------------------------------

COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("op", T.StringType()),
    T.StructField("changes", T.LongType()), T.StructField("_batch", T.LongType())])


def start_change_counts_by_hour(changes: DataFrame, places: StreamPlaces,
                                trigger: dict | None = None) -> StreamingQuery:
    """Changes per hour of change time and operation, accepting rows up to 72 hours late.

    The watermark bounds both the deduplication state and the window state.
    """
    counted = (changes.withColumn("_t", event_time("changed_at"))
               .withWatermark("_t", LATE_ROWS)
               .dropDuplicates(["change_id", "_t"])
               .groupBy(F.window("_t", "1 hour"), "op").agg(F.count("*").alias("changes")))

    def sink(df: DataFrame, batch_id: int):
        out = df.select(wall_clock(F.col("window.start")).alias("window_start"), "op",
                        "changes", F.lit(batch_id).cast("long").alias("_batch"))
        write_batch(out, places.sink, "change_counts", batch_id)

    return _run(counted.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", places.checkpoint), trigger)


def read_change_counts(spark: SparkSession, places: StreamPlaces) -> DataFrame:
    rows = read_batches(spark, places.sink, "change_counts", COUNTS_SCHEMA)
    return (rows.groupBy("window_start", "op")
            .agg(F.max_by("changes", "_batch").alias("changes")))


def stream_change_counts_by_hour(spark: SparkSession, base_dir: str, *,
                                 out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    places = StreamPlaces(spark, base_dir, "change_counts", out_dir)
    stream = table_stream(spark, base_dir, "ticket_changes", max_files_per_trigger)
    _finish(start_change_counts_by_hour(stream, places), True)
    return read_change_counts(spark, places)


# --- price change alerts ------------------------------------------------------------------

ALERT_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("ticket_id", T.LongType()),
    T.StructField("old_price", T.DecimalType(10, 2)),
    T.StructField("attempted_price", T.DecimalType(10, 2)),
    T.StructField("changed_at", T.TimestampNTZType()), T.StructField("username", T.StringType()),
    T.StructField("_batch", T.LongType())])

_PRICE_SCHEMA = "ticket_id long, final_price decimal(10,2), _bucket int"


def price_alerts_for(changes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Inserts and updates of stored tickets whose price differs (NULL-safely)."""
    tried = changes.where(F.col("op").isin("U", "I"))
    keys = tried.select("ticket_id").distinct()
    # Only the tickets this batch names are read and freed of copies.
    prices = (unique_tickets(tickets.join(keys, "ticket_id", "left_semi"), "final_price")
              .withColumnRenamed("final_price", "old_price"))
    return (tried.join(prices, "ticket_id")
            .where(~F.col("final_price").eqNullSafe(F.col("old_price")))
            .select("change_id", "ticket_id", "old_price",
                    F.col("final_price").alias("attempted_price"), "changed_at", "username"))


def start_price_change_alerts(changes: DataFrame, tickets: DataFrame, places: StreamPlaces,
                              trigger: dict | None = None) -> StreamingQuery:
    """One alert per insert or update that tries to change a stored ticket's price.

    Repeated deliveries are dropped by the stream's deduplication state (no
    watermark: a change is alerted however late it arrives).  The first run
    writes the tickets' prices once in hash-bucket folders; each micro-batch
    reads only the folders of the tickets it names and writes its alerts as
    one batch attempt.
    """
    fresh = changes.dropDuplicates(["change_id"])
    buckets = bucket_count(places)
    prices = base_snapshot(tickets.select("ticket_id", "final_price"), places, buckets)

    def sink(df: DataFrame, batch_id: int):
        batch = df.persist()
        try:
            touched = [r[0] for r in batch.select(ticket_bucket(buckets)).distinct().collect()]
            stored = df.sparkSession.read.schema(_PRICE_SCHEMA).parquet(prices).where(F.col("_bucket").isin(touched))
            alerts = price_alerts_for(batch, stored).withColumn("_batch", F.lit(batch_id).cast("long"))
            write_batch(alerts, places.sink, "alerts", batch_id)
        finally:
            batch.unpersist()

    return _run(fresh.writeStream.outputMode("append").foreachBatch(sink)
                .option("checkpointLocation", places.checkpoint), trigger)


def stream_price_change_alerts(spark: SparkSession, base_dir: str, *,
                               out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    places = StreamPlaces(spark, base_dir, "price_alerts", out_dir)
    stream = table_stream(spark, base_dir, "ticket_changes", max_files_per_trigger)
    tickets = Tables(spark, base_dir).tickets
    _finish(start_price_change_alerts(stream, tickets, places), True)
    return read_batches(spark, places.sink, "alerts", ALERT_SCHEMA).drop("_batch")


# --- price guard notices --------------------------------------------------------------------

BURST_GAP = "1 hour"  # the longest pause within a user's burst of updates

_BURST_SCHEMA = T.StructType([
    T.StructField("username", T.StringType()), T.StructField("burst_start", T.TimestampNTZType()),
    T.StructField("burst_end", T.TimestampNTZType()), T.StructField("updates", T.LongType()),
    T.StructField("refused_prices", T.LongType()), T.StructField("_batch", T.LongType())])
_BURST = ["username", "burst_start"]


def join_bursts(spans: DataFrame) -> DataFrame:
    """Bursts from spans of updates (the columns of a burst), joining those at most ``BURST_GAP`` apart.

    A user has at most a span per hour, however many updates there are.
    """
    in_time = Window.partitionBy("username").orderBy("burst_start", "burst_end")
    last = F.max("burst_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("burst_start") > last + F.expr(f"interval {BURST_GAP}"), F.lit(True))
    return (spans.withColumn("_begins", begins.cast("int")).withColumn("_burst", F.sum("_begins").over(
        in_time.rowsBetween(Window.unboundedPreceding, 0))).groupBy("username", "_burst")
        .agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
             F.sum("updates").alias("updates"), F.sum("refused_prices").alias("refused_prices")).drop("_burst"))


def latest_bursts(bursts: DataFrame) -> DataFrame:
    """Each burst as last written, without those that became part of another."""
    newest = bursts.groupBy(*_BURST).agg(F.max_by(F.struct("burst_end", "updates", "refused_prices"), "_batch").alias("v"))
    return newest.select(*_BURST, "v.*").where("updates > 0")


def notice_batch(updates: DataFrame, batch_id: int, sink: str) -> None:
    """Write the bursts that a micro-batch begins, extends or joins.

    ``updates`` has username, changed_at and refused.  A burst that now belongs to
    an earlier one is written with no updates, which withdraws its message.  Only
    batches before this one are read, so a repeated batch writes the same.
    """
    spark = updates.sparkSession
    # Updates within one clock hour always belong together, so they are counted before users are looked at as a whole.
    spans = updates.groupBy("username", F.col("changed_at").cast("date"), F.hour("changed_at")).agg(
        F.min("changed_at").alias("burst_start"), F.max("changed_at").alias("burst_end"),
        F.count("*").alias("updates"), F.count_if("refused").alias("refused_prices")).select(
        *_BURST, "burst_end", "updates", "refused_prices").persist()
    try:
        earlier = read_batches(spark, sink, "notices", _BURST_SCHEMA).where(F.col("_batch") < batch_id)
        known = latest_bursts(earlier.join(spans.select("username").distinct(), "username", "left_semi"))
        now = join_bursts(spans.unionByName(known))
        gone = known.join(now, _BURST, "left_anti").withColumns({"updates": F.lit(0).cast("long"), "refused_prices": F.lit(0).cast("long")})
        changed = now.join(known, now.columns, "left_anti").unionByName(gone)
        write_batch(changed.withColumn("_batch", F.lit(batch_id).cast("long")), sink, "notices", batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            compact_batches(spark, sink, "notices", _BURST_SCHEMA, batch_id)
    finally:
        spans.unpersist()


def start_price_guard_notices(changes: DataFrame, tickets: DataFrame, places: StreamPlaces,
                              trigger: dict | None = None) -> StreamingQuery:
    """One message per user and burst of ticket updates, corrected when late updates change the burst.

    Repeated deliveries are dropped by the stream's deduplication state; updates
    count however late they arrive.
    """
    fresh = changes.where("op = 'U'").dropDuplicates(["change_id"])
    buckets = bucket_count(places)
    prices = base_snapshot(tickets.select("ticket_id", "final_price"), places, buckets)

    def sink(df: DataFrame, batch_id: int):
        batch = df.select("username", "changed_at", "ticket_id", "final_price").persist()
        try:
            touched = [r[0] for r in batch.select(ticket_bucket(buckets)).distinct().collect()]
            stored = (df.sparkSession.read.schema(_PRICE_SCHEMA).parquet(prices).where(F.col("_bucket").isin(touched))
                      .select("ticket_id", F.col("final_price").alias("old_price")))
            refused = ~F.col("final_price").eqNullSafe(F.col("old_price"))
            notice_batch(batch.join(stored, "ticket_id").withColumn("refused", refused), batch_id, places.sink)
        finally:
            batch.unpersist()

    return _run(fresh.writeStream.outputMode("append").foreachBatch(sink)
                .option("checkpointLocation", places.checkpoint), trigger)


def read_price_guard_notices(spark: SparkSession, places: StreamPlaces) -> DataFrame:
    return latest_bursts(read_batches(spark, places.sink, "notices", _BURST_SCHEMA)).withColumn(
        "message", guard_message("refused_prices"))


def stream_price_guard_notices(spark: SparkSession, base_dir: str, *, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per user and burst of ticket updates, the guard's message about prices not updated."""
    places = StreamPlaces(spark, base_dir, "price_guard_notices", out_dir)
    stream = table_stream(spark, base_dir, "ticket_changes", max_files_per_trigger)
    _finish(start_price_guard_notices(stream, Tables(spark, base_dir).tickets, places), True)
    return read_price_guard_notices(spark, places)


# --- change-feed processor: current ticket table and per-change audit ------------------------

_CHANGE_SCHEMA = T.StructType(list(SCHEMAS["ticket_changes"].fields)
                              + [T.StructField("_batch", T.LongType()),
                                 T.StructField("_bucket", T.IntegerType())])
_PATCH_SCHEMA = T.StructType(list(SCHEMAS["tickets"].fields)
                             + [T.StructField("_present", T.BooleanType()),
                                T.StructField("_batch", T.LongType())])
_AUDIT_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("audit_type", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("key_value", T.StringType()),
    T.StructField("old_value", T.StringType()), T.StructField("new_value", T.StringType()),
    T.StructField("username", T.StringType()), T.StructField("audit_date", T.TimestampNTZType()),
    T.StructField("_batch", T.LongType())])
_BASE_SCHEMA = T.StructType(list(SCHEMAS["tickets"].fields)
                            + [T.StructField("_bucket", T.IntegerType())])


def bucket_count(places: StreamPlaces, wanted: int | None = None) -> int:
    """Hash buckets (folders) of the processor's tables, fixed by its first run.

    The first run takes ``wanted``, or else the session's shuffle partition
    count, and stores it with the tables; later runs read it from there, so a
    restart with other settings looks for tickets where they are.
    """
    spark = places.spark
    if not runs(spark, places.sink, "bucket_count"):
        n = wanted or int(spark.conf.get("spark.sql.shuffle.partitions"))
        publish(spark.createDataFrame([(n,)], "buckets int"), places.sink, "bucket_count")
    return spark.read.parquet(runs(spark, places.sink, "bucket_count")[0]).first()["buckets"]


def ticket_bucket(buckets: int):
    """The hash bucket of a ticket: the folder its rows live in."""
    return F.pmod(F.xxhash64("ticket_id"), F.lit(buckets)).cast("int")


def base_snapshot(tickets: DataFrame, places: StreamPlaces, buckets: int) -> str:
    """The starting ticket table, written once with copies removed and split
    into hash-bucket folders, so each micro-batch reads only the buckets of
    the tickets it touches.  Returns the snapshot folder.

    One range shuffle on (bucket, ticket_id) serves both the removal of copies
    and the layout: each task writes one or two bucket folders.
    """
    spark = tickets.sparkSession
    found = runs(spark, places.sink, "base_tickets")
    if found:
        return found[0]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    snapshot = (tickets.withColumn("_bucket", ticket_bucket(buckets))
                .repartitionByRange(n, "_bucket", "ticket_id").distinct())
    publish(snapshot, places.sink, "base_tickets", partition_by=("_bucket",))
    # Always the oldest completed snapshot, so every run agrees on one.
    return runs(spark, places.sink, "base_tickets")[0]


def process_change_batch(batch: DataFrame, batch_id: int, base_path: str, sink: str,
                         buckets: int, compact_every: int = COMPACT_EVERY) -> None:
    """Apply one micro-batch of the change feed.

    New changes (not seen in earlier batches) are appended to the change log.
    Every ticket they touch is recomputed from the starting table and its
    whole logged history, so a late change lands in its changed_at place:
    the ticket's new state goes to ``ticket_patches`` and its full audit to
    ``change_audit``, both superseding earlier batches for that ticket.

    The starting table and the log are split into hash-bucket folders; the
    batch's bucket numbers (at most ``buckets`` small integers) become
    partition filters, so a batch reads only the folders its tickets live in.
    The log is written last and earlier batches are read by batch number, so
    a replayed batch recomputes the same output.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["change_id"]).withColumn("_bucket", ticket_bucket(buckets))
    rows = rows.persist()
    history = start = new = None
    try:
        touched_buckets = [r[0] for r in rows.select("_bucket").distinct().collect()]
        in_buckets = F.col("_bucket").isin(touched_buckets)
        earlier = (read_batches(spark, sink, "change_log", _CHANGE_SCHEMA)
                   .where((F.col("_batch") < batch_id) & in_buckets))
        new = rows.join(earlier.select("change_id"), "change_id", "left_anti").persist()
        touched = new.select("ticket_id").distinct()
        history = (earlier.drop("_batch", "_bucket").unionByName(new.drop("_bucket"))
                   .join(touched, "ticket_id", "left_semi")).persist()
        start = (spark.read.schema(_BASE_SCHEMA).parquet(base_path).where(in_buckets)
                 .drop("_bucket").join(touched, "ticket_id", "left_semi")).persist()
        state = merge_changes(start, history, "ticket_id", TICKET_VALUE_COLUMNS,
                              PROTECTED_TICKET_COLUMNS).withColumn("_present", F.lit(True))
        patches = (touched.join(state, "ticket_id", "left")
                   .withColumn("_present", F.coalesce("_present", F.lit(False)))
                   .select(*TICKET_COLUMNS, "_present", F.lit(batch_id).cast("long").alias("_batch")))
        audit = (change_audit_rows(start, history, "ticket_id", TICKET_VALUE_COLUMNS,
                                   PROTECTED_TICKET_COLUMNS, as_text)
                 .withColumn("_batch", F.lit(batch_id).cast("long")))
        write_batch(patches, sink, "ticket_patches", batch_id)
        write_batch(audit, sink, "change_audit", batch_id)
        if not new.isEmpty():
            # One file per touched bucket; a batch without new changes adds no log folder.
            write_batch(new.withColumn("_batch", F.lit(batch_id).cast("long"))
                        .repartition("_bucket"), sink, "change_log", batch_id,
                        partition_by=("_bucket",))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_change_tables(spark, sink, batch_id)
    finally:
        for df in (rows, new, history, start):
            if df is not None:
                df.unpersist()


def compact_change_tables(spark: SparkSession, sink: str, upto: int) -> None:
    """Fold the processor's per-batch tables up to ``upto`` into compacted runs."""
    compact_batches(spark, sink, "change_log", _CHANGE_SCHEMA, upto, partition_by=("_bucket",))
    compact_batches(spark, sink, "ticket_patches", _PATCH_SCHEMA, upto)
    compact_batches(spark, sink, "change_audit", _AUDIT_SCHEMA, upto)


def start_change_feed(changes: DataFrame, tickets: DataFrame, places: StreamPlaces,
                      trigger: dict | None = None, buckets: int | None = None,
                      compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    buckets = bucket_count(places, buckets)
    base_path = base_snapshot(tickets, places, buckets)

    def sink(df: DataFrame, batch_id: int):
        process_change_batch(df, batch_id, base_path, places.sink, buckets, compact_every)

    return _run(changes.writeStream.foreachBatch(sink)
                .option("checkpointLocation", places.checkpoint), trigger)


def current_tickets(spark: SparkSession, tickets: DataFrame, places: StreamPlaces) -> DataFrame:
    """The ticket table now: starting rows overlaid by each touched ticket's latest state."""
    patches = read_batches(spark, places.sink, "ticket_patches", _PATCH_SCHEMA)
    latest = patches.groupBy("ticket_id").agg(
        F.max_by(F.struct(*TICKET_VALUE_COLUMNS, "_present"), "_batch").alias("v"))
    overlay = latest.where("v._present").select(
        "ticket_id", *[F.col(f"v.{c}").alias(c) for c in TICKET_VALUE_COLUMNS])
    found = runs(spark, places.sink, "base_tickets")
    base = (spark.read.schema(_BASE_SCHEMA).parquet(found[0]).drop("_bucket") if found
            else unique_tickets(tickets))
    untouched = base.join(latest.select("ticket_id"), "ticket_id", "left_anti")
    return untouched.select(*TICKET_COLUMNS).unionByName(overlay)


def current_audit(spark: SparkSession, places: StreamPlaces) -> DataFrame:
    """Audit rows of each ticket from the latest batch that recomputed it."""
    rows = read_batches(spark, places.sink, "change_audit", _AUDIT_SCHEMA)
    patches = read_batches(spark, places.sink, "ticket_patches", _PATCH_SCHEMA)
    latest = (patches.groupBy(F.col("ticket_id").cast("string").alias("key_value"))
              .agg(F.max("_batch").alias("_batch")))
    return (rows.join(latest, ["key_value", "_batch"])
            .select("change_id", "audit_type", "column_name", "key_value", "old_value",
                    "new_value", "username", "audit_date"))


def _run_change_feed(spark, base_dir, out_dir, max_files_per_trigger) -> StreamPlaces:
    places = StreamPlaces(spark, base_dir, "change_feed", out_dir)
    stream = table_stream(spark, base_dir, "ticket_changes", max_files_per_trigger)
    _finish(start_change_feed(stream, Tables(spark, base_dir).tickets, places), True)
    return places


def stream_ticket_changes(spark: SparkSession, base_dir: str, *, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the ticket table current from the change feed read as a stream."""
    places = _run_change_feed(spark, base_dir, out_dir, max_files_per_trigger)
    return current_tickets(spark, Tables(spark, base_dir).tickets, places)


def stream_ticket_audit(spark: SparkSession, base_dir: str, *, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per change that alters a ticket, its column values before and after."""
    places = _run_change_feed(spark, base_dir, out_dir, max_files_per_trigger)
    return current_audit(spark, places)
