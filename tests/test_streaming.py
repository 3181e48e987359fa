"""Streaming jobs over a change feed delivered as several files, with a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farebox.operators.dedup import unique_tickets
from farebox.plans import changes
from farebox.plans.sql import reference_sql
from farebox.sources.tables import Tables
from farebox.streaming import jobs
from farebox.streaming.sources import event_time, wall_clock
from tests.oracle import assert_same, normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def _landing(sf_small, name, parts, reverse=False):
    """A folder holding ``parts`` files of a table, as a feed delivers them."""
    folder = tempfile.mkdtemp(prefix="farebox-feed-")
    table = pq.read_table(os.path.join(sf_small, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks.reverse()
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _base_with(sf_small, folder, name):
    """A data folder whose ``name`` table is the landing folder; the other tables are linked as they are."""
    base = tempfile.mkdtemp(prefix="farebox-base-")
    for f in os.listdir(sf_small):
        os.symlink(os.path.join(sf_small, f), os.path.join(base, f))
    os.unlink(os.path.join(base, f"{name}.parquet"))
    os.symlink(folder, os.path.join(base, f"{name}.parquet"))
    return base


def test_change_feed_in_batches_survives_a_restart(spark, sf_small):
    # Files arrive newest first, so most rows are late relative to the ones before them.
    feed = _landing(sf_small, "ticket_changes", 4, reverse=True)
    base_dir = _base_with(sf_small, feed, "ticket_changes")
    out = tempfile.mkdtemp(prefix="farebox-out-")
    t = Tables(spark, base_dir)
    places = jobs.StreamPlaces(spark, base_dir, "change_feed", out)
    stream = lambda: jobs.table_stream(spark, base_dir, "ticket_changes", max_files_per_trigger=1)
    first = jobs.start_change_feed(stream(), t.tickets, places, trigger={"processingTime": "0 seconds"})
    while first.lastProgress is None or first.lastProgress["batchId"] < 1:
        first.awaitTermination(0.5)
    first.stop()
    second = jobs.start_change_feed(stream(), t.tickets, places)
    second.awaitTermination()
    assert _rows(jobs.current_tickets(spark, t.tickets, places)) == \
        _rows(changes.apply_ticket_changes(Tables(spark, sf_small), write=False))
    assert _rows(jobs.current_audit(spark, places)) == \
        _rows(changes.ticket_change_audit(Tables(spark, sf_small)))


def test_daily_revenue_counts_repeated_deliveries_once(spark, sf_small):
    feed = _landing(sf_small, "tickets", 3)
    base_dir = _base_with(sf_small, feed, "tickets")
    out = tempfile.mkdtemp(prefix="farebox-out-")
    got = jobs.stream_daily_revenue(spark, base_dir, out_dir=out, max_files_per_trigger=1)
    again = jobs.stream_daily_revenue(spark, base_dir, out_dir=out, max_files_per_trigger=1)
    t = Tables(spark, sf_small)
    want = (unique_tickets(t.tickets).groupBy("purchase_date")
            .agg(F.count("*").alias("tickets"),
                 F.sum("final_price").cast("decimal(20,2)").alias("revenue"),
                 F.count_if(F.col("customer_id").isNull()).alias("guest_tickets")))
    assert _rows(got) == _rows(want) == _rows(again)


def test_hourly_counts_and_alerts_over_a_feed_in_arrival_order(spark, sf_small):
    # Arrival order carries rows up to 72 hours late, which the windows accept.
    feed = _landing(sf_small, "ticket_changes", 3)
    base_dir = _base_with(sf_small, feed, "ticket_changes")
    out = tempfile.mkdtemp(prefix="farebox-out-")
    t = Tables(spark, sf_small)
    counts = jobs.stream_change_counts_by_hour(spark, base_dir, out_dir=out,
                                               max_files_per_trigger=1)
    want = (t.ticket_changes.dropDuplicates(["change_id"])
            .groupBy(F.date_trunc("hour", "changed_at").cast("timestamp_ntz").alias("window_start"),
                     "op").agg(F.count("*").alias("changes")))
    assert _rows(counts) == _rows(want)
    alerts = jobs.stream_price_change_alerts(spark, base_dir, out_dir=out, max_files_per_trigger=1)
    expected = changes.price_change_attempts(t).select("change_id")
    assert _rows(alerts.select("change_id")) == _rows(expected)


def test_alerts_keep_changes_that_arrive_very_late(spark, sf_small):
    feed = _landing(sf_small, "ticket_changes", 3, reverse=True)
    base_dir = _base_with(sf_small, feed, "ticket_changes")
    out = tempfile.mkdtemp(prefix="farebox-out-")
    alerts = jobs.stream_price_change_alerts(spark, base_dir, out_dir=out, max_files_per_trigger=1)
    expected = changes.price_change_attempts(Tables(spark, sf_small)).select("change_id")
    assert _rows(alerts.select("change_id")) == _rows(expected)


def test_rerun_resumes_and_a_new_output_folder_starts_over(spark, sf_small, scratch):
    want = _rows(changes.apply_ticket_changes(Tables(spark, sf_small), write=False))
    first = tempfile.mkdtemp(prefix="farebox-out-")
    second = tempfile.mkdtemp(prefix="farebox-out-")
    for out in (first, first, second):
        assert _rows(jobs.stream_ticket_changes(spark, sf_small, out_dir=out)) == want


def test_compacted_processor_tables_give_the_same_results(spark, sf_small):
    from farebox.sources.store import latest_compaction

    feed = _landing(sf_small, "ticket_changes", 5, reverse=True)
    base_dir = _base_with(sf_small, feed, "ticket_changes")
    out = tempfile.mkdtemp(prefix="farebox-out-")
    t = Tables(spark, base_dir)
    places = jobs.StreamPlaces(spark, base_dir, "change_feed", out)
    for _ in range(2):  # a restart in between: the second run has nothing new to do
        stream = jobs.table_stream(spark, base_dir, "ticket_changes", max_files_per_trigger=1)
        query = jobs.start_change_feed(stream, t.tickets, places, compact_every=2)
        query.awaitTermination()
    assert latest_compaction(spark, places.sink, "change_log")[0] == 4
    assert _rows(jobs.current_tickets(spark, t.tickets, places)) == \
        _rows(changes.apply_ticket_changes(Tables(spark, sf_small), write=False))
    assert _rows(jobs.current_audit(spark, places)) == \
        _rows(changes.ticket_change_audit(Tables(spark, sf_small)))


def test_a_batch_reads_only_the_buckets_it_touches(spark, sf_small):
    out = tempfile.mkdtemp(prefix="farebox-out-")
    t = Tables(spark, sf_small)
    places = jobs.StreamPlaces(spark, sf_small, "change_feed", out)
    base = jobs.base_snapshot(t.tickets, places, jobs.bucket_count(places))
    again = jobs.base_snapshot(t.tickets, places, jobs.bucket_count(places))
    assert base == again
    read = spark.read.schema(jobs._BASE_SCHEMA).parquet(base).where(F.col("_bucket").isin([1, 5]))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_bucket" in plan.split("PartitionFilters: [")[1]
    assert read.count() == unique_tickets(t.tickets).where(
        F.pmod(F.xxhash64("ticket_id"), F.lit(jobs.bucket_count(places))).isin([1, 5])).count()


def test_a_restart_with_other_shuffle_partitions_loses_no_ticket(spark, sf_small):
    """The second run finds the tickets that the first one laid out, whatever the session says now."""
    feed = _landing(sf_small, "ticket_changes", 4)
    base_dir = _base_with(sf_small, feed, "ticket_changes")
    places = jobs.StreamPlaces(spark, base_dir, "change_feed", tempfile.mkdtemp(prefix="farebox-out-"))
    t, before = Tables(spark, base_dir), spark.conf.get("spark.sql.shuffle.partitions")
    *early, late = sorted(os.listdir(feed))
    delivered = tempfile.mkdtemp(prefix="farebox-feed-")
    stream = spark.readStream.schema(jobs.SCHEMAS["ticket_changes"]).parquet(delivered)
    try:
        for name in early:
            shutil.copy(os.path.join(feed, name), delivered)
        jobs.start_change_feed(stream, t.tickets, places).awaitTermination()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        shutil.copy(os.path.join(feed, late), delivered)
        jobs.start_change_feed(stream, t.tickets, places).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert _rows(jobs.current_tickets(spark, t.tickets, places)) == \
        _rows(changes.apply_ticket_changes(Tables(spark, sf_small), write=False))
    assert _rows(jobs.current_audit(spark, places)) == \
        _rows(changes.ticket_change_audit(Tables(spark, sf_small)))


def test_hours_are_the_feeds_own_in_a_zone_with_odd_minutes(spark):
    from farebox.streaming.sources import event_time, wall_clock

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Kathmandu", "America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.sql("SELECT TIMESTAMP_NTZ '2017-03-01 10:20:00' AS at").select(
                F.window(event_time("at"), "1 hour").alias("w")).select(
                wall_clock(F.col("w.start")).cast("string")).first()
            assert row[0] == "2017-03-01 10:00:00", zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_guard_notices_are_corrected_by_late_updates_and_survive_a_restart(spark, sf_small):
    base_dir = _base_with(sf_small, _landing(sf_small, "ticket_changes", 4, reverse=True), "ticket_changes")
    out = tempfile.mkdtemp(prefix="farebox-out-")
    places = jobs.StreamPlaces(spark, base_dir, "price_guard_notices", out)
    tickets = Tables(spark, base_dir).tickets
    stream = lambda: jobs.table_stream(spark, base_dir, "ticket_changes", max_files_per_trigger=1)
    first = jobs.start_price_guard_notices(stream(), tickets, places, trigger={"processingTime": "0 seconds"})
    while first.lastProgress is None or first.lastProgress["batchId"] < 1:
        first.awaitTermination(0.5)
    first.stop()
    jobs.start_price_guard_notices(stream(), tickets, places).awaitTermination()
    assert_same(jobs.read_price_guard_notices(spark, places), reference_sql("stream_price_guard_notices"), sf_small)


def test_a_late_update_joins_two_bursts(spark, tmp_path):
    def batch(number, *minutes):
        rows = [("u", dt.datetime(2018, 1, 1, m // 60, m % 60), m == 30) for m in minutes]
        jobs.notice_batch(spark.createDataFrame(rows, "username string, changed_at timestamp_ntz, refused boolean"), number, str(tmp_path))
        known = jobs.read_batches(spark, str(tmp_path), "notices", jobs._BURST_SCHEMA)
        return sorted((r.burst_start.hour * 60 + r.burst_start.minute, r.burst_end.hour * 60 + r.burst_end.minute, r.updates, r.refused_prices)
                      for r in jobs.latest_bursts(known).collect())
    assert batch(0, 30, 90, 200, 400) == [(30, 90, 2, 1), (200, 200, 1, 0), (400, 400, 1, 0)]
    assert batch(1, 150, 10) == [(10, 200, 5, 1), (400, 400, 1, 0)]
    assert batch(1, 150, 10) == [(10, 200, 5, 1), (400, 400, 1, 0)]  # a repeated batch counts once


def test_hours_stay_whole_where_clocks_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [dt.datetime(2017, 3, 12, 2, 30), dt.datetime(2017, 11, 5, 1, 30), dt.datetime(2018, 1, 5, 23, 59, 59)]
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        starts = rows.select(wall_clock(F.window(event_time("t"), "1 hour")["start"])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in starts] == [t.replace(minute=0, second=0) for t in times]
