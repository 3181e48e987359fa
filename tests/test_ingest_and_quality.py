"""Ingest jobs split every input row into clean or quarantined; checks count exactly."""

from __future__ import annotations

import tempfile

import pandas as pd

from farebox.plans import ingest
from farebox.sources.store import runs
from farebox.sources.tables import Tables


def test_ingest_tickets_partitions_clean_and_quarantine(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="farebox-ingest-")
    t = Tables(spark, odd_dir)
    clean = ingest.ingest_tickets(t, out_dir=out)
    quarantine = spark.read.parquet(runs(spark, out, "tickets_quarantine")[-1])
    ids_in = {r.ticket_id for r in t.tickets.select("ticket_id").distinct().collect()}
    ids_clean = {r.ticket_id for r in clean.select("ticket_id").collect()}
    ids_bad = {r.ticket_id for r in quarantine.select("ticket_id").collect()}
    assert ids_clean | ids_bad == ids_in and not (ids_clean & ids_bad)
    assert clean.count() == len(ids_clean)
    assert quarantine.where("size(broken_rules) = 0").count() == 0
    clean_path = runs(spark, out, "tickets_clean")[-1]
    assert any("month=" in f for f in spark.read.parquet(clean_path).inputFiles())
    ingest.ingest_tickets(t, out_dir=out)
    assert len(runs(spark, out, "tickets_clean")) == 2


def test_ingest_customers_and_trips_keep_every_row_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="farebox-ingest-")
    t = Tables(spark, odd_dir)
    for job, name in ((ingest.ingest_customers, "customers"), (ingest.ingest_trips, "trips")):
        clean = job(t, out_dir=out)
        bad = spark.read.parquet(runs(spark, out, f"{name}_quarantine")[-1])
        assert clean.count() + bad.count() == t.table(name).count()


def test_reports_on_clean_tables_read_only_the_dates_they_need(spark, odd_dir):
    from farebox.plans import reports
    from tests.oracle import normalize

    out = tempfile.mkdtemp(prefix="farebox-ingest-")
    raw = Tables(spark, odd_dir)
    ingest.ingest_tickets(raw, out_dir=out)
    clean = ingest.clean_tables(spark, out, odd_dir)
    df = reports.top_sellers_full_fare(clean)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_date" in plan
    assert "(purchase_date#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    same_rows = raw.with_table("tickets", raw.tickets.join(
        clean.tickets.select("ticket_id"), "ticket_id", "left_semi"))
    assert normalize([tuple(r) for r in df.collect()]) == normalize(
        [tuple(r) for r in reports.top_sellers_full_fare(same_rows).collect()])
