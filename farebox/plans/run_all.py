"""Run every report and view with its defaults and publish each result.

Each report is written to its own table folder (a new run folder per run,
so the newest run replaces what readers see), and a manifest of the run
records which reports were written and how many rows each has.

Repeated ticket deliveries are removed once for all reports: the unique
tickets are written bucketed by ticket_id, and every report's own
deduplication then runs on the bucketed table without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.operators.dedup import unique_tickets
from farebox.plans import reports, views
from farebox.sources.store import job_root, new_run_id, publish, publish_bucketed
from farebox.sources.tables import as_tables

REPORTS = {
    "trips_in_occupancy_band": reports.trips_in_occupancy_band,
    "top_trips_by_revenue": reports.top_trips_by_revenue,
    "route_revenue_tails": reports.route_revenue_tails,
    "age_discount_total": reports.age_discount_total,
    "monthly_registered_ratio": reports.monthly_registered_ratio,
    "busiest_route_per_weekday": reports.busiest_route_per_weekday,
    "best_departure_per_weekday": reports.best_departure_per_weekday,
    "underfilled_trips": reports.underfilled_trips,
    "weekend_load_by_week": reports.weekend_load_by_week,
    "top_sellers_full_fare": reports.top_sellers_full_fare,
    "top_sellers_discount_revenue": reports.top_sellers_discount_revenue,
    "top_cabin_type": reports.top_cabin_type,
    "top_guest_location_per_weekday": reports.top_guest_location_per_weekday,
    "registered_majority_trips": reports.registered_majority_trips,
    "top_location_types": reports.top_location_types,
    "peak_guest_hour_per_weekday": reports.peak_guest_hour_per_weekday,
    "top_guest_discounts": reports.top_guest_discounts,
    "missed_by_purchase_hour": reports.missed_by_purchase_hour,
    "top_customers": reports.top_customers,
    "most_delayed_routes": reports.most_delayed_routes,
    "fewest_missed_routes": reports.fewest_missed_routes,
    **views.VIEWS,
}


def run_all_reports(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Write every report to ``<root>/reports/<name>``; return report_name, rows_written."""
    t = as_tables(source, base_dir)
    root = job_root(t.spark, out_dir)
    run = new_run_id()
    buckets = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    tickets = publish_bucketed(unique_tickets(t.tickets, by_key=True), root, "reports/_unique_tickets",
                               "ticket_id", buckets, run=run)
    t = t.with_table("tickets", tickets)
    written = []
    for name, report in REPORTS.items():
        path = publish(report(t), root, f"reports/{name}", run=run)
        written.append((name, t.spark.read.parquet(path).count(), path))
    manifest = t.spark.createDataFrame(
        written, "report_name string, rows_written bigint, path string")
    publish(manifest.coalesce(1), root, "reports/_manifest", run=run)
    return manifest.select("report_name", "rows_written")
