"""Loading raw extracts into clean tables, with a quarantine for rule breakers.

Each ingest reads the extract with its declared schema, removes repeated
deliveries where the table has them, evaluates the table's rules in one pass
(a list of broken rule names per row) and publishes two tables: the clean
rows, partitioned by month so later date filters prune folders, and the
quarantined rows with the names of the rules they break.  Every run writes a
new run folder; the newest is the current table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.quality import Rule
from farebox.plans import model
from farebox.session import checkpoint_dir
from farebox.sources.schemas import SCHEMAS
from farebox.sources.store import job_root, new_run_id, publish, runs
from farebox.sources.tables import Tables, as_tables


@dataclass
class IngestResult:
    clean_path: str
    quarantine_path: str
    clean: DataFrame


def broken_rules(rules: list[Rule]) -> Column:
    return F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))


def _ingest(t, name: str, rows: DataFrame, rules: list[Rule], month_of: str | None,
            out_dir: str | None, key: str | None = None) -> IngestResult:
    """Flag, split and publish ``rows``.

    With ``month_of``, rows are range-partitioned on (date, key) and copies
    are removed after that (``key`` given): the deduplication accepts the
    range partitioning, so one shuffle both removes copies and leaves each
    task with a short run of dates, which keeps the written files few.
    """
    columns = [f.name for f in SCHEMAS[name].fields]
    if month_of:
        rows = rows.withColumn("month", F.date_format(month_of, "yyyy-MM"))
        n = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(n, month_of, key or columns[0])
    if key:
        rows = rows.distinct()
    flagged = rows.withColumn("broken_rules", broken_rules(rules))
    # Both outputs come from the same flagged rows: write them once to the shared
    # checkpoint folder instead of reading and deduplicating the extract twice.
    checkpoint_dir(t.spark)
    flagged = flagged.checkpoint()
    extra = ["month"] if month_of else []
    clean = flagged.where(F.size("broken_rules") == 0).select(*columns, *extra)
    quarantine = flagged.where(F.size("broken_rules") > 0).select(*columns, "broken_rules")
    root = job_root(t.spark, out_dir)
    run = new_run_id()
    # Month folders, then one folder per date: a filter on the date column
    # is then a partition filter, so readers skip whole folders.
    parts = ["month", month_of] if month_of else []
    clean_path = publish(clean, root, f"{name}_clean", run=run, partition_by=parts)
    quarantine_path = publish(quarantine, root, f"{name}_quarantine", run=run)
    return IngestResult(clean_path, quarantine_path, read_clean(t.spark, clean_path, name))


def read_clean(spark, path: str, name: str) -> DataFrame:
    """A published clean table with its declared column types (partition
    folders supply the month and date columns)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def clean_tables(spark, out_dir: str, base_dir: str) -> Tables:
    """Tables whose tickets, trips and customers are the newest published clean
    runs under ``out_dir``; the other tables come from ``base_dir``.

    Reports run on these tables read only the date folders their filters
    select.
    """
    frames = {}
    for name in ("tickets", "trips", "customers"):
        found = runs(spark, out_dir, f"{name}_clean")
        if found:
            frames[name] = read_clean(spark, found[-1], name)
    return Tables(spark, base_dir, frames)


def ingest_tickets(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Clean ticket table: one row per ticket_id that breaks no ticket rule."""
    t = as_tables(source, base_dir)
    return _ingest(t, "tickets", t.tickets, model.ticket_rules(), "purchase_date", out_dir,
                   key="ticket_id").clean


def ingest_trips(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Clean trip table: trips in the allowed years with a bus and a route."""
    t = as_tables(source, base_dir)
    return _ingest(t, "trips", t.trips, model.trip_rules(), "date", out_dir).clean


def ingest_customers(source, base_dir=None, *, out_dir: str | None = None) -> DataFrame:
    """Clean customer table: customers breaking no customer rule, emails unique."""
    t = as_tables(source, base_dir)
    repeated = (t.customers.groupBy("email").agg(F.count("*").alias("_n"))
                .where(F.col("_n") > 1).select("email", F.lit(True).alias("_repeated")))
    rows = t.customers.join(repeated, "email", "left").select(
        *t.customers.columns, F.coalesce("_repeated", F.lit(False)).alias("_repeated"))
    rules = model.customer_rules() + [Rule("email_unique", ~F.col("_repeated"))]
    result = _ingest(t, "customers", rows, rules, None, out_dir)
    return result.clean
