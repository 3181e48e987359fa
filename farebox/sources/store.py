"""Publishing job outputs as run folders.

Each run of a job writes a new folder ``<root>/<name>/run=<run id>``; run ids
sort by time, so the newest folder is the current table and a rerun replaces
what readers see without deleting anything.  Appending jobs (audit logs) add
run folders to the same table, which readers take whole.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.session import join_path, output_root


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, name: str, *, run: str | None = None,
            partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new run of table ``name``; returns the run folder."""
    path = join_path(root, name, f"run={run or new_run_id()}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """Run folders of a table, oldest first (only runs whose write completed)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    table = jvm.org.apache.hadoop.fs.Path(join_path(root, name))
    fs = table.getFileSystem(conf)
    if not fs.exists(table):
        return []
    found = []
    for status in fs.listStatus(table):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("run=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            found.append(p.toString())
    return sorted(found)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest completed run of a table, or None."""
    found = runs(spark, root, name)
    return spark.read.parquet(found[-1]) if found else None


def current_parts(spark: SparkSession, root: str, name: str) -> list[str]:
    """The newest folder of every partition of a table whose runs each hold some of its partitions.

    A run that rewrites one month leaves the folders of all others as they are.
    """
    newest = {}
    for run in runs(spark, root, name):
        _, path, fs = _fs(spark, run)
        for status in fs.listStatus(path):
            if status.isDirectory() and "=" in status.getPath().getName():
                newest[status.getPath().getName()] = status.getPath().toString()
    return [newest[part] for part in sorted(newest)]


def read_parts(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The current state of such a table; ``schema`` includes the partition column."""
    if not (paths := current_parts(spark, root, name)):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).option("basePath", join_path(root, name)).parquet(*paths)
    return table.select(*schema.fieldNames())


def job_root(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else output_root(spark)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_batch(df: DataFrame, root: str, name: str, batch_id: int,
                partition_by: Sequence[str] = ()) -> str:
    """Write one micro-batch's rows; a retried batch writes a new attempt folder.

    Rows carry ``_batch``.  Readers take one completed attempt per batch, so a
    batch replayed after a failure is neither lost nor counted twice.
    """
    path = join_path(root, name, f"batch={batch_id:012d}", f"attempt=a{uuid.uuid4().hex}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _batch_number(folder_name: str) -> int:
    return int(folder_name.split("=", 1)[1])


def latest_compaction(spark: SparkSession, root: str, name: str) -> tuple[int, str] | None:
    """(last batch covered, folder) of the newest completed compaction of a batch table."""
    found = [p for p in runs(spark, root, f"{name}_compacted")]
    if not found:
        return None
    best = max(found, key=lambda p: int(p.rsplit("run=", 1)[1].split("-", 1)[0]))
    return int(best.rsplit("run=", 1)[1].split("-", 1)[0]), best


def completed_batch_paths(spark: SparkSession, root: str, name: str,
                          after: int = -1) -> list[str]:
    """One completed attempt folder per batch numbered above ``after``, in batch order."""
    jvm, table, fs = _fs(spark, join_path(root, name))
    if not fs.exists(table):
        return []
    chosen = []
    for batch in sorted(fs.listStatus(table), key=lambda s: s.getPath().getName()):
        if not batch.isDirectory() or not batch.getPath().getName().startswith("batch="):
            continue
        if _batch_number(batch.getPath().getName()) <= after:
            continue
        attempts = sorted((a.getPath() for a in fs.listStatus(batch.getPath())
                           if a.isDirectory()), key=lambda p: p.getName())
        for a in attempts:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(a, "_SUCCESS")):
                chosen.append(a.toString())
                break
    return chosen


def read_batches(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """All completed batches of a batch-written table (empty with ``schema`` if none).

    The newest compaction covers the batches up to its number; only the
    batch folders after it are listed and read one by one.
    """
    compacted = latest_compaction(spark, root, name)
    after = compacted[0] if compacted else -1
    parts = []
    if compacted:
        parts.append(spark.read.schema(schema).parquet(compacted[1]).select(*schema.fieldNames()))
    paths = completed_batch_paths(spark, root, name, after=after)
    if paths:
        # The table root is the base path: batch and attempt folders (and any
        # partition folders inside an attempt) are then read consistently.
        df = spark.read.schema(schema).option("basePath", join_path(root, name)).parquet(*paths)
        parts.append(df.select(*schema.fieldNames()))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compact_batches(spark: SparkSession, root: str, name: str, schema, upto: int,
                    partition_by: Sequence[str] = ()) -> str:
    """Fold every batch up to ``upto`` into one compacted run of the table.

    Readers then list and open one folder instead of one per batch.  Rerunning
    it for the same batch writes an equal run, so a retry is harmless.
    """
    rows = read_batches(spark, root, name, schema).where(f"_batch <= {int(upto)}")
    run = f"{int(upto):012d}-{uuid.uuid4().hex[:8]}"
    return publish(rows, root, f"{name}_compacted", run=run, partition_by=partition_by)


def publish_bucketed(df: DataFrame, root: str, name: str, key: str, buckets: int,
                     run: str | None = None) -> DataFrame:
    """Write ``df`` as a new run, bucketed by ``key``, and return it as a table.

    Reading a bucketed table keeps its hash partitioning on ``key``, so a later
    deduplication, aggregation or join on that key needs no shuffle.
    """
    run = run or new_run_id()
    path = join_path(root, name, f"run={run}")
    table = f"{name}_{run}".replace("-", "_").replace("/", "_")
    (df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)
