"""Spark session settings and the shared folders a job writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, skew-join splitting covers the hot
# customer and route keys, a fixed session time zone keeps dates stable, and
# streaming state (seen ticket and change ids) lives in RocksDB, which spills
# to local disk and checkpoints incrementally instead of holding it in memory.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "farebox",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _on_cluster(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master != "local" and not master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` as the cluster names it.

    Without that setting a local session uses a ``_checkpoints`` folder under
    the job output root; on a cluster that is an error, since executors share
    no local folder.  The folder is also given to the SparkContext when it has
    none, so ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not value and not sc.getCheckpointDir() and _on_cluster(spark):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not value:
        value = sc.getCheckpointDir() or join_path(output_root(spark), "_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables.

    ``farebox.output.dir`` wins; otherwise the session's warehouse folder.  A
    cluster shares that folder whatever its name, as Spark's own tables need it too.
    """
    value = spark.conf.get("farebox.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return value.rstrip("/")


def join_path(root: str, *parts: str) -> str:
    """Join folder names onto a root that may be a URI (``s3a://``, ``hdfs://``)."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
