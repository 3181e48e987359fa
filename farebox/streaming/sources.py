"""Streaming reads of the ticketing tables.

A table stored as a folder streams every new file dropped into it.  A table
stored as one Parquet file is addressed through a one-file glob, so the file
source treats it as a finished feed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.schemas import SCHEMAS
from farebox.sources.store import is_directory


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if not is_directory(spark, path):
        path = f"{base_dir.rstrip('/')}/{name}[.]parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def feed_id(*parts: str) -> str:
    """A stable short id for a source, used to name its checkpoints and sinks."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def event_time(col: str) -> Column:
    """A zone-less timestamp as an event time whose UTC wall clock equals it.

    Watermarks need TIMESTAMP.  Naming UTC in the text keeps hour windows aligned to
    the feed's own hours in any session time zone, summer time included.
    """
    return F.concat(F.col(col).cast("string"), F.lit("Z")).cast("timestamp")


def wall_clock(col: Column) -> Column:
    """The inverse of ``event_time`` for whole seconds: back to a zone-less timestamp."""
    since = F.make_dt_interval(secs=F.unix_seconds(col).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since
