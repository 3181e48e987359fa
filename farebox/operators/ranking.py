"""Ranking all rows of a large table against each other.

A plain ``percent_rank`` without groups sorts every row in one task.  Here equal
values are counted first, so a value that many rows share is one row.  The different
values are dealt over tasks in order; each task adds up its own counts, and what lies
in the ranges before it is a table with one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import checkpoint_dir


def rows_below(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """_value, _below and _everyone: each different value, the rows with a lower one, and all rows.

    NULL is the lowest value.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled; the checkpoint fixes them for both uses.
    counted = (df.groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_rows")).repartitionByRange(n, "_value")
               .withColumn("_range", F.spark_partition_id()).checkpoint())
    ranges = counted.groupBy("_range").agg(F.sum("_rows").alias("_sum")).select(
        "_range", (F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum")).alias("_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("_everyone"))
    within = F.sum("_rows").over(Window.partitionBy("_range").orderBy("_value")) - F.col("_rows")
    return (counted.withColumn("_within", within).join(F.broadcast(ranges), "_range")
            .select("_value", (F.col("_before") + F.col("_within")).alias("_below"), "_everyone"))


def with_percent_rank(df: DataFrame, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with the share of all other rows that have a lower ``value``; 0 for a single row."""
    ranked = rows_below(df, value, partitions)
    share: Column = F.when(F.col("_everyone") > 1, F.col("_below") / (F.col("_everyone") - 1)).otherwise(F.lit(0.0))
    return (df.join(ranked, F.col(value).eqNullSafe(F.col("_value")))
            .select(*df.columns, share.cast("double").alias(name)))
