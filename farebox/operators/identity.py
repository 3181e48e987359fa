"""Consecutive surrogate keys without a single-partition sort.

Rows are range-partitioned on the ordering key and sorted within each
partition; a row's position inside its partition comes from
``monotonically_increasing_id`` (consecutive within a partition), and each
partition's offset is the running total of the partition sizes before it.
The offsets table has one row per partition, a number this operator sets,
so broadcasting it is bounded.  The ids are repeatable: the same input and
ordering give the same ids, because the ordering key is total and a sampled
range partitioning is checkpointed before it is used twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def consecutive_ids(df: DataFrame, order: Sequence[str | Column], id_col: str,
                    start_after: int | Column = 0, partitions: int | None = None,
                    follow_order: bool = True) -> DataFrame:
    """Add ``id_col`` = start_after + 1, 2, ... following ``order`` (which must be a total order).

    With ``follow_order=False`` the ids are still repeatable but need not
    follow ``order`` across partitions; rows are then hash-partitioned, which
    saves the sampling pass a range partitioning needs.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled, and Spark may plan each use of a repartitioning
    # differently; checkpointing the partitioned rows fixes them once, so the
    # partition sizes and the rows always agree.
    checkpoint_dir(spark)
    spread = (df.repartitionByRange(n, *order) if follow_order
              else df.repartition(n, *order)).checkpoint(eager=True)
    ranged = (spread.sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)))
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row per partition: the window and the broadcast are bounded by ``n``.
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (base + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_part", "_pos", "_offset"))
