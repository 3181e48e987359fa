"""Top-k overall and top-k per group.

``top_k`` keeps ``orderBy`` next to ``limit`` so that Spark plans a
``TakeOrderedAndProject`` (each task keeps only k rows).  ``top_k_per_group``
filters directly on ``row_number`` so Spark inserts a ``WindowGroupLimit``
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int = 1, rank_col: str = "_rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .drop(rank_col))
