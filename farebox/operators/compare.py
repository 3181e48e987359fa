"""Comparing two versions of a table that share a key but no change log.

Both versions are first reduced to checksums, one per slice of the keys.  A checksum
adds up the hashes of the slice's rows, so the rows' order doesn't matter and each
task sums its own part.  Only slices whose checksums differ are then joined row by
row: two nearly equal tables are compared at the cost of scanning them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpoint_dir

SLICES = 1 << 16


def _slice(key: str, slices: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")


def slice_checksums(table: DataFrame, key: str, columns: Sequence[str], slices: int = SLICES) -> DataFrame:
    """_slice, rows and two checksums of the rows whose key falls into each slice.

    NULLs are hashed by their place, so a value that moves to another column counts
    as a difference.  Two independent sums make an unnoticed difference
    about as likely as one in 2**96.
    """
    empty = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))
    row = [key, *columns]
    # Sums of 64-bit hashes as decimals, so they can't overflow.
    total = lambda hashed: F.sum(hashed.cast("decimal(20,0)"))
    return table.groupBy(_slice(key, slices).alias("_slice")).agg(
        F.count("*").alias("rows"), total(F.xxhash64(*row, empty)).alias("sum"),
        total(F.xxhash64(F.lit(1), empty, *reversed(row))).alias("other_sum"))


def differing_slices(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str],
                     slices: int = SLICES) -> DataFrame:
    """_slice: the slices in which the versions differ."""
    sums = slice_checksums(old, key, columns, slices).unionByName(slice_checksums(new, key, columns, slices))
    same = F.count("*") == 2
    for c in ("rows", "sum", "other_sum"):
        same &= F.min(c) == F.max(c)
    return sums.groupBy("_slice").agg(same.alias("_same")).where("not _same").select("_slice")


def compare_versions(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str],
                     slices: int = SLICES) -> DataFrame:
    """key, difference and changed_columns of every row that ``old`` and ``new`` don't share.

    Each version has one row per key.  ``difference`` is added, removed or
    changed; ``changed_columns`` names the columns that differ, in the given order
    with commas between them, and is NULL unless changed.  NULL differs from a
    value and not from NULL; floating-point zeros of either sign are equal.
    """
    checkpoint_dir(old.sparkSession)
    differing = differing_slices(old, new, key, columns, slices).checkpoint()

    def side(table: DataFrame, prefix: str) -> DataFrame:
        # At most ``slices`` numbers, sent to every task: the versions are shuffled by their key alone.
        within = table.withColumn("_slice", _slice(key, slices)).join(F.broadcast(differing), "_slice", "left_semi")
        return within.select(key, F.struct(*columns).alias(prefix))

    both = side(old, "_old").join(side(new, "_new"), key, "full")
    names = F.concat_ws(",", *(F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns))
    kind = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(names != "", "changed")
    return both.select(key, kind.alias("difference"), F.when(kind == "changed", names).alias("changed_columns")).where(
        "difference is not null")
