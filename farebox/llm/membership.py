"""A fixed-size bitmap of hash values, to skip values that are surely absent.

Its size is a parameter and doesn't grow with the data, so it can be broadcast.
A fuller bitmap lets more absent values through; what follows it must be exact.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_BITS = 32768  # bits in one bitmap of Spark's bitmap functions


def filter_bits(hashes: int) -> int:
    """Bits of a bitmap, as a power of two, of which ``hashes`` values with two bits each fill a thirty-second at most.

    Then one absent value in a thousand gets through.  Above 2**30 bits more do.
    """
    return min(30, max(24, math.ceil(math.log2(hashes + 1)) + 6))


def bitmap_of(values: DataFrame, column: str, bits: int) -> Broadcast:
    """The lowest ``bits`` bits of a long column as a broadcast bitmap of 2**bits bits."""
    slot = F.pmod(F.col(column), F.lit(1 << bits)) + 1
    parts = (values.groupBy(F.bitmap_bucket_number(slot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")).collect())
    bitmap = np.zeros(max(1 << bits, ROW_BITS) // 8, np.uint8)
    for row in parts:
        at = (row["part"] - 1) * ROW_BITS // 8
        bitmap[at:at + ROW_BITS // 8] = np.frombuffer(row["bitmap"], np.uint8)
    return values.sparkSession.sparkContext.broadcast((bits, bitmap))


def may_hold(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    bits, content = bitmap.value
    slot = hashes & np.uint64((1 << bits) - 1)
    return (content[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
