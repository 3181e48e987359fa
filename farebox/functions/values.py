"""Rendering column values as text for the audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(df: DataFrame, name: str) -> Column:
    """A value as the audit log stores it.

    Integers in plain digits, dates as YYYY-MM-DD, decimals with their scale
    (127.60) and NULL kept as NULL.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")
