"""Lazy access to the ticketing tables of one data folder.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet`` read with its
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.schemas import SCHEMAS


class Tables:
    """The ticketing tables of one folder, or a set of given DataFrames."""

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/") if base_dir else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.base_dir is None:
            raise KeyError(f"table {name} was not given")
        return f"{self.base_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of these tables with one table replaced."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.base_dir, frames)


def as_tables(source, base_dir: str | None = None) -> Tables:
    """Accept either ``Tables`` or ``(spark, base_dir)``."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, SparkSession):
        if base_dir is None:
            raise ValueError("a data folder is needed with a SparkSession")
        return Tables(source, base_dir)
    raise TypeError(f"expected Tables or SparkSession, got {type(source).__name__}")
