"""Comparing a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from farebox.sources.schemas import SCHEMAS


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*SCHEMAS, "payments", "refunds", "cancellations", "fuel_log", "conversations", "lineitem"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9) if v.as_tuple().exponent < -6 else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, str, dt.date)):
        return v
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, base_dir: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in s_rows] == \
               [tuple(_norm(v) for v in r) for r in d_rows]
    got, want = normalize(s_rows), normalize(d_rows)
    assert len(got) == len(want), (len(got), len(want), got[:5], want[:5])
    assert got == want, [(a, b) for a, b in zip(got, want) if a != b][:5]
