"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["visitor_logs", "late_visitor_logs", "user_table", "run_params"]


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row: tuple):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def as_multiset(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    out.sort(key=_key)
    return out


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> None:
    """Equal as multisets of rows, same column count; float noise ignored."""
    spark_rows = as_multiset(tuple(r) for r in df.collect())
    duck_rows = as_multiset(duckdb_rows(sql, folder))
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)}, duckdb {len(duck_rows)}"
    if spark_rows != duck_rows:
        s, d = set(spark_rows), set(duck_rows)
        raise AssertionError(f"rows differ; only in spark: {list(s - d)[:3]}; only in duckdb: {list(d - s)[:3]}")
