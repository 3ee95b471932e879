"""Comparing a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

PLANS_DIR = Path(__file__).resolve().parent.parent / "kith" / "plans"

TABLES = (
    "friend_lists",
    "adjacency_lines",
    "book_lines",
    "book_files",
    "run_log",
    "lookup_requests",
)


def data_root(scale: str) -> str:
    """The folder of tables at ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(root, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def difference(spark_df, sql: str, root: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset with the same columns."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, root)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    s, d = normalise(s_rows), normalise(d_rows)
    if s == d:
        return None
    only_s = list((s - d).items())[:5]
    only_d = list((d - s).items())[:5]
    return (
        f"{sum(s.values())} spark rows vs {sum(d.values())} sql rows; "
        f"only in spark: {only_s}; only in sql: {only_d}"
    )
