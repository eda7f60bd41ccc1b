"""Compare a Spark DataFrame with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("raw_user_events", "raw_orders", "raw_identity_map", "customer_base", "refresh_runs")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (same columns), otherwise a short description."""
    cols, expected = rows_of_sql(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    got = rows_of_spark(spark_df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"rows spark={len(got)} sql={len(expected)}; only in spark: {only_spark}; "
            f"only in sql: {only_sql}")
