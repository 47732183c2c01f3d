"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLE_NAMES = ["user_account", "wallet_account_record", "pay_record", "invoice_index",
               "wallet_user_index", "search_responses", "wallet_account_archive"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = rows_of_duck(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    actual = rows_of_spark(spark_df)
    key = repr
    a, e = sorted(actual, key=key), sorted(expected, key=key)
    if a == e:
        return None
    from collections import Counter
    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:limit]
    missing = list((ce - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(e)}; only in spark {extra}; only in sql {missing}"
