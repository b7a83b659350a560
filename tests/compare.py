"""Comparing a Spark result with DuckDB SQL over the same stored tables, as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ("event_lines", "company_lines", "batch_meta", "log_lines", "landing_files", "feed_configs",
          "field_contracts")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return collections.Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(spark_df, con, sql: str, show: int = 5) -> str:
    """Empty when equal, else a short description of rows found on one side only."""
    a = spark_rows(spark_df)
    b = duck_rows(con, sql, spark_df.columns)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}; "
            f"spark only {list(only_a.items())[:show]}; duckdb only {list(only_b.items())[:show]}")
