"""Compare a Spark result with DuckDB SQL over the same stored tables, as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "rel_r", "rel_s", "csv_lines", "csv_files", "join_runs", "region", "nation", "customer",
    "supplier", "orders", "lineitem", "documents", "labels", "feed_landings", "feed_lines",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols, expected = sql_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
