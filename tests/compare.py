"""Helpers to compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ("restaurants", "reviews", "review_lines", "batch_outputs", "slice_bounds")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == int(v) and abs(v) < 2**53:
        return float(v)
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, data_dir: str, sql: str) -> int:
    """The Spark DataFrame and the statement give the same rows (any order)."""
    cols, rows = duckdb_rows(data_dir, sql)
    spark_cols = df.columns
    assert sorted(spark_cols) == sorted(cols), (spark_cols, cols)
    index = [cols.index(c) for c in spark_cols]
    expected = Counter(tuple(_norm(r[i]) for i in index) for r in rows)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(expected.values())
