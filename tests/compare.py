"""Compare a Spark result with the reference DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("posts", "post_types", "users")


def data_dir(name: str) -> str:
    """A folder of test tables below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalize(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return normalize(v.asDict())
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    rows = Counter(tuple(normalize(r[c]) for c in cols) for r in df.collect())
    return cols, rows


def duckdb_rows(con, sql: str, cols: list[str]) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    index = {n.lower(): i for i, n in enumerate(names)}
    missing = [c for c in cols if c.lower() not in index]
    if missing:
        raise AssertionError(f"reference SQL lacks columns {missing}; has {names}")
    rows = Counter(tuple(normalize(r[index[c.lower()]]) for c in cols) for r in rel.fetchall())
    return names, rows


def diff(df, con, sql: str, show: int = 5) -> str | None:
    """None when the results are equal as multisets of rows, else a short report."""
    cols, got = spark_rows(df)
    _, want = duckdb_rows(con, sql, cols)
    if got == want:
        return None
    extra = list((got - want).items())[:show]
    lacking = list((want - got).items())[:show]
    return (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"unexpected {extra}; missing {lacking}"
    )
