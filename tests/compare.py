"""Comparing a Spark result with a DuckDB result: same columns in the same order, same multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def duckdb_over(source_dir: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float) and math.isfinite(v) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    """Exact values first, then floats at nine significant digits, so near-equal floats align."""
    exact, approx = [], []
    for v in row:
        if v is None:
            exact.append((0, ""))
        elif isinstance(v, float):
            approx.append(f"{v:.9e}")
        else:
            exact.append((1, type(v).__name__ if not isinstance(v, int) else "int", str(v)))
    return (tuple(exact), tuple(approx))


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> int:
    """Fail unless the Spark frame and the SQL give the same rows (floats within ``rel``)."""
    res = con.sql(sql)
    sql_cols = list(res.columns)
    sql_rows = res.fetchall()
    spark_cols = spark_df.columns
    assert list(spark_cols) == sql_cols, f"columns differ: {spark_cols} vs {sql_cols}"
    order = sorted(sql_cols)
    s_idx = [spark_cols.index(c) for c in order]
    q_idx = [sql_cols.index(c) for c in order]
    got = sorted(([_norm(r[i]) for i in s_idx] for r in spark_df.collect()), key=_sort_key)
    want = sorted(([_norm(r[i]) for i in q_idx] for r in sql_rows), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        bad = [c for c, x, y in zip(order, g, w) if not _close(x, y, rel)]
        assert not bad, f"rows differ in {bad}:\n spark {dict(zip(order, g))}\n sql   {dict(zip(order, w))}"
    return len(got)
