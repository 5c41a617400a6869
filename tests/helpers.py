"""Comparison helpers: Spark results against DuckDB equivalent SQL."""

from __future__ import annotations

import math
import os

import duckdb
import datetime

TABLES = ["invoice_lines", "invoice_files", "chunk_results"]


class Expected:
    """Rows and column names of a DuckDB result, as plain Python values."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck(tables: str, sql: str) -> Expected:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Expected(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in records]


def _key(row):
    return tuple(
        (v is None, isinstance(v, (int, float)), round(float(v), 4) if isinstance(v, (int, float)) else str(v))
        for v in row
    )


def same_values(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_values(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: Expected, ordered: bool = False) -> None:
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    got, exp = rows_of(spark_df.collect()), rows_of(expected.rows)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert same_values(g, e), f"{g} != {e}"
