"""Compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("ventas", "ventas_actuales", "cxc_documentos", "hojas", "tipos_cambio")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, duck_rows, columns):
    """Multiset comparison with float tolerance; returns a list of problems (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count spark={len(left)} reference={len(right)}")
    for a, b in zip(left, right):
        if not _close(a, b):
            diffs = [f"{c}: {x!r} != {y!r}" for c, x, y in zip(columns, a, b) if not _close(x, y)]
            problems.append("; ".join(diffs))
            if len(problems) > 5:
                break
    return problems


def check(df, sql: str, tables_dir: str):
    """Run both sides; return the list of problems."""
    columns = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(tables_dir)
    rel = con.sql(sql)
    duck_cols = rel.columns
    problems = []
    if [c.lower() for c in duck_cols] != [c.lower() for c in columns]:
        problems.append(f"columns spark={columns} reference={duck_cols}")
    duck_rows = rel.fetchall()
    return problems + compare_rows(spark_rows, duck_rows, columns)
