"""Comparison of Spark results with DuckDB results of the check SQL beside each job."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

STAR_TABLES = [
    "discharge_fact", "dim_hospital", "dim_patient", "dim_diagnosis", "dim_procedure", "dim_drg", "dim_payment",
    "discharge_delivery", "discharge_time",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in STAR_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> list[dict]:
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return {k: norm(x) for k, x in zip(v["key"], v["value"])}
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row: dict, cols):
    out = []
    for c in cols:
        v = norm(row.get(c))
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if not math.isnan(v) else "nan"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(actual: list[dict], expected: list[dict], keys=None, rel=1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not actual:
        return
    cols = list(expected[0].keys())
    assert list(actual[0].keys()) == cols, f"columns {list(actual[0].keys())} != {cols}"
    order = keys or cols
    a = sorted(actual, key=lambda r: _sort_key(r, order))
    e = sorted(expected, key=lambda r: _sort_key(r, order))
    for ra, re_ in zip(a, e):
        for c in cols:
            assert same(ra[c], re_[c], rel), f"column {c}: {ra[c]!r} != {re_[c]!r}\nactual {ra}\nexpected {re_}"


def check_job(spark, data_dir, job, sql, keys=None, rel=1e-9):
    actual = spark_rows(job(spark, data_dir))
    expected = duck_rows(data_dir, sql)
    assert_same(actual, expected, keys, rel)
    return actual
