"""Compare a Spark result with a plain-SQL statement of it, run by DuckDB."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    def one(v):
        if isinstance(v, float):
            return "%.6g" % v
        if isinstance(v, tuple):
            return "(" + ",".join(one(x) for x in v) + ")"
        return repr(v)
    return tuple(one(v) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, folder: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Rows of ``df`` equal the SQL's rows (as a multiset unless ``ordered``)."""
    cols, expected = duck_rows(sql, folder)
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    expected = [tuple(_norm(v) for v in row) for row in expected]
    assert list(df.columns) == cols, (df.columns, cols)
    if not ordered:
        got.sort(key=_key)
        expected.sort(key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert _close(g, e, rel), (g, e)
    return len(got)
