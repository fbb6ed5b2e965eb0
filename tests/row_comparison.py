"""Comparison of Spark results with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_sort_key)


def rows_of_duck(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_sort_key)


def assert_same(spark_df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same rows (order ignored)."""
    duck_cols = con.sql(sql).columns
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    left, right = rows_of_spark(spark_df, columns), rows_of_duck(con, sql, columns)
    assert len(left) == len(right), (len(left), len(right))
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ; first (spark, sql): {bad[:3]}")
