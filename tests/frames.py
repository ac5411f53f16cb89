"""Comparison of result sets from two engines, with a tolerance for doubles."""

import datetime as dt
import math

import duckdb

FEED_TABLES = ("balance_feed", "flow_feed", "feed_files", "investors", "accounts")


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [dict(zip(columns, row)) for row in cur.fetchall()]


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return value.item()
    return value


def _sort_key(row, columns):
    out = []
    for c in columns:
        v = _norm(row[c])
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):+024.6f}"))
        else:
            out.append((1, str(v)))
    return out


def same_value(a, b, rel=1e-9, abs_tol=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(columns, left, right, keys=None):
    """Rows of ``left`` and ``right`` (lists of dicts) match as multisets, doubles within tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    order = list(keys) if keys else [c for c in columns]
    left = sorted(left, key=lambda r: _sort_key(r, order))
    right = sorted(right, key=lambda r: _sort_key(r, order))
    for lrow, rrow in zip(left, right):
        for c in columns:
            assert same_value(lrow[c], rrow[c]), f"{c}: {lrow} vs {rrow}"
