"""Helpers for tests: the test-data folder, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from pathlib import Path

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'odd', ...) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(base_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v.to_integral() else v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", decimal.Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, int):
        return ("num", decimal.Decimal(v).normalize())
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, _dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), norm_text_number(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(norm(x) for x in v))
    return ("s", str(v))


def norm_text_number(x):
    """Map values are JSON scalars as text; numbers compare by value."""
    if x is None:
        return None
    try:
        d = decimal.Decimal(x)
        if d.is_finite():
            return ("num", d.normalize())
    except (decimal.InvalidOperation, ValueError):
        pass
    return ("s", x)


def rows_of(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    recs = [dict(zip(names, t)) for t in rel.fetchall()]
    return rows_of(recs, columns)


def diff(a, b, limit=5):
    """Describe the multiset difference of two sorted row lists ('' when equal)."""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return (f"rows {len(a)} vs {len(b)}\n only spark: {only_a}\n only sql: {only_b}")
