"""Helpers that compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def first_difference(a: list[tuple], b: list[tuple]) -> str:
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return f"row counts {len(a)} vs {len(b)}; only left: {list(sa - sb)[:3]}; only right: {list(sb - sa)[:3]}"
    for x, y in zip(a, b):
        if x != y:
            return f"{x} != {y}"
    return ""
