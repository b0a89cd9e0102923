"""Comparing query results as multisets of rows, with float tolerance."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(row[i] for i in idx) for row in rel.fetchall()]


def assert_same_rows(left, right, places: int = 6, show: int = 5):
    """Multiset equality after rounding floats to ``places`` decimals."""
    a = Counter(tuple(_norm(v, places) for v in row) for row in left)
    b = Counter(tuple(_norm(v, places) for v in row) for row in right)
    if a != b:
        only_a = list((a - b).elements())[:show]
        only_b = list((b - a).elements())[:show]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(b.values())} rows\n"
            f"only in first: {only_a}\nonly in second: {only_b}")
