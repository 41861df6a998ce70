"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(v, places: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, places)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, places: int = 9) -> list:
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def duck_rows(rel, places: int = 9) -> list:
    return sorted((tuple(norm(x, places) for x in r) for r in rel.fetchall()), key=repr)
