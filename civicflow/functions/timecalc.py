"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

Differences are taken in whole microseconds, so results never depend on the
session time zone and integer arithmetic stays exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def as_ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, an ISO string or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / 1e6 / 3600.0


def floor_div(num: Column, den: int | Column) -> Column:
    """Exact floor division of integers, also for negative numerators."""
    den_c = den if isinstance(den, Column) else F.lit(den)
    return ((num - F.pmod(num, den_c)) / den_c).cast("long")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``, floored."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)
