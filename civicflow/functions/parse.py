"""Safe parsing of text fields: bad input becomes null instead of failing.

Spark's casts accept more than the source formats (a bare year is a valid
timestamp, ``1d`` a valid double), so each parse is guarded by a pattern
and then done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.text import strip

# ISO local date-time: date, 'T' or a space, time to the second, optional
# fraction.  Impossible calendar values are rejected by the cast itself.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INTEGRAL_PATTERN = r"^[+-]?\d+(\.0*)?$"


def parse_iso_timestamp(c: Column) -> Column:
    """Parse an ISO local date-time into ``timestamp_ntz``; else null."""
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_decimal(c: Column) -> Column:
    """Parse a plain decimal number into a double; ``NaN`` and words are null."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_integral(c: Column) -> Column:
    """Parse an integral number ('07' and '7.0' give 7) into an int; else null."""
    s = strip(c)
    whole = F.regexp_extract(s, r"^([+-]?\d+)", 1)
    return F.when(s.rlike(INTEGRAL_PATTERN), whole.try_cast("int"))
