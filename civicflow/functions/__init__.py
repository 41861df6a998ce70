"""Column expressions: text cleaning, safe parsing, time arithmetic, exact
rounding and binning.  All are built-in Spark SQL expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from civicflow.functions.text import strip, is_blank, null_if_blank
from civicflow.functions.parse import (
    parse_iso_timestamp, parse_decimal, parse_integral, ISO_TIMESTAMP_PATTERN,
)
from civicflow.functions.timecalc import (
    micros_between, hours_between, floor_div, whole_days_between,
)
from civicflow.functions.rounding import round_ratio, round_ratio_scaled, round_half_even
from civicflow.functions.bins import right_closed_bins

__all__ = [
    "strip", "is_blank", "null_if_blank",
    "parse_iso_timestamp", "parse_decimal", "parse_integral",
    "ISO_TIMESTAMP_PATTERN",
    "micros_between", "hours_between", "floor_div", "whole_days_between",
    "round_ratio", "round_ratio_scaled", "round_half_even", "right_closed_bins",
]
