"""Exact half-to-even rounding of ratios of integers.

Rates, percentages and mean hours are ratios of exact integer sums (counts,
microseconds).  Rounding the rational value directly gives the same answer
on every partitioning, where summing doubles in task order would not, and it
breaks ties to even exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def round_ratio_scaled(num, den, places: int, wide: bool = False) -> Column:
    """``num / den * 10**places`` rounded half to even, as an exact long."""
    return _rounded(num, den, places, wide)


def _rounded(num, den, places: int, wide: bool) -> Column:
    # Half to even on |n| / d, sign put back after (the rule is symmetric):
    # q = floor((2|n| + d) / 2d) rounds half up, and an exact tie (2|n| + d
    # divisible by 2d) with an odd q steps back to the even neighbour.
    # Each input appears only a few times, which keeps plans small.
    kind = "decimal(38,0)" if wide else "long"
    n = _col(num).cast(kind) * F.lit(10 ** places)
    d = F.when(_col(den).cast(kind) > 0, _col(den).cast(kind))
    a = F.abs(n)
    t = a * F.lit(2) + d
    dd = d * F.lit(2)
    if wide:
        # Exact decimal quotient (t - t mod dd is a multiple of dd); ``div``
        # would return a long, which a wide sum can exceed.
        q = ((t - t % dd) / dd).cast("decimal(38,0)")
    else:
        q = F.call_function("div", t, dd)
    k = q - F.when((t % dd == 0) & (q % 2 == 1), F.lit(1)).otherwise(F.lit(0))
    return F.when(n < 0, -k).otherwise(k)


def round_ratio(num, den, places: int, wide: bool = False) -> Column:
    """``num / den`` rounded half to even to ``places`` decimals, as a double.

    ``num`` and ``den`` are integral; ``den`` must be positive (the result
    is null when it is zero or null).  ``wide`` computes in decimal(38,0)
    for sums that can overflow a long, such as microsecond totals.
    """
    # One conversion of the exact decimal value, so the double is the
    # nearest one to it even beyond 2**53.
    k = _rounded(num, den, places, wide).cast("decimal(38,0)")
    return (k / F.lit(10 ** places).cast("decimal(38,0)")).cast("double")


def round_half_even(c: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals after scaling,
    the way ``numpy.round`` does; for values that are not integer ratios."""
    scale = float(10 ** places)
    return F.rint(c * scale) / scale
