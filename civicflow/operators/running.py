"""Running sums and maxima within groups of any size.

A window over a whole group would put it into one task.  Here each group is
cut into slots along the order; a window runs inside each slot, and a second
one over the small table of slot totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(df: DataFrame, keys: Sequence[str], order: str, slot: Column, value: Column,
            total: Callable[[Column], Column], name: str) -> DataFrame:
    """``df`` with column ``name``: the ``total`` (``F.sum`` or ``F.max``) of
    ``value`` over the rows of the same ``keys`` that come before by ``order``;
    null for the first.

    ``slot`` may not fall as ``order`` rises.  Keys are not null, and ``order``
    has no ties within them."""
    cut = df.withColumns({"_slot": slot, "_value": value})
    where = [*keys, "_slot"]
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    slots = cut.groupBy(*where).agg(total(F.col("_value")).alias("_total")).select(
        *where, total(F.col("_total")).over(earlier.partitionBy(*keys).orderBy("_slot")).alias("_before"))
    inside = total(F.col("_value")).over(earlier.partitionBy(*where).orderBy(order))
    if total is F.max:
        both = F.greatest("_inside", "_before")
    else:
        both = F.coalesce(F.col("_inside") + F.col("_before"), "_inside", "_before")
    return cut.withColumn("_inside", inside).join(slots, where).withColumn(name, both).drop("_slot", "_value", "_inside", "_before")
