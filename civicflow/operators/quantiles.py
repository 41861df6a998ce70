"""Exact medians per group, with bounded memory at any group size.

Equal values are counted first, so the shuffle is balanced even when one
group dominates.  Sums over fixed value ranges then find the range that holds
the middle rank, and only values of that range are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 32  # values of one range; of microseconds, a little over an hour


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null matches null; the keys appear once."""
    named = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    on = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys))
    return left.join(named, on, how).drop(*(f"_r_{k}" for k in keys))


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 out_col: str = "median_x2", weight: Column | None = None) -> DataFrame:
    """Per group, twice the exact median of the non-null integer ``value_col``
    (the sum of the two middle values; an odd count repeats the middle one).

    Returning twice the median keeps the result an exact integer, so the
    caller can divide and round it exactly.  Groups without a value are
    absent.  A row counts as often as ``weight`` says, or once.
    """
    g = list(group_cols)
    # Rows without a value weigh nothing.  A filter would reach the scan and keep
    # Spark from sharing it with other aggregates over the same rows.
    weight = F.when(F.col(value_col).isNotNull(), F.lit(1) if weight is None else weight).otherwise(0)
    counts = (df.select(*g, F.col(value_col).cast("long").alias("_v"), weight.alias("_w"))
              .groupBy(*g, "_v").agg(F.sum("_w").alias("_c"))
              .withColumn("_range", F.shiftright("_v", RANGE_BITS)))
    group = Window.partitionBy(*g)
    ranges = (counts.groupBy(*g, "_range").agg(F.sum("_c").alias("_n"))
              .withColumn("_all", F.sum("_n").over(group))
              .withColumn("_before", F.sum("_n").over(group.orderBy("_range")) - F.col("_n")))
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)

    def holds(rank, size):
        return (F.col("_before") <= rank) & (rank < F.col("_before") + size)

    middle = ranges.where(holds(low, F.col("_n")) | holds(high, F.col("_n"))).drop("_n")
    inside = Window.partitionBy(*g, "_range").orderBy("_v")
    ordered = (join_null_safe(counts, middle, [*g, "_range"])
               .withColumn("_before", F.col("_before") + F.sum("_c").over(inside) - F.col("_c")))
    hits = holds(low, F.col("_c")).cast("long") + holds(high, F.col("_c")).cast("long")
    return ordered.groupBy(*g).agg(F.sum(F.col("_v") * hits).alias(out_col))
