"""Top-1 and top-k selections with a deterministic tie rule.

Ties never depend on partitioning: the metric decides first, then the
value in ascending (binary) order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_value_per_group(counts: DataFrame, group_cols: Sequence[str],
                        value_col: str, count_col: str, out_value: str,
                        out_count: str | None = None) -> DataFrame:
    """For each group, the ``value_col`` with the largest ``count_col``;
    ties go to the smallest value.

    Runs as one aggregate over a struct minimum, so each task keeps only its
    current best per group; no group is ever gathered whole.
    """
    best = F.min(F.struct((-F.col(count_col)).alias("neg_count"),
                          F.col(value_col).alias("value")))
    picked = counts.groupBy(*group_cols).agg(best.alias("_best"))
    cols = [F.col(c) for c in group_cols]
    cols.append(F.col("_best.value").alias(out_value))
    if out_count:
        cols.append((-F.col("_best.neg_count")).alias(out_count))
    return picked.select(cols)


def top_k_with_ties(df: DataFrame, partition_cols: Sequence[str],
                    order_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose dense rank of ``order_col`` (largest first) within their
    partition is at most ``k``; equal values share a rank, so ties can give
    more than ``k`` rows.  Spark plans the filter as a window group limit,
    which prunes each partition before the window is evaluated."""
    w = Window.partitionBy(*partition_cols).orderBy(F.col(order_col).desc())
    ranked = df.withColumn(rank_col, F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
