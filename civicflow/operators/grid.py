"""Complete a two-key grid, filling the gaps with zero."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complete_grid(df: DataFrame, row_key: str, col_key: str, value: str,
                  fill=0, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (``row_key``, ``col_key``) where each key occurs somewhere
    in ``df``; ``value`` is the matching row's value, else ``fill``.

    ``df`` is a finished aggregate (a Gold table or a slice of one), so its
    distinct column keys are few; they are gathered with a window over that
    small table and exploded per row key, which avoids a cartesian join.
    ``carry`` columns are functions of ``row_key`` and are kept per row key.
    """
    all_cols = F.array_sort(F.collect_set(col_key).over(Window.partitionBy()))
    rows = (df.select(row_key, *carry, all_cols.alias("_cols"))
              .dropDuplicates([row_key]))
    grid = rows.select(row_key, *carry, F.explode("_cols").alias(col_key))
    cells = df.select(row_key, col_key, value)
    out = grid.join(cells, [row_key, col_key], "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.lit(fill)))
