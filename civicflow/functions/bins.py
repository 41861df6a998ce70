"""Right-closed binning, as ``pandas.cut`` does it.

Spark ML's ``Bucketizer`` is left-closed, so bins are a ``when`` chain on
``<=`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_bins(c: Column, edges: Sequence[tuple[float, str | None]],
                      over: str, missing: str | None = None) -> Column:
    """Label ``c`` by the first edge it is at or below.

    ``edges`` is ascending ``(upper_edge, label)``; a ``None`` label marks
    values at or below that edge as outside every bin (labelled
    ``missing``).  Values above the last edge get ``over``; null gets
    ``missing``.
    """
    expr = F.when(c.isNull(), F.lit(missing))
    for edge, label in edges:
        expr = expr.when(c <= edge, F.lit(label if label is not None else missing))
    return expr.otherwise(F.lit(over))
