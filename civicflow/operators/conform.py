"""Project a table onto a fixed column list."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_schema(df: DataFrame, fields: Sequence[str],
                   dtype: str = "string", carry: Sequence[str] = ()) -> DataFrame:
    """Keep ``fields`` in order, typed ``dtype``; absent fields become null
    and extra fields are dropped.  Pages landed at different times may not
    carry the same fields, so every reader goes through this.  ``carry``
    columns are kept as they are, after the fields."""
    types = dict(df.dtypes)
    cols = []
    for name in fields:
        if name not in types:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif types[name] != dtype:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.col(name))
    cols.extend(F.col(c) for c in carry)
    return df.select(cols)


def missing_fields(df: DataFrame, fields: Sequence[str]) -> list[str]:
    """Names in ``fields`` that ``df`` lacks."""
    present = set(df.columns)
    return [f for f in fields if f not in present]


def union_pages(frames: Iterable[DataFrame]) -> DataFrame:
    """Union pages by column name; a column absent from a page is null
    there, and duplicate rows stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
