"""Columns and sums shared by the operators on embedding vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.text import text_settings


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The table of embeddings under ``root``."""
    text_settings(spark)
    return spark.read.parquet(f"{root}/embeddings.parquet")


def complete(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length in column ``vector``, the least of several; 0
    without rows."""
    found = vectors.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return found["d"] if found else 0


def summed(vectors: DataFrame, length: int, square: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of what ``square`` makes of a matrix of them: a
    ``length`` by ``length`` matrix.  Each task adds up its own rows; the
    partial sums are then added row by row of the matrix, each in one place."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((square(matrix(b.column(0))) for b in batches if b.num_rows), np.zeros((length, length)))
        if total.any():
            yield pa.record_batch([pa.array(np.arange(length)), pa.array(list(total))], ["row", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), matrix(batch.column(1))):
                total[row] = total.get(row, 0) + sums
        if total:
            yield pa.record_batch([pa.array(list(total)), pa.array(list(total.values()))], ["row", "sums"])

    kind = "row long, sums array<double>"
    out = np.zeros((length, length))
    for r in vectors.select("vector").mapInArrow(partial, kind).repartition("row").mapInArrow(add, kind).collect():
        out[r["row"]] = r["sums"]
    return out
