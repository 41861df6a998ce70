"""Whitening of embeddings: coordinates along the leading principal components,
each with variance one and none correlated with another.

Entries are first put on a grid of 1/64 as whole numbers, so that their sums
are exact.  The covariance is then summed over all vectors, centred before
they are multiplied.  That one small matrix is brought to tridiagonal form by
Householder reflections; counts of sign changes (Sturm sequences) narrow down
its largest eigenvalues, and inverse iteration gives their vectors, made
orthogonal again where eigenvalues lie close together.  All rows are projected
on the same components.

Rows whose vector is null, empty, of another length than most, or holds null or
non-finite entries are left out.  Components without variance are left out, so
vectors that are all alike give no rows.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.vectors import complete, embeddings, matrix, summed, usual_length

COMPONENTS = 32
_GRID, _SHIFT = 64, 1_000_000
_SAFE = 2.0 ** 62  # whole numbers below this fit 64 bits, with room for rounding


def _whole(entries: np.ndarray) -> np.ndarray:
    """Entries as whole numbers; those beyond 64 bits stay at the limit."""
    return np.clip(np.floor(_GRID * entries), -_SAFE / 2, _SAFE / 2).astype(np.int64) + _SHIFT


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the tridiagonal matrix T, and Q, for which
    the symmetric ``a`` is Q T Q'."""
    a, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues of a tridiagonal matrix, falling."""
    n = len(diagonal)
    around = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    wanted = n - 1 - np.arange(min(most, n))
    low, high = np.full(len(wanted), (diagonal - around).min()), np.full(len(wanted), (diagonal + around).max())
    tiny = np.finfo(float).eps * max(np.abs(low).max(), np.abs(high).max()) + np.finfo(float).tiny
    high += tiny
    while (high - low > tiny).any():
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        # Each negative quotient stands for an eigenvalue below the middle.
        quotient, below = np.ones(len(wanted)), np.zeros(len(wanted), np.int64)
        for d, e in zip(diagonal, np.append(0, off)):
            quotient = d - middle - e * e / quotient
            quotient[np.abs(quotient) < tiny * tiny] = -tiny * tiny
            below += quotient < 0
        down = below > wanted
        high, low = np.where(down, middle, high), np.where(down, low, middle)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit eigenvector for each of the falling ``values``, as columns."""
    full = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = max(np.abs(full).sum(1).max(), np.finfo(float).tiny)
    start = np.random.default_rng(7).normal(size=(len(values), len(diagonal)))
    out, first = np.zeros((len(diagonal), len(values))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            first = k  # a new cluster
        vector = start[k]
        # Off the eigenvalue by a little, each member of a cluster differently.
        shifted = full - (value - (k - first + 1) * 4 * np.finfo(float).eps * size) * np.eye(len(diagonal))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector = vector - out[:, first:k] @ (out[:, first:k].T @ vector)
                vector = vector / np.linalg.norm(vector)
        out[:, k] = vector
    return out


def components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a covariance matrix and their unit vectors, as
    columns, without those that have no variance."""
    diagonal, off, q = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, off, most)
    values = values[values > max(1e-12 * np.trace(covariance), 1e-100)]
    return values, q @ eigenvectors(diagonal, off, values)


def _totals(vectors: DataFrame, length: int) -> tuple[int, list[int]]:
    """Number of vectors, and the exact sum of every entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, [0] * length
        for batch in batches:
            if batch.num_rows:
                x = _whole(matrix(batch.column(0)))
                n += len(x)
                exact = x if float(np.abs(x).max()) * len(x) < _SAFE else x.astype(object)
                total = [a + int(b) for a, b in zip(total, exact.sum(0))]
        values = pa.array(list(map(Decimal, [n, *total])), pa.decimal128(38, 0))
        yield pa.record_batch([pa.array(range(length + 1), pa.int32()), values], ["entry", "total"])

    found = (vectors.select("vector").mapInArrow(add, "entry int, total decimal(38,0)")
             .groupBy("entry").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect())
    n, *total = [int(r["total"]) for r in sorted(found)] or [0]
    return n, total


def _deviation(x: np.ndarray, n: int, total: list[int]) -> pa.Array:
    """Exact sum of the squares of n x - total; null where it needs more than
    64 bits."""
    reach = max(float(np.abs(x).max()) * n, *map(abs, map(float, total)))
    far = np.abs(x - np.array(total, float) / n).max() * n + 1
    if reach < _SAFE and far * far * len(total) < _SAFE:
        apart = n * x - np.array(total, np.int64)
        return pa.array((apart * apart).sum(1))
    apart = n * x.astype(object) - np.array(total, object)
    return pa.array([s if s < 2**63 else None for s in (apart * apart).sum(1).tolist()], pa.int64())


def whitened(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Per usable row of ``vectors`` (``vec_id``, ``embedding``) and component:
    ``n`` vectors in all, the row's ``deviation`` from their mean, its
    ``whitened`` coordinate, the share of variance ``explained``, and the
    largest ``identity_error`` of the covariance of all coordinates."""
    kind = (f"vec_id {dict(vectors.dtypes)['vec_id']}, component int, n long, deviation long, "
            "whitened double, explained double, identity_error double")
    rows = vectors.select(F.col("embedding").alias("vector"), "vec_id").filter(complete(F.col("vector")))
    length = usual_length(rows)
    rows = rows.filter(F.size("vector") == length)
    if not length:
        return vectors.sparkSession.createDataFrame([], kind)
    n, total = _totals(rows, length)
    # The mean is a whole number and a rest, so that no digits are lost.
    middle = np.array([round(s / n) for s in total], np.int64)
    rest = np.array([(s - n * int(m)) / n for s, m in zip(total, middle)])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - rest

    def gram(x: np.ndarray) -> np.ndarray:
        return x.T @ x

    covariance = summed(rows, length, lambda c: gram(centred(_whole(c)))) / n
    values, axes = components(covariance, most)
    explained, shared = values / (np.trace(covariance) or 1.0), vectors.sparkSession.sparkContext.broadcast(axes / np.sqrt(values))
    k = len(values)
    error = float(np.abs(summed(rows, k, lambda c: gram(centred(_whole(c)) @ shared.value)) / n - np.eye(k)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = _whole(matrix(batch.column(0)))
                row = pa.array(np.repeat(np.arange(len(x)), k))
                each = len(row)
                yield pa.record_batch(
                    [batch.column(1).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(each, n)), _deviation(x, n, total).take(row), pa.array((centred(x) @ shared.value).ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(each, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, kind)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of all embeddings."""
    return whitened(embeddings(spark, root))
