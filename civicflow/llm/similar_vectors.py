"""Near duplicates among embedding vectors: all pairs of one label whose cosine
reaches a threshold, found by comparing tiles of vectors.

The principal axes of all vectors give an order of dimensions in which the
first few tell most pairs apart.  Vectors of one label are cut into tiles along
the first axis.  Two tiles are compared unless they lie further apart on it
than similar vectors can.  A comparison adds up the leading dimensions first;
the product of the lengths of the two remainders bounds what the others can
add, and a pair is given up as soon as its cosine cannot reach the threshold.

Pairs stay inside the comparison.  It returns, for each vector, how many
others it is linked with and one link to the least id of its group there, so a
group of very many copies gives rows in proportion to its size.

A vector that is null, empty, zero or holds null or non-finite entries is
linked with nothing, nor is one without an id or a label or one of another
length.  A row that repeats another one counts once.  Different vectors under
one id are one node with the links of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.components import connected_components, groups
from civicflow.llm.text import stored
from civicflow.llm.vectors import complete, embeddings, matrix, summed, usual_length

COSINE = 0.98
TILE = 2048  # vectors in a tile, about; three times as many at most
_CELLS = 512  # steps on the first axis from 0 to 1
_STEPS = (16, 32)  # numbers of leading dimensions after which pairs are given up
_STRIP = 128  # rows of a tile that are compared at once
_ROUNDING = 1e-12


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def similar_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the unit vectors ``a`` and ``b`` that are similar, some rows of
    ``a`` at a time.  The first columns should tell most pairs apart."""
    width = a.shape[1]
    steps = [*(s for s in _STEPS if s < width), width]

    def rest(x: np.ndarray) -> list[np.ndarray]:
        tail = np.cumsum((x * x)[:, ::-1], 1)[:, ::-1]
        return [np.sqrt(tail[:, s]) if s < width else np.zeros(len(x)) for s in steps]

    rest_a, rest_b = rest(a), rest(b)
    for first in range(0, len(a), _STRIP):
        strip = slice(first, first + _STRIP)
        dots = a[strip, :steps[0]] @ b[:, :steps[0]].T
        i, j = np.nonzero(dots + np.outer(rest_a[0][strip], rest_b[0]) >= cosine - _ROUNDING)
        value, i = dots[i, j], i + first
        for k in range(1, len(steps)):
            more = slice(steps[k - 1], steps[k])
            value = value + np.einsum("ij,ij->i", a[i, more], b[j, more])
            on = value + rest_a[k][i] * rest_b[k][j] >= cosine - _ROUNDING
            i, j, value = i[on], j[on], value[on]
        yield i, j


def _tiles(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """``label``, ``tile``, its ids and vectors, and its range on the first axis.

    Cells of the axis are counted over all vectors of a label, and each tile
    takes neighbouring cells; a cell with too many vectors is split by id."""
    shared = vectors.sparkSession.sparkContext.broadcast(axes[:, 0].copy())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = np.floor((_units(matrix(batch.column(2))) @ shared.value) * _CELLS)
                yield pa.record_batch([*batch.columns, pa.array(at.astype(np.int32))], [*batch.schema.names, "cell"])

    salt = F.pmod(F.xxhash64("vec_id"), F.lit(16)).cast("int")
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    placed = stored(vectors.mapInArrow(place, ", ".join(f"{k} {t}" for k, t in kinds.items()) + ", cell int"), "vector-cells")
    sizes = placed.groupBy("label", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("label").orderBy("cell")) - F.col("n")
    cells = sizes.select("label", "cell", F.floor(before / TILE).alias("tile"), F.ceil(F.col("n") / TILE).alias("parts"),
                         F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt"))
    part = F.pmod(F.xxhash64("vec_id", F.lit("tile")), F.col("parts"))
    return (placed.withColumn("salt", salt).join(cells, ["label", "cell", "salt"])
            .groupBy("label", F.struct("tile", part.alias("part")).alias("tile"))
            .agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("vector")).alias("entries"),
                 F.min("cell").alias("low"), F.max("cell").alias("high")))


def _compared(pairs: DataFrame, axes: np.ndarray, cosine: float) -> DataFrame:
    """Per pair of tiles and vector with links in it: their number, and the
    least id of its group there."""
    shared = pairs.sparkSession.sparkContext.broadcast(axes)

    def tile(batch: pa.RecordBatch, row: int, side: int) -> tuple[np.ndarray, np.ndarray]:
        ids = batch.column(side)[row].values.to_numpy()
        raw = batch.column(side + 1)[row].values.to_numpy().astype(np.float64).reshape(len(ids), -1)
        order = np.lexsort((*raw.T[:4], ids))
        ids, raw = ids[order], raw[order]
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (ids[1:] != ids[:-1]) | (raw[1:] != raw[:-1]).any(1)
        return ids[fresh], _units(raw[fresh]) @ shared.value

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, a = tile(batch, row, 0)
                same = batch.column(2)[row].as_py() is None
                ids_b, b = (ids, a) if same else tile(batch, row, 2)
                both = ids if same else np.concatenate([ids, ids_b])
                names, node = np.unique(both, return_inverse=True)
                links, least = np.zeros(len(names), np.int64), np.arange(len(names))
                for i, j in similar_pairs(a, b, cosine):
                    i, j = node[i], node[j if same else j + len(ids)]
                    on = i < j if same else i != j
                    i, j = i[on], j[on]
                    links += np.bincount(i, minlength=len(links)) + np.bincount(j, minlength=len(links))
                    least = groups(len(names), np.append(i, np.arange(len(names))), np.append(j, least))
                linked = np.flatnonzero(links)
                yield pa.record_batch([pa.array(names[linked]), pa.array(names[least[linked]]), pa.array(links[linked])],
                                      ["a", "b", "n_links"])

    return pairs.select("ids", "entries", "other_ids", "other_entries").mapInArrow(compare, "a long, b long, n_links long")


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its id,
    ``n_links``, ``component_id`` and whether it is ``kept``, as the least id
    of its component.  A row without an id is kept."""
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector"))
    usable = rows.filter("vec_id is not null and label is not null").filter(
        complete(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    length = usual_length(usable)
    usable = usable.filter(F.size("vector") == length)
    spread = summed(usable, length, lambda x: _units(x).T @ _units(x))
    axes = np.linalg.eigh(spread)[1][:, ::-1] if length else np.zeros((1, 1))

    tiles = stored(_tiles(usable, axes), "vector-tiles")
    a = tiles.select("label", "tile", "low", "high")
    b = a.select("label", *(F.col(c).alias(f"other_{c}") for c in ("tile", "low", "high")))
    reach = int(np.ceil(np.sqrt(max(0.0, 2 - 2 * cosine)) * _CELLS)) + 1
    near = a.join(b, "label").filter("tile < other_tile").filter(
        (F.col("other_low") - F.col("high") <= reach) & (F.col("low") - F.col("other_high") <= reach))
    other = tiles.select("label", F.col("tile").alias("other_tile"), F.col("ids").alias("other_ids"),
                         F.col("entries").alias("other_entries"))
    pairs = near.select("label", "tile", "other_tile").join(tiles, ["label", "tile"]).join(other, ["label", "other_tile"])
    alone = tiles.select("ids", "entries", F.lit(None).cast("array<long>").alias("other_ids"),
                         F.lit(None).cast(tiles.schema["entries"].dataType).alias("other_entries"))
    spread_out = pairs.select(*alone.columns).unionByName(alone)
    found = stored(_compared(spread_out, axes, cosine), "vector-links")

    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n_links").alias("n_links"))
    joined = connected_components(found.select("a", "b")).select(F.col("node").alias("vec_id"), "component")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(joined, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(embeddings(spark, root))
