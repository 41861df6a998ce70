"""Near duplicates: an exact join of documents on the Jaccard similarity of
their five-word shingles.

Documents with equal shingle sets are one node.  A node is listed under the
rarest shingles of its set, as many as any partner must share one of; the
order of rarity comes from counts over all documents.  Length, position and
the make-up of what follows the shared shingle rule out most partners, and
the remaining pairs are compared once, on their full sets.

Within a list each node is first paired with one other, the hub; after that,
only nodes that no chain of pairs has joined are paired.  So a group of many
near copies has about one pair for each, and none is lost between groups.  A
pair must also pass a bound from sketches of its two sets.  Each group of nodes
that pairs join is then brought together once, and all its sets are compared
exactly, in blocks.  What comes out is the number of links of each document and
one link to the least node of its group there, never a row for each link.

Words are as in the other operators, with A-Z in lower case.  A document of
fewer than five words has its whole sequence as its one shingle; a null or
blank text has none and is linked with nothing.  Shingles and sets are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.buffers import RangeHashes, blocks, mix, ragged
from civicflow.llm.components import connected_components, groups
from civicflow.llm.text import documents, stored

SIMILARITY = 75  # percent
WORDS = 5
_BUCKET_BITS = 18  # frequencies are counted in this many hash ranges
_FILTER_BITS = 24  # bits of the map of documents whose sets are compared
_LOW = np.uint64(64 - _BUCKET_BITS)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_GAP = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_BLOCK = 1000  # entries of a list, or sets of a group, that are compared with as many others at once
_BLOCK_SHINGLES = 400_000  # in such sets together, about
_PAIRS = 1 << 20  # looked at together
_WHOLE, _LARGEST = 1023, (1 << 23) - 1  # of 10 and 24 bits, the latter with a sign
_PLACE = mix(np.arange(1, WORDS + 2, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, in ascending order."""
    for _, data, offsets in blocks(texts):
        data = _FOLD[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = _GAP[data[:-1]][:len(data) - 1]
        edge[offsets] = True
        word = ~_GAP[data]
        start = np.flatnonzero(word & edge[:-1])
        last = np.ones(len(data), bool)
        last[:-1] = ~word[1:]
        last[offsets[1:][offsets[1:] > 0] - 1] = True
        end = np.flatnonzero(word & last) + 1
        hashes = RangeHashes(data).of(start, end)
        bounds = np.searchsorted(start, offsets).tolist()
        runs = np.zeros(max(len(hashes) - WORDS + 1, 0), np.uint64)
        for k in range(WORDS):
            runs += hashes[k:k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= WORDS:
                yield np.unique(runs[a:b - WORDS + 1])
            elif b > a:
                yield mix((hashes[a:b] * _PLACE[:b - a]).sum(keepdims=True) + _PLACE[-1:] * np.uint64(b - a))
            else:
                yield hashes[:0]


def _node(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def sketch(shingles: np.ndarray) -> bytes:
    """Number of shingles in each class, with 2.5 to 5 on average.  255 stands
    for any number from there."""
    classes = max(64, 1 << (len(shingles) // 5).bit_length())
    counts = np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def most_shared(a: bytes, b: bytes) -> int:
    """The most shingles that two sets can share, by their sketches."""
    few, many = (np.frombuffer(x, np.uint8).astype(np.int64) for x in sorted((a, b), key=len))
    for counts in (few, many):
        counts[counts == 255] = 1 << 40
    return int(np.minimum(few, many.reshape(-1, len(few)).sum(0)).sum())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and at the end of the partition one for each
    hash range with the number of shingles in it."""
    names = ["doc_id", "n_shingles", "node", "sketch", "bucket", "n"]
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    for batch in batches:
        sizes, nodes, sketches = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            np.add.at(counts, (shingles >> _LOW).astype(np.int64), 1)
            sizes.append(len(shingles))
            nodes.append(_node(shingles) if len(shingles) else None)
            sketches.append(sketch(shingles) if len(shingles) else None)
        none = pa.nulls(len(sizes), pa.int64())
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                               pa.array(sketches, pa.binary()), none, none], names)
    used = np.flatnonzero(counts)
    none = pa.nulls(len(used), pa.int64())
    yield pa.record_batch([none, none, none, pa.nulls(len(used), pa.binary()), pa.array(used), pa.array(counts[used])], names)


def _rarity(buckets: DataFrame) -> np.ndarray:
    """Rank of every hash range by how many shingles it holds.  The table has
    2**18 rows at any input size."""
    found = buckets.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    rank = np.zeros(len(counts), np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return rank


def _listed(docs: DataFrame, rank: np.ndarray, percent: int) -> DataFrame:
    """Every node under its rarest shingles.  ``about`` has the size of its set
    (24 bits) and, for each of four classes, which share of the set comes after
    that shingle (10 bits, rounded up)."""
    ranks = docs.sparkSession.sparkContext.broadcast(rank)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            parts: list[tuple] = []
            for shingles in shingle_sets(batch.column(0)):
                n = len(shingles)
                if not n or (node := _node(shingles)) in seen:
                    continue
                seen.add(node)
                order = np.sort(ranks.value[(shingles >> _LOW).astype(np.int64)] << _LOW
                                | shingles & np.uint64((1 << int(_LOW)) - 1))
                first = n + (-percent * n // 100) + 1
                kinds = (order & np.uint64(3))[:, None] == np.arange(4, dtype=np.uint64)
                after = -(-(kinds.sum(0) - np.cumsum(kinds[:first], 0)) * _WHOLE // n)
                if n > _LARGEST:  # such a set is taken to have anything after the shingle
                    after[:] = _WHOLE
                about = (after << np.arange(0, 40, 10)).sum(1) | min(n, _LARGEST) << 40
                parts.append((order[:first].view(np.int64), np.full(first, node), about))
            if parts:
                yield pa.record_batch([pa.array(np.concatenate(p)) for p in zip(*parts)], ["shingle", "node", "about"])

    return docs.select("text").mapInArrow(entries, "shingle long, node long, about long")


def _size(about: Column) -> Column:
    return F.shiftright(about, 40)


def _later(about: Column, k: int) -> Column:
    """At least as many as the later shingles of class ``k``."""
    return F.shiftright(about, 10 * k).bitwiseAND(F.lit(_WHOLE)) * _size(about) / _WHOLE


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Length, position and suffix filters at a shared shingle: if it is the
    first one, the sets share it and at most the smaller number of each class
    after it."""
    shared = sum((F.least(_later(a, k), _later(b, k)) for k in range(4)), F.lit(1.001))
    return ((100 * F.least(_size(a), _size(b)) >= percent * F.greatest(_size(a), _size(b)))
            & ((100 + percent) * shared >= percent * (_size(a) + _size(b))))


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes whose sketches allow them to be similar enough."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            on = [(100 + percent) * most_shared(a, b) >= percent * sizes for sizes, a, b in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.record_batch(batch.filter(pa.array(on, pa.bool_())).columns[:2], ["a", "b"])

    def of(side: str) -> DataFrame:
        return nodes.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("size").alias(f"size_{side}"))
    both = pairs.distinct().join(of("a"), "a").join(of("b"), "b")
    return both.select("a", "b", F.col("size_a") + F.col("size_b"), "sketch_a", "sketch_b").mapInArrow(keep, "a long, b long")


def _pairs_apart(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different components that share a list and may link.

    A list is compared in blocks, each with itself and each other one, so
    that one list with very many entries is spread over tasks.  Pairs that the
    filters rule out never leave the comparison."""
    blocks_of = F.ceil(F.col("entries") / _BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks_of)
    met = F.explode(F.transform(F.sequence(F.lit(0), blocks_of - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))))
    dealt = lists.select("shingle", met.alias("_"), own.alias("own"), "node", "about", "component", "apart")
    keys = ["shingle", "i", "j"]
    together = dealt.select("shingle", "_.*", "own", "node", "about", "component", "apart").repartition(*keys).sortWithinPartitions(*keys)

    def candidates(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        shingle, i, j, own, node, about, component, apart = rows
        first = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])))
        end = np.repeat(np.append(first[1:], len(shingle)), np.diff(np.append(first, len(shingle))))
        following = end - np.arange(len(shingle)) - 1
        size = about >> 40
        later = (about[:, None] >> np.arange(0, 40, 10) & _WHOLE) * size[:, None] / _WHOLE
        total, start = np.cumsum(following), 0
        while start < len(shingle):
            stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + _PAIRS, "right")))
            x = np.repeat(np.arange(start, stop), following[start:stop])
            y = ragged(np.arange(start, stop) + 1, following[start:stop])
            start = stop
            on = (component[x] != component[y]) & (apart[x] | apart[y]) & ((i[x] == j[x]) | (own[x] != own[y]))
            on &= 100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y])
            x, y = x[on], y[on]
            on = (100 + percent) * (1.001 + np.minimum(later[x], later[y]).sum(1)) >= percent * (size[x] + size[y])
            if on.any():
                a, b = node[x[on]], node[y[on]]
                found = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
                yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
            # The last list may go on in the next batch.
            last = len(held[0]) - int(np.argmax(np.append(np.any([c[::-1] != c[-1] for c in held[:3]], 0), True))) if len(held[0]) else 0
            if last > 0:
                yield from candidates([c[:last] for c in held])
                held = [c[last:] for c in held]
        if held and len(held[0]):
            yield from candidates(held)

    return together.mapInArrow(compare, "a long, b long")


def _compared(grouped: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """All links inside each group of nodes, from their full sets.  Per pair of
    blocks and node with links in it: to how many documents with another set,
    and ``b``, the least node of those that links join there.

    A node's set comes from its first document.  A bit map of fixed size tells
    tasks which documents to look at; the join is exact."""
    sizes = grouped.join(nodes.drop("sketch"), "node")
    total = sizes.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("size") / _BLOCK_SHINGLES), F.ceil(F.count("*") / _BLOCK)).alias("blocks"))
    wanted = stored(sizes.join(total, "component").select(
        "doc_id", "node", "component", "copies", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("own")), "near-groups")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _FILTER_BITS))
    words = (wanted.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))).alias("bits")).toArrow())
    bits = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    chosen = docs.sparkSession.sparkContext.broadcast(bits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(chosen.value[at >> 6] >> (at & 63) & 1 == 1))
            found = list(shingle_sets(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array([_node(x) if len(x) else None for x in found], pa.int64()),
                                   pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], ["doc_id", "node", "shingles"])

    full = (docs.filter("doc_id is not null").select("doc_id", "text", bit.alias("bit"))
            .mapInArrow(sets, "doc_id long, node long, shingles array<long>")).join(wanted, ["doc_id", "node"])
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j"))))
    together = (full.select("component", met.alias("_"), "own", "node", "copies", "shingles").groupBy("component", "_.i", "_.j")
                .agg(F.collect_list(F.struct("own", "node", "copies", "shingles")).alias("sets")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one_block, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                own, node, copies, shingles = members.values.flatten()
                node, fresh = np.unique(node.to_numpy(), return_index=True)  # a repeated row comes twice
                own, copies, shingles = own.to_numpy()[fresh], copies.to_numpy()[fresh], shingles.take(pa.array(fresh))
                size = np.diff(shingles.offsets.to_numpy()).astype(np.int64)
                _, column = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
                shared = overlaps(np.repeat(np.arange(len(size)), size), column, len(size))
                linked = (100 + percent) * shared >= percent * (size[:, None] + size[None, :])
                linked &= ~np.eye(len(size), dtype=bool) if one_block else own[:, None] != own[None, :]
                on = linked.any(1)
                yield pa.record_batch([pa.array(node[on]), pa.array(node[groups(len(size), *np.nonzero(linked))][on]),
                                       pa.array((linked @ copies)[on])], ["a", "b", "n_links"])

    return stored(together.select(F.col("i") == F.col("j"), "sets").mapInArrow(compare, "a long, b long, n_links long"), "near-links")


def overlaps(row: np.ndarray, column: np.ndarray, n: int) -> np.ndarray:
    """Shared members of each two of ``n`` sets, given as one (row, column) for
    each member.  Members of a single set are left out first."""
    often = np.flatnonzero(np.bincount(column) > 1)
    place = np.full(int(column.max(initial=0)) + 1, -1)
    place[often] = np.arange(len(often))
    column = place[column]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float64)
    for first in range(0, len(often), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((n, 4096), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    return np.rint(shared).astype(np.int64)


def _groups(docs: DataFrame, percent: int) -> DataFrame:
    """``docs`` with the number of shingles, ``component_id`` and ``n_links``."""
    described = stored(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, node long, sketch binary, bucket long, n long"), "shingle-counts")
    rows = described.filter("bucket is null").select("doc_id", "n_shingles", "node")
    nodes = stored(described.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.count("*").alias("copies")), "nodes")

    same = Window.partitionBy("shingle")
    # The hub is the one with the fewest rarer shingles for its size: among
    # copies of a text, the one that is most like all others.
    own = F.round(1 - sum(_later(F.col("about"), k) for k in range(4)) / _size(F.col("about")), 3).alias("own")
    lists = (_listed(docs, _rarity(described.filter("bucket is not null")), percent)
             .withColumn("hub", F.min(F.struct(own, _size(F.col("about")), "node", "about")).over(same))
             .withColumn("last", F.max("node").over(same)).withColumn("first", F.min("node").over(same))
             .withColumn("entries", F.count("*").over(same)).filter("first <> last")
             .select("shingle", "node", "about", F.col("hub.node").alias("hub"), F.col("hub.about").alias("hub_about"), "entries"))
    lists = stored(lists, "shingle-lists")
    near = lists.filter("node <> hub").filter(_may_link(F.col("about"), F.col("hub_about"), percent)).select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    pairs = stored(_plausible(near, nodes, percent), "candidates")

    joined = connected_components(pairs)
    # A list of two entries is done; both were compared.
    hubs = joined.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    placed = (lists.filter("entries > 2").join(joined, "node", "left").join(hubs, "hub", "left")
              .withColumn("component", F.coalesce("component", "node"))
              .withColumn("apart", F.col("component") != F.coalesce("hub_component", "hub")))
    pairs = pairs.unionByName(stored(_plausible(_pairs_apart(placed, percent), nodes, percent), "candidates"))
    links = _compared(connected_components(pairs), nodes, docs, percent)

    grouped = connected_components(links.select("a", "b")).join(nodes.select("node", "doc_id"), "node")
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    found = (nodes.select("node", "doc_id", "copies").join(grouped.join(least, "component").select("node", "component_id"), "node", "left")
             .join(counts, "node", "left")
             .select("node", F.coalesce("component_id", "doc_id").alias("component_id"),
                     (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def similar_groups(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, the
    smallest id reachable over links of at least ``percent`` similarity, and
    ``n_links``, the number of other rows linked with it directly."""
    return _groups(docs.select(F.col("doc_id").cast("long"), "text"), percent)


def keep_one_of_each_group(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """``docs`` without the rows that have a near duplicate of a smaller id,
    directly or over other documents.  Rows without an id stay."""
    later = stored(similar_groups(docs, percent).filter("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(later, docs["doc_id"] == later["doc_id"], "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document, and its links."""
    return similar_groups(documents(spark, root))
