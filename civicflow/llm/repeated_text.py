"""Removal of passages that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere,
in the same document or another one, is removed.

Spark brings together what may repeat: each window of ``LENGTH`` bytes is
filed under the least hash among its shorter strings, and neighbouring
windows under one hash form a piece of text.  Equal pieces are counted, and
of each only one goes on.  The different pieces under one hash go into an
enhanced suffix array.  A stack scan over its common prefixes walks the tree
of intervals; an interval whose occurrences have different bytes before them
is a maximal repeat, and is reported with all occurrences.

A hash with more pieces than fit an array has its windows grouped by hash
instead, which finds the same strings.  Text is UTF-8; null counts as empty.
Rows that repeat an id and its text count as copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.buffers import RangeHashes, blocks
from civicflow.llm.text import documents, stored

LENGTH = 400  # bytes
PIECES_PER_ARRAY = 2000  # most pieces under one hash for a suffix array
_ARRAY_BYTES = 1 << 20
_FILTER_BITS = 24


def suffix_array(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes of several texts, and the length of the prefix
    that each shares with the one before it.  No prefix crosses an end."""
    n = len(data)
    code = data.astype(np.int64)
    code[ends] = 256 + np.arange(len(ends))

    def after(values: np.ndarray, step: int) -> np.ndarray:
        return np.append(values[step:], np.zeros(min(step, n), values.dtype))

    # Equal codes mean equal strings of 1, 2, 4, ... characters.  A suffix
    # that is alone with its rank has its place; only the others are sorted on.
    bits = int(256 + len(ends)).bit_length()
    pairs = code << bits | after(code, 1)
    levels, step = [(1, code), (2, pairs)], 4
    rank, open_ = np.zeros(n, np.int64), np.arange(n)
    key = pairs << 2 * bits | after(pairs, 2) if bits <= 15 else None
    if key is None:
        step, key = 2, pairs
        levels.pop()
    while True:
        order = np.argsort(key, kind="stable")
        at, key, place = open_[order], key[order], np.arange(len(order))
        old = rank[at]
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        fresh = np.append(True, (key[1:] != key[:-1]))
        first = np.maximum.accumulate(np.where(fresh, place, 0))
        rank[at] = old + first - group
        levels.append((step, rank.astype(np.int32)))
        open_ = at[~(fresh & np.append(fresh[1:], True))]
        if not len(open_) or step >= n:
            break
        key = rank[open_] * (n + 1) + np.where(open_ + step < n, rank[np.minimum(open_ + step, n - 1)] + 1, 0)
        step *= 2
    order = np.argsort(rank, kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for step, level in reversed(levels):
        same = np.flatnonzero((a < n) & (b < n))
        same = same[level[a[same]] == level[b[same]]]
        shared[same + 1] += step
        a[same] += step
        b[same] += step
    return order, shared


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all starts of each string of ``least`` bytes or more that
    occurs repeatedly and cannot grow at either side without losing an
    occurrence.  Starts count from the first text, with a byte between texts."""
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    order, shared = suffix_array(data, ends)
    before = np.append(-1, data[:-1].astype(np.int64))
    before[ends[:-1] + 1] = -1
    left = before[order]
    changes = np.cumsum(np.append(0, (left[1:] != left[:-1]) | (left[1:] < 0)))
    deep = np.flatnonzero(shared >= least)
    for group in np.split(deep, np.flatnonzero(np.diff(deep) > 1) + 1):
        if not len(group):
            continue
        stack: list[tuple[int, int]] = []  # depth and first suffix of open intervals
        for at, depth in zip([*group.tolist(), int(group[-1]) + 1], [*shared[group].tolist(), 0]):
            first = at - 1
            while stack and stack[-1][0] > depth:
                length, first = stack.pop()
                if changes[at - 1] > changes[first]:
                    yield length, order[first:at]
            if depth and (not stack or stack[-1][0] < depth):
                stack.append((depth, first))


def covered(texts: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """Ranges of every text that lie in a maximal repeat."""
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    edges = np.zeros(offsets[-1] + 1, np.int64)
    for length, starts in maximal_repeats(texts, least):
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
    inside = np.cumsum(edges) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()):
        k = int(np.searchsorted(offsets, a, "right")) - 1
        out[k].append((a - int(offsets[k]), b - int(offsets[k])))
    return out


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, ~np.uint64(0))
    padded[:n] = values
    rows = padded.reshape(-1, width)
    up = np.minimum.accumulate(rows, 1).reshape(-1)
    down = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(down[:n - width + 1], up[width - 1:n])


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of the texts in ``data``: hash they are filed under, text, first
    and last window start, and hash of the piece."""
    short = length // 2
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = RangeHashes(data)
    at = np.arange(len(data) - short + 1)
    shorter = hashes.of(at, at + short)
    least = _sliding_least(shorter, length - short + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    valid = np.arange(len(least)) + length <= ends
    turn = np.ones(len(least), bool)
    # The least hash also counts as another one where it comes from another
    # place, so two equal windows never share a piece.
    turn[1:] = (least[1:] != least[:-1]) | (shorter[:len(least) - 1] == least[:-1]) | (ends[1:] != ends[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(turn)
    last = np.append(first[1:], len(least)) - 1
    first, last = first[valid[first]], last[valid[first]]
    return (least[first].view(np.int64), np.searchsorted(offsets, first, "right") - 1, first, last,
            hashes.of(first, last + length).view(np.int64))


def _filed(docs: DataFrame, length: int) -> DataFrame:
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for start, data, offsets in blocks(batch.column(1)):
                key, text, first, last, piece = pieces(data, offsets, length)
                base = offsets[text]
                yield pa.record_batch([pa.array(key), pa.array(piece), pa.array(rows[start + text]),
                                       pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32))],
                                      ["key", "piece", "row", "first", "last"])
    return docs.mapInArrow(file, "key long, piece long, row long, first int, last int")


def _texts_of(docs: DataFrame, keys: DataFrame, length: int) -> DataFrame:
    """Text of each different piece under the given hashes.  A bit map of
    fixed size tells tasks which hashes to look at; the join is exact."""
    bit = F.col("key").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    words = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))).alias("bits")).toArrow())
    bits = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    chosen = docs.sparkSession.sparkContext.broadcast(bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, offsets in blocks(batch.column(1)):
                key, _, first, last, piece = pieces(data, offsets, length)
                low = key & (1 << _FILTER_BITS) - 1
                fresh = [i for i in np.flatnonzero(chosen.value[low >> 6] >> (low & 63) & 1) if int(piece[i]) not in seen]
                seen.update(piece[fresh].tolist())
                yield pa.record_batch([pa.array(key[fresh]), pa.array(piece[fresh]), pa.array(
                    [data[a:b].tobytes() for a, b in zip(first[fresh], last[fresh] + length)], pa.binary())], ["key", "piece", "text"])
    return docs.mapInArrow(read, "key long, piece long, text binary").join(keys, "key")


def _in_arrays(texts: DataFrame, length: int) -> DataFrame:
    """Repeated ranges of pieces, from suffix arrays over whole groups."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], bytes] = {}
        size, last = 0, None

        def flush() -> pa.RecordBatch:
            found = [(key, piece, a, b) for (key, piece), ranges in zip(held, covered(list(held.values()), length)) for a, b in ranges]
            columns = list(zip(*found)) or [[]] * 4
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                   ["key", "piece", "start", "end"])

        for batch in batches:
            for key, piece, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last and size > _ARRAY_BYTES:
                    yield flush()
                    held, size = {}, 0
                last = key
                if (key, piece) not in held:
                    held[key, piece] = text
                    size += len(text)
        if held:
            yield flush()
    together = texts.select("key", "piece", "text").repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(search, "key long, piece long, start int, end int")


def _by_window(texts: DataFrame, length: int) -> DataFrame:
    """The same ranges for very large groups, from counts of windows."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, piece, text in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.arange(len(text) - length + 1)
                found = RangeHashes(np.frombuffer(text, np.uint8)).of(at, at + length).view(np.int64)
                yield pa.record_batch([pa.array(np.full(len(at), key)), pa.array(np.full(len(at), piece)),
                                       pa.array(at.astype(np.int32)), pa.array(found)], ["key", "piece", "start", "window"])
    one = texts.dropDuplicates(["key", "piece"]).select("key", "piece", "text")
    each = one.mapInArrow(windows, "key long, piece long, start int, window long")
    often = each.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    return each.join(often, "window").select("key", "piece", "start", (F.col("start") + length).alias("end"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, most: int = PIECES_PER_ARRAY) -> DataFrame:
    """``row``, ``start`` and ``end`` of repeated strings; ranges may overlap.
    ``docs`` has ``row``, a number for each different row, and ``text``."""
    filed = stored(_filed(docs, length), "pieces")
    same = stored(filed.groupBy("key", "piece").agg(F.count("*").alias("n"))
                  .groupBy("key").agg(F.count("*").alias("pieces"), F.sum("n").alias("n")).filter("n > 1"), "repeated-hashes")
    found = filed.join(same.select("key"), "key")
    copies = found.groupBy("key", "piece").agg(F.count("*").alias("n")).filter("n > 1").select("key", "piece")
    whole = found.join(copies, ["key", "piece"]).select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    texts = stored(_texts_of(docs, same.filter("pieces > 1").select("key", "pieces"), length), "piece-texts")
    parts = stored(_in_arrays(texts.filter(F.col("pieces") <= most), length)
                   .unionByName(_by_window(texts.filter(F.col("pieces") > most), length)), "repeats")
    within = found.join(parts, ["key", "piece"]).select(
        "row", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))
    return whole.unionByName(within)


def without_repeats(docs: DataFrame, length: int = LENGTH, most: int = PIECES_PER_ARRAY) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, the bytes ``kept``, and
    the removed ranges as ``starts`` and ``ends``.  What is kept may end
    within a character and so is binary."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(rows.select("row", "text"), length, most)
    ranges = ranges.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))

    @F.arrow_udf("n_bytes long, kept binary, starts array<int>, ends array<int>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), ranges.to_pylist()):
            data, merged = text.encode(), []
            for r in found or ():
                if merged and r["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], r["end"])
                else:
                    merged.append([r["start"], r["end"]])
            edges = [0, *(x for m in merged for x in m), len(data)]
            out.append({"n_bytes": len(data), "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])),
                        "starts": [m[0] for m in merged], "ends": [m[1] for m in merged]})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("kept", pa.binary()),
                                        ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))]))

    return rows.join(ranges, "row", "left").select("doc_id", cut.asNondeterministic()("text", "ranges").alias("_")).select("doc_id", "_.*")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated passages.  ``text`` is
    that as text; a character of which only a part is left shows as U+FFFD."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
