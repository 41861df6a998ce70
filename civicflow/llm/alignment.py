"""Alignment of two tokenizers: which tokens of a byte-level BPE vocabulary (A)
and of a sentence-piece model (B) cover the same bytes, over a whole corpus.

Both tokenizers read the text with one space in front.  Two tokens are linked
where their byte ranges overlap, and the places where both end a token cut the
text into groups.  The count of a pair of ids is the number of its links in
the corpus.

Counts come from an inverted index.  Documents are numbered in blocks, and
each block has for every pair of ids the documents with a link of it, as
compressed bitmaps: plane k holds those whose number of links has bit k.  The
planes together, merged by OR, give the number of documents with the pair; each
plane counted by its weight gives the number of links.  The sums over all
blocks are joined back to the bitmaps, which hand every document its scores.

A null or empty text has no tokens, nor has one that a tokenizer does not
reproduce byte for byte.  Rows may repeat; each counts.
"""

from __future__ import annotations

import hashlib
import os
import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from civicflow.llm.bpe import SharedCodec, Vocabulary, default_vocabulary
from civicflow.llm.buffers import ragged
from civicflow.llm.text import documents, stored

BLOCK = 8192  # documents that one bitmap numbers
_PLACE_BITS = BLOCK.bit_length() - 1
_ENTRIES = 1 << 22  # pairs and documents after which a block is closed early
_BITSET = BLOCK // 8  # bytes; longer lists of documents are stored as a bit set
_ROWS = 1024  # handled at once
_POSTING = pa.struct([("block", pa.int64()), ("pair", pa.int64()), ("n_docs", pa.int64()), ("n_links", pa.int64()),
                      ("planes", pa.list_(pa.binary()))])


class Pieces:
    """A sentence-piece model with the bytes of every piece."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        tokens = [bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                  for i, name in enumerate(names)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.size) - self.size

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and n + 1 offsets."""
        found = self.model.encode(texts, num_threads=1)
        offsets = np.cumsum([0, *map(len, found)])
        return np.fromiter((i for ids in found for i in ids), np.int64, offsets[-1]), offsets


def _spelled(table: Vocabulary | Pieces, ids: np.ndarray, offsets: np.ndarray) -> tuple[bytes, list[int]]:
    """Bytes that the ids stand for, and where each text ends among them."""
    ends = np.append(0, np.cumsum(table.size[ids]))[offsets]
    return table.bytes[ragged(table.start[ids], table.size[ids])].tobytes(), ends.tolist()


def _within(offsets: np.ndarray, keep: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts to keep, and the new offsets; the others have none."""
    length = np.diff(offsets)
    return ids[np.repeat(keep, length)], np.append(0, np.cumsum(np.where(keep, length, 0)))


class Aligner:
    """Tokenises texts both ways and links the tokens."""

    def __init__(self, codec: SharedCodec, pieces: Pieces):
        self.codec, self.pieces = codec.get(), pieces
        self.shift = 2 * len(self.codec.vocabulary.size)
        # Each id in decimal, before another one of its side and as the last.
        self.parts = [f"{i}{end}" for i in range(self.shift // 2) for end in ",|"]
        self.parts += [f"{i}{end}" for i in range(len(pieces.size)) for end in ",;"]

    def align(self, texts: pa.Array) -> Iterator[tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]]:
        """For consecutive groups of texts: numbers of A tokens, B tokens,
        groups and links; digests of the groups; and for each link its text
        and its pair of ids (A in the upper half)."""
        texts = texts.fill_null("") if texts.null_count else texts
        spaced = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
        first = 0
        for ids_a, offsets_a in self.codec.encode(spaced):
            n = len(offsets_a) - 1
            plain = texts.slice(first, n).to_pylist()
            first += n
            yield self._link(plain, ids_a, offsets_a, *self.pieces.encode(plain))

    def _link(self, texts: list[str], ids_a: np.ndarray, offsets_a: np.ndarray, ids_b: np.ndarray, offsets_b: np.ndarray):
        spelled_a, ends_a = _spelled(self.codec.vocabulary, ids_a, offsets_a)
        spelled_b, ends_b = _spelled(self.pieces, ids_b, offsets_b)
        keep = np.fromiter((bool(t) and (want := b" " + t.encode()) == spelled_a[ends_a[i]:ends_a[i + 1]]
                            and want == spelled_b[ends_b[i]:ends_b[i + 1]] for i, t in enumerate(texts)), bool, len(texts))
        ids_a, offsets_a = _within(offsets_a, keep, ids_a)
        ids_b, offsets_b = _within(offsets_b, keep, ids_b)
        # Both sides now spell the same bytes, text after text.
        end_a, end_b = np.cumsum(self.codec.vocabulary.size[ids_a]), np.cumsum(self.pieces.size[ids_b])
        marks = np.zeros(int(end_a[-1]) + 1 if len(end_a) else 1, np.uint8)
        marks[end_a] |= 1
        marks[end_b] |= 2
        # Between two neighbouring ends lies one token of either side.
        ends = np.flatnonzero(marks)
        mark = marks[ends]
        link_a, link_b = np.cumsum(mark & 1, dtype=np.int64) - (mark & 1), np.cumsum(mark >> 1, dtype=np.int64) - (mark >> 1)
        text_of_a = np.repeat(np.arange(len(texts)), np.diff(offsets_a))
        text = text_of_a[link_a]
        groups = np.bincount(text[mark == 3], minlength=len(texts))
        last_a, last_b = marks[end_a] == 3, marks[end_b] == 3
        # Each group's A tokens, then its B tokens.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        tokens_a, tokens_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
        line = np.zeros(len(ids_a) + len(ids_b), np.int64)
        line[np.arange(len(ids_a)) + tokens_b[group_a]] = 2 * ids_a + last_a
        line[np.arange(len(ids_b)) + tokens_a[group_b]] = self.shift + 2 * ids_b + last_b
        bounds = (offsets_a + offsets_b).tolist()
        parts, codes = self.parts, line.tolist()
        digests = [hashlib.sha256("".join([parts[c] for c in codes[a:b]])[:-1].encode()).hexdigest() if b > a else ""
                   for a, b in zip(bounds, bounds[1:])]
        counts = [np.diff(offsets_a), np.diff(offsets_b), groups, np.bincount(text, minlength=len(texts))]
        return counts, digests, text, ids_a[link_a].astype(np.int64) << 32 | ids_b[link_b]


def bitmaps(keys: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """For distinct keys of a pair and a document's place, and the links of
    each: the distinct pairs, their numbers of documents and links, and their
    planes.  A short plane lists its places, a long one is a bit set."""
    order = np.argsort(keys)
    keys, links = keys[order], links[order]
    pairs, places = keys >> _PLACE_BITS, keys & BLOCK - 1
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    n_docs = np.diff(np.append(first, len(pairs)))
    which, planes = np.repeat(np.arange(len(first)), n_docs), int(links.max()).bit_length()
    on = [np.flatnonzero(links >> k & 1) for k in range(planes)]
    run = np.concatenate([which[rows] * planes + k for k, rows in enumerate(on)])
    place = np.concatenate([places[rows] for rows in on])[np.argsort(run, kind="stable")].astype(np.uint16)
    size = np.bincount(run, minlength=len(first) * planes)
    wide = size >= _BITSET // 2
    end, source = np.cumsum(np.where(wide, _BITSET // 2, size)), np.cumsum(size) - size
    data = np.zeros(int(end[-1]), np.uint16)
    data[ragged((end - size)[~wide], size[~wide])] = place[ragged(source[~wide], size[~wide])]
    for r in np.flatnonzero(wide):
        bits = np.zeros(BLOCK, np.uint8)
        bits[place[source[r]:source[r] + size[r]]] = 1
        data[end[r] - _BITSET // 2:end[r]] = np.packbits(bits).view(np.uint16)
    bounds = pa.py_buffer((2 * np.append(0, end)).astype(np.int32))
    binary = pa.Array.from_buffers(pa.binary(), len(end), [None, bounds, pa.py_buffer(data)])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * planes), binary)
    return pairs[first], n_docs, np.add.reduceat(links, first), lists


def members(planes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every bit that is set in lists of planes: its list, place and weight."""
    counts = np.diff(planes.offsets.to_numpy())
    binary = planes.flatten()
    owner = np.repeat(np.arange(len(planes)), counts)
    weight = np.int64(1) << (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    starts = np.frombuffer(binary.buffers()[1], np.int32)[binary.offset:binary.offset + len(binary) + 1].astype(np.int64) // 2
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint16, int(starts[-1]))
    size = np.diff(starts)
    wide = size == _BITSET // 2
    places = [data[ragged(starts[:-1][~wide], size[~wide])].astype(np.int64)]
    rows = [np.repeat(np.flatnonzero(~wide), size[~wide])]
    for r in np.flatnonzero(wide):
        places.append(np.flatnonzero(np.unpackbits(data[starts[r]:starts[r + 1]].view(np.uint8))))
        rows.append(np.full(len(places[-1]), r))
    row = np.concatenate(rows)
    return owner[row], np.concatenate(places), weight[row]


def indexed(docs: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """For each row of ``docs`` a ``text`` with its block, place and numbers of
    tokens, groups and links; for each pair of ids in a block a ``posting``.

    Blocks have random numbers, so the result must be stored before use."""
    spark = docs.sparkSession
    codec = SharedCodec(spark, Vocabulary(vocabulary, special=False))
    with open(pieces, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(codec, Pieces(model.value))
        block, used, entries, held = secrets.randbits(62), 0, 0, []

        def postings() -> Iterator[pa.RecordBatch]:
            if entries:
                pairs, n_docs, n_links, planes = bitmaps(*map(np.concatenate, zip(*held)))
                for a in range(0, len(pairs), _ROWS):
                    part = slice(a, a + _ROWS)
                    rows = pa.StructArray.from_arrays(
                        [pa.array(np.full(len(pairs[part]), block)), *map(pa.array, (pairs[part], n_docs[part], n_links[part])),
                         planes.slice(a, _ROWS)], ["block", "pair", "n_docs", "n_links", "planes"])
                    yield pa.record_batch([pa.nulls(len(rows), text_type), rows], ["text", "posting"])

        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                first = 0
                for counts, digests, text, pairs in aligner.align(part.column(1)):
                    n = len(digests)
                    if used + n > BLOCK or entries > _ENTRIES:
                        yield from postings()
                        block, used, entries, held = secrets.randbits(62), 0, 0, []
                    held.append(np.unique(pairs << _PLACE_BITS | text + used, return_counts=True))
                    entries += len(held[-1][0])
                    rows = pa.StructArray.from_arrays(
                        [part.column(0).slice(first, n), pa.array(np.full(n, block)), pa.array(np.arange(used, used + n)),
                         *map(pa.array, counts), pa.array(digests, pa.string())],
                        ["doc_id", "block", "place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
                    text_type = rows.type
                    yield pa.record_batch([rows, pa.nulls(n, _POSTING)], ["text", "posting"])
                    used, first = used + n, first + n
        yield from postings()

    text = (f"struct<doc_id:{dict(docs.dtypes)['doc_id']},block:bigint,place:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,"
            "n_links:bigint,groups_sha256:string>")
    posting = "struct<block:bigint,pair:bigint,n_docs:bigint,n_links:bigint,planes:array<binary>>"
    return docs.select("doc_id", "text").mapInArrow(index, f"text {text}, posting {posting}")


def pair_counts(index: DataFrame) -> DataFrame:
    """Per ``pair`` of ids: its ids ``a`` and ``b``, in how many documents and
    links it occurs, and whether no pair with the same ``b`` has more links."""
    pairs = (index.filter("posting is not null").groupBy(F.col("posting.pair").alias("pair"))
             .agg(F.sum("posting.n_docs").alias("n_docs"), F.sum("posting.n_links").alias("n_links"))
             .withColumn("a", F.shiftright("pair", 32)).withColumn("b", F.col("pair").bitwiseAND(F.lit(2**32 - 1))))
    # One b has no more rows than there are ids of the other vocabulary.
    return pairs.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))


def _given(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores of the documents in the blocks of a task."""
    scores: dict[int, np.ndarray] = {}
    for batch in batches:
        n_links, best = (batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (1, 2))
        blocks, which = np.unique(batch.column(0).to_numpy(), return_inverse=True)
        row, place, weight = members(batch.column(3))
        total = np.zeros((2, len(blocks) * BLOCK), np.int64)
        at = which[row] * BLOCK + place
        np.add.at(total[0], at, weight * best[row])
        np.add.at(total[1], at, weight * n_links[row])
        for block, found in zip(blocks.tolist(), np.split(total, len(blocks), 1)):
            scores[block] = scores.get(block, 0) + found
    for block, (n_best, count_sum) in scores.items():
        used = np.flatnonzero(count_sum)
        yield pa.record_batch([pa.array(np.full(len(used), block)), pa.array(used), pa.array(n_best[used]), pa.array(count_sum[used])],
                              ["block", "place", "n_best", "count_sum"])


def aligned(docs: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its numbers of tokens, groups and links,
    ``n_best`` links whose pair is the most frequent of its B id, the sum of
    the counts of its links, and a digest of its groups (``a1,a2|b1;a3|b2``)."""
    index = stored(indexed(docs, vocabulary, pieces), "alignment-index")
    pairs = stored(pair_counts(index), "alignment-pairs").select("pair", F.col("n_links").alias("count"), "best")
    scores = (index.filter("posting is not null").select("posting.*").join(pairs, "pair")
              .select("block", "count", "best", "planes").repartition("block")
              .mapInArrow(_given, "block long, place long, n_best long, count_sum long"))
    texts = index.filter("text is not null").select("text.*").join(scores, ["block", "place"], "left")
    return texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
                        "groups_sha256")


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of the two default vocabularies over all documents."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return aligned(documents(spark, root), default_vocabulary(), pieces)
