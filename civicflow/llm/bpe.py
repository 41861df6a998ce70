"""Byte-level BPE encoding and decoding with a lexicon automaton.

Frequent words of the corpus are compiled, with the ids they encode to, into
a minimal acyclic transducer: words share prefixes and suffixes, and the sum
of the outputs along a word's path is its number in the lexicon, which leads
to its ids.  The automaton is a file that workers map into memory.  Words it
does not hold go through the merges of the vocabulary, exactly.  So the
lexicon changes the speed and never the ids.

Whole texts are encoded; null counts as the empty text, which has no ids.
The vocabulary's special tokens are recognised in the text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import tempfile
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.buffers import KeyTable, blocks, padded, ragged
from civicflow.llm.text import documents

LEXICON_WORDS = 50_000
_LONGEST = 24  # bytes of a word that the lexicon may hold
_LETTER, _NUMBER, _SPACE, _OTHER = 0, 1, 2, 3
_WHITE = "\t\n\x0b\x0c\r \x85\xa0                　"
_kinds: np.ndarray | None = None


def _kind_of_chars() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    global _kinds
    if _kinds is None:
        group = {"L": _LETTER, "N": _NUMBER}
        _kinds = np.fromiter((group.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8)
        _kinds[[ord(c) for c in _WHITE]] = _SPACE
    return _kinds


def split_words(data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where the words of UTF-8 ``data`` start.  No word crosses a break.

    A word is a run of letters, of numbers or of other characters, with one
    space before it if there is one; an English contraction such as ``'ll``;
    or a run of white space, without the last character when text follows.
    """
    n = len(data)
    kinds = _kind_of_chars()
    kind = kinds[data]
    lead = np.flatnonzero(data >= 0xC0)
    first = data[lead].astype(np.int64)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    point = first & (0x7F >> size)
    for k in (1, 2, 3):
        on = np.flatnonzero(size > k)
        point[on] = point[on] << 6 | data[lead[on] + k] & 0x3F
    found = kinds[point]
    for k in range(4):
        on = size > k
        kind[lead[on] + k] = found[on]
    apart = np.zeros(n + 1, bool)
    apart[breaks] = True
    apart[n] = True
    begins = apart.copy()
    begins[1:n] |= kind[1:] != kind[:-1]
    run = np.flatnonzero(begins)
    begins[n] = False
    run, end = run[:-1], run[1:]
    # The last character of white space that text follows stands apart, and
    # a plain space joins what follows.
    space = np.flatnonzero((kind[run] == _SPACE) & ~apart[end])
    last = end[space] - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    begins[last] = True
    begins[end[space][data[last] == 0x20]] = False
    # Contractions: an apostrophe on its own before letters.
    quote = np.flatnonzero((end - run == 1) & (data[run] == 0x27) & begins[run] & ~apart[end])
    quote = quote[quote + 1 < len(run)]
    quote = quote[kind[run[quote + 1]] == _LETTER]
    at, letters = run[quote] + 1, end[quote + 1] - run[quote + 1]
    one = np.isin(data[at], np.frombuffer(b"stmd", np.uint8))
    after = data[np.minimum(at + 1, n - 1)]
    two = (letters > 1) & (((data[at] == 0x72) | (data[at] == 0x76)) & (after == 0x65) | (data[at] == 0x6C) & (after == 0x6C))
    begins[at[one | two]] = False
    more = (one & (letters > 1)) | (two & (letters > 2))
    begins[at[more] + np.where(one, 1, 2)[more]] = True
    return np.flatnonzero(begins[:n])


class Lexicon:
    """Minimal acyclic transducer from words to their numbers, and the ids of
    each.  ``arcs`` has for each state and byte (256: the word ends) the next
    state and the output, in the order of state and byte."""

    ARC = np.dtype([("key", np.int64), ("to", np.int32), ("output", np.int32)])

    def __init__(self, arcs: np.ndarray, ids: np.ndarray):
        self.arcs, self.words = arcs, int(ids[0]) if len(ids) else 0
        self.keys = arcs["key"]
        self.start, self.ids = ids[1:self.words + 2], ids[self.words + 2:]

    @classmethod
    def compile(cls, words: list[bytes], ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Arcs and ids for distinct words in ascending order."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []
        reach: list[int] = []
        path: list[list[tuple[int, int]]] = [[]]  # arcs so far of the states on the last word's path
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                arcs = tuple(path.pop())
                if arcs not in known:
                    known[arcs] = len(states)
                    states.append(arcs)
                    reach.append(sum(1 if b == 256 else reach[to] for b, to in arcs))
                path[-1].append((last[len(path) - 1], known[arcs]))

        for word in words:
            same = len(os.path.commonprefix([last, word]))
            close(same)
            path.extend([] for _ in word[same:])
            path[-1].append((256, -1))
            last = word
        close(0)
        root = tuple(path[0])
        rows = []
        for state, arcs in enumerate([root, *states]):
            before = 0
            for b, to in sorted(arcs, key=lambda a: (a[0] + 1) % 257):  # a word comes before its extensions
                rows.append((state * 257 + b, to + 1, before))
                before += 1 if b == 256 else reach[to]
        start = np.cumsum([0, *map(len, ids)])
        return (np.array(sorted(rows), cls.ARC),
                np.concatenate([[len(words)], start, *ids]).astype(np.int32))

    def find(self, words: pa.Array) -> np.ndarray:
        """Number of each word in the lexicon, or -1."""
        chars, length = padded(words, _LONGEST)
        number = np.full(len(words), -1)
        rows = np.flatnonzero(length <= _LONGEST) if len(self.keys) else np.zeros(0, np.int64)
        state, total = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k in range(_LONGEST + 1):
            if not len(rows):
                break
            ends = length[rows] == k
            key = state * 257 + np.where(ends, 256, chars[rows, min(k, _LONGEST - 1)].astype(np.int64))
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[at] == key
            total = total + self.arcs["output"][at]
            number[rows[ends & there]] = total[ends & there]
            on = there & ~ends
            rows, state, total = rows[on], self.arcs["to"][at[on]].astype(np.int64), total[on]
        return number


class Vocabulary:
    """Tokens and merges of a byte-level BPE vocabulary in the JSON format of
    the ``tokenizers`` library.  Without ``special``, its special tokens are
    plain text where they occur."""

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Bytes without a printable character of their own are written as
        # characters from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ids = spec["model"]["vocab"]
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if all(c in byte_of for c in t)}
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"] if special}
        tokens |= {i: t for t, i in self.special.items()}
        all_tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(all_tokens), np.uint8)
        self.size = np.array([len(t) for t in all_tokens])
        self.start = np.cumsum(self.size) - self.size
        self.byte_ids = np.array([ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = KeyTable(np.array([ids[a] << 32 | ids[b] for a, b in merges], np.uint64))
        self.merged = np.array([*(ids[a + b] for a, b in merges), 0], np.int64)

    def digest(self) -> str:
        """Differs for vocabularies that encode or decode differently."""
        parts = (self.bytes, self.size, self.byte_ids, self.pairs.keys, self.merged)
        return hashlib.md5(b"".join(p.tobytes() for p in parts) + repr(self.special).encode()).hexdigest()


class Codec:
    """Encodes and decodes Arrow arrays of texts."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon

    def split(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The words of several texts, one after the other."""
        breaks = [offsets[:-1][offsets[:-1] < len(data)]]
        whole = data.tobytes()
        ends = offsets[1:]
        covered = []
        for token in self.vocabulary.special:
            at = whole.find(token)
            while at >= 0:
                if at + len(token) <= ends[np.searchsorted(ends, at, "right")]:  # inside one text
                    breaks.append([at, at + len(token)] if at + len(token) < len(data) else [at])
                    covered.append((at, at + len(token)))
                    at = whole.find(token, at + len(token))
                else:
                    at = whole.find(token, at + 1)
        starts = split_words(data, np.concatenate(breaks).astype(np.int64))
        if covered:
            inside = np.zeros(len(data), bool)
            for a, b in covered:
                inside[a + 1:b] = True
            starts = starts[~inside[starts]]
        bounds = np.append(starts, len(data)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one after the other, and how many each has."""
        count, parts = np.zeros(len(words), np.int64), []
        found = self.lexicon.find(words) if self.lexicon else np.full(len(words), -1)
        seen = np.flatnonzero(found >= 0)
        if len(seen):
            start, end = self.lexicon.start[found[seen]], self.lexicon.start[found[seen] + 1]
            count[seen] = end - start
            parts.append((seen, self.lexicon.ids[ragged(start.astype(np.int64), count[seen])]))
        rest = np.flatnonzero(found < 0)
        _, length = padded(words, 1)
        for low, high in ((0, 8), (8, 16), (16, 64)):
            for group in np.array_split(rest[(length[rest] > low) & (length[rest] <= high)], 1 + len(rest) // 50_000):
                if len(group):
                    count[group], ids = self._merge(words.take(pa.array(group)), high)
                    parts.append((group, ids))
        for i in rest[length[rest] > 64]:
            word = words[i].as_py()
            ids = [self.vocabulary.special[word]] if word in self.vocabulary.special else self._merge_long(word)
            count[i] = len(ids)
            parts.append((np.array([i]), np.array(ids)))
        start = np.cumsum(count) - count
        ids = np.zeros(int(count.sum()), np.int32)
        for rows, values in parts:
            ids[ragged(start[rows], count[rows])] = values
        for token, number in self.vocabulary.special.items():
            for i in np.flatnonzero(length == len(token)):
                if words[i].as_py() == token:
                    ids[start[i]:start[i] + count[i]] = -1
                    ids[start[i]] = number
        if (ids < 0).any():
            keep = ids >= 0
            count = np.add.reduceat(keep.astype(np.int64), start) if len(start) else count
            ids = ids[keep]
        return ids, count

    def _merge(self, words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to many words together: in every round each word
        makes its earliest merge, at the first place where it fits."""
        v = self.vocabulary
        chars, length = padded(words, width)
        ids = v.byte_ids[chars]
        columns = np.arange(width - 1)
        none = v.pairs.none

        def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return v.pairs.find((left << 32 | right).astype(np.uint64))

        rank = np.where(columns < length[:, None] - 1, ranks(ids[:, :-1], ids[:, 1:]), none)
        out = ids.copy()
        size = length.copy()
        rows = np.arange(len(ids))
        while len(rows):
            best = rank.argmin(1)
            here = np.arange(len(rows))
            lowest = rank[here, best]
            on = lowest < none
            if not on.all():
                out[rows[~on]] = ids[~on]
                rows, ids, rank, best, lowest = rows[on], ids[on], rank[on], best[on], lowest[on]
                here = here[:len(rows)]
                if not len(rows):
                    break
            shift = np.minimum(columns + (columns > best[:, None]), width - 1)
            ids = np.concatenate([np.take_along_axis(ids, shift, 1), ids[:, -1:]], 1)
            rank = np.take_along_axis(rank, np.minimum(columns + (columns >= best[:, None]), width - 2), 1)
            ids[here, best] = v.merged[lowest]
            size[rows] -= 1
            left = size[rows]
            rank[columns >= left[:, None] - 1] = none
            for at, on in ((best - 1, best > 0), (best, best < left - 1)):
                k = here[on]
                rank[k, at[on]] = ranks(ids[k, at[on]], ids[k, at[on] + 1])
        return size, out[np.arange(width) < size[:, None]]

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for one long word, with a heap of pairs."""
        v = self.vocabulary
        ids = v.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        first = v.pairs.find((np.array(ids[:-1]) << 32 | np.array(ids[1:])).astype(np.uint64))
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r < v.pairs.none]
        heapq.heapify(heap)

        def push(i: int) -> None:
            rank = int(v.pairs.find(np.array([ids[i] << 32 | ids[after[i]]], np.uint64))[0])
            if rank < v.pairs.none:
                heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = int(v.merged[rank]), -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
                push(i)
            if before[i] >= 0:
                push(before[i])
        return [i for i in ids if i >= 0]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For consecutive groups of texts: their ids, and n + 1 offsets."""
        for _, data, offsets in blocks(texts, 4 << 20):
            if not len(data):
                yield np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
                continue
            words = self.split(data, offsets)
            coded = words.dictionary_encode()
            which = coded.indices.to_numpy()
            ids, count = self.encode_words(coded.dictionary)
            start = np.cumsum(count) - count
            total = np.append(0, np.cumsum(count[which]))
            starts = np.frombuffer(words.buffers()[1], np.int32)
            yield (ids[ragged(start[which], count[which])],
                   total[np.searchsorted(starts, offsets)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """UTF-8 text of every range of ids; bytes that are no text become
        the replacement character."""
        v = self.vocabulary
        size = v.size[ids]
        data = v.bytes[ragged(v.start[ids], size)].tobytes()
        ends = np.append(0, np.cumsum(size))[offsets].tolist()
        texts = [data[a:b] for a, b in zip(ends, ends[1:])]
        return [t if t.isascii() else t.decode("utf-8", "replace").encode() for t in texts]


_codecs: dict[str, Codec] = {}
_sent: dict[tuple[str, str], str] = {}  # files that an application has, by its id and their name


def _send(spark: SparkSession, part: np.ndarray) -> str:
    """Name of the file with ``part`` that Spark has for every executor.  An
    application takes a name from one path only, so each is sent once."""
    name = f"lexicon-{hashlib.md5(part.tobytes()).hexdigest()}.npy"
    known = (spark.sparkContext.applicationId, name)
    if known not in _sent:
        _sent[known] = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
        np.save(_sent[known], part)
        spark.sparkContext.addFile(_sent[known])
    return name


class SharedCodec:
    """A codec for use in tasks: the vocabulary is broadcast, the lexicon is
    a file that Spark sends to every executor once, where workers map it."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, lexicon: tuple[np.ndarray, np.ndarray] | None = None):
        self.vocabulary = spark.sparkContext.broadcast(vocabulary)
        self.files = [_send(spark, part) for part in lexicon or ()]
        self.key = "".join([vocabulary.digest(), *self.files])

    def get(self) -> Codec:
        if self.key not in _codecs:
            maps = [np.load(SparkFiles.get(name), mmap_mode="r") for name in self.files]
            _codecs[self.key] = Codec(self.vocabulary.value, Lexicon(*maps) if maps else None)
        return _codecs[self.key]


def frequent_words(docs: DataFrame, codec: SharedCodec, most: int = LEXICON_WORDS) -> list[bytes]:
    """The ``most`` frequent words of all texts that the lexicon can hold, in
    ascending order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0), 4 << 20):
                if len(data):
                    found = codec.get().split(data, offsets).dictionary_encode()
                    n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                    short = padded(found.dictionary, 1)[1] <= _LONGEST
                    yield pa.record_batch([found.dictionary.filter(pa.array(short)), pa.array(n[short])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(most).select("word").collect()
    return sorted(bytes(r[0]) for r in top)


def corpus_codec(docs: DataFrame, vocabulary_path: str, lexicon_words: int = LEXICON_WORDS) -> SharedCodec:
    """A codec whose lexicon holds the frequent words of ``docs``."""
    spark = docs.sparkSession
    vocabulary = Vocabulary(vocabulary_path)
    words = [w for w in frequent_words(docs, SharedCodec(spark, vocabulary), lexicon_words) if w not in vocabulary.special]
    if not words:
        return SharedCodec(spark, vocabulary)
    ids, count = Codec(vocabulary).encode_words(pa.array(words, pa.binary()))
    return SharedCodec(spark, vocabulary, Lexicon.compile(words, np.split(ids, np.cumsum(count)[:-1])))


def encoded(text: Column, codec: SharedCodec) -> Column:
    """The ids of each text, as an array."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                     for ids, offsets in codec.get().encode(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
    return encode(text)


def decoded(ids: Column, codec: SharedCodec) -> Column:
    """The text of each array of ids; null has the empty text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            lists = lists.fill_null([]) if lists.null_count else lists
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            offsets = lists.offsets.to_numpy().astype(np.int64)
            yield pa.array([t.decode() for t in codec.get().decode(flat, offsets - offsets[0])], pa.string())
    return decode(ids)


def round_trip(docs: DataFrame, codec: SharedCodec) -> DataFrame:
    """Per row of ``docs``: the number of its ids, and SHA-256 digests of the
    ids (decimal, joined by commas) and of the text they decode to."""
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use = codec.get()
        decimal = [str(i) for i in range(len(use.vocabulary.size))]
        for texts in batches:
            counts, of_ids, of_texts = [], [], []
            for ids, offsets in use.encode(texts):
                bounds = offsets.tolist()
                for a, b in zip(bounds, bounds[1:]):
                    line = ",".join([decimal[i] for i in ids[a:b].tolist()])
                    of_ids.append(hashlib.sha256(line.encode()).hexdigest())
                counts.extend(np.diff(offsets).tolist())
                of_texts.extend(hashlib.sha256(t).hexdigest() for t in use.decode(ids, offsets))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests.asNondeterministic()("text").alias("_")).select("doc_id", "_.*")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests for every document."""
    docs = documents(spark, root)
    return round_trip(docs, corpus_codec(docs, default_vocabulary()))
