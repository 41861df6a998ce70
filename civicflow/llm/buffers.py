"""Vectorised work on the bytes of many texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def blocks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of at most ``most_bytes`` together (a longer text
    comes alone): index of the first, their bytes, and the n + 1 offsets.
    A null counts as an empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        size = 1 << max(20, (n - 1).bit_length())
        for name, base in (("_powers", _MULTIPLIER), ("_inverse", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one after the other."""
    total = np.cumsum(lengths)
    if not len(total) or not total[-1]:
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - lengths), lengths)


class RangeHashes:
    """64-bit hashes of any byte ranges of one buffer.  Equal ranges hash
    alike wherever they lie, so hashes compare across texts and tasks."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        _grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        terms = values[data] if data.dtype == np.uint8 else data
        np.cumsum(terms * _powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64) if isinstance(end, np.ndarray) else np.uint64(end - start)
        return mix((self.sums[end] - self.sums[start]) * _inverse[start] + length)


class KeyTable:
    """Fixed map from distinct 64-bit keys to their positions, looked up for
    whole arrays: two hashed slots for each key, chosen when it is built."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self.none = len(keys)
        self.bits = max(10, int(len(keys)).bit_length() + 4)
        for self.seed in range(1, 200):
            first = self._slot(keys, 0)
            self.first = np.full(1 << self.bits, self.none, np.int32)
            self.first[first] = np.arange(len(keys), dtype=np.int32)
            left = np.flatnonzero(self.first[first] != np.arange(len(keys)))
            second = self._slot(keys[left], 1)
            if len(np.unique(second)) == len(left):
                self.second = np.full(1 << self.bits, self.none, np.int32)
                self.second[second] = left
                return
        raise ValueError("keys repeat")

    def _slot(self, keys: np.ndarray, which: int) -> np.ndarray:
        odd = np.uint64((0x9E3779B97F4A7C15 * (2 * self.seed + which) | 1) & (2**64 - 1))
        with np.errstate(over="ignore"):
            return ((keys ^ (keys >> np.uint64(29))) * odd) >> np.uint64(64 - self.bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or the number of keys where it is absent."""
        at = self.first[self._slot(keys, 0)]
        miss = np.flatnonzero(self.keys[at] != keys)
        if len(miss):
            lost = keys[miss] if keys.ndim == 1 else keys.reshape(-1)[miss]
            other = self.second[self._slot(lost, 1)]
            other[(self.keys[other] != lost)] = self.none
            at.reshape(-1)[miss] = other
        return at


def padded(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``width`` bytes of every word as rows of a matrix, filled up
    with zeros, and the lengths in bytes."""
    wide = pa.types.is_large_string(words.type) or pa.types.is_large_binary(words.type)
    offsets = np.frombuffer(words.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    length = np.diff(offsets)
    at = offsets[:-1, None] + np.arange(width)
    inside = np.arange(width) < length[:, None]
    return np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else 0, 0).astype(np.uint8), length
