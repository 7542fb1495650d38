"""Vectorized helpers over Arrow text columns: bytes, word chunks, word and n-gram hashes.

A word is a run of bytes without ASCII white space; upper and lower case
differ.  A null text counts as an empty one and has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 4 << 20

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit mix of ``x``; each seed gives another function."""
    x = x.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset where each text starts (and the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` of about ``limit`` text bytes, so that memory stays bounded.

    A longer text makes a part of its own.
    """
    ends = utf8(batch.column(column))[1][1:]
    start = 0
    while start < len(batch):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``, and for each text the index of its first word (and the end)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~is_space(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(stops[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and the index of the first word of each text (and the end)."""
    starts, ends, first = word_bounds(data, offsets)
    return mix(RollingHash(data).between(starts, ends)), first


class RollingHash:
    """Hashes of any stretches of ``data``; equal stretches have equal hashes wherever they are."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers(_STEP, len(data)), out=self.sums[1:])
        self.back = _powers(_STEP_BACK, len(data))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def each(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` bytes."""
        return (self.sums[length:] - self.sums[:-length]) * self.back[: len(self.back) - length + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``n`` words within a text, and the index of each text's first one.

    A text of fewer than ``n`` words, but at least one, has one n-gram: all its words.
    """
    counts = np.diff(first)
    grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(grams)])
    at = np.arange(starts[-1]) - np.repeat(starts[:-1] - first[:-1], grams)
    end = np.repeat(first[1:], grams)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    for k in range(n):
        out = out * _STEP + np.where(at + k < end, padded[at + k], np.uint64(k + 1))
    return mix(out, 1), starts


def shingles(column: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, repeats included, and where each text's begin."""
    return ngram_hashes(*word_hashes(*utf8(column)), n)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i] .. starts[i] + counts[i] - 1`` of all i in a row."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if total < 2**31 and starts.dtype == np.int32 else np.int64
    out = np.repeat((starts - (ends - counts)).astype(kind), counts)
    out += np.arange(total, dtype=kind)
    return out


def binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    values = np.ascontiguousarray(values)
    bounds = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(values)])
