"""One-permutation MinHash values of word shingles."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from streamtally.llm.text import mix, shingles

_EMPTY = np.uint64(2**64 - 1)


@cache
def _donors(bins: int) -> np.ndarray:
    """For each bin, the order in which it asks the others for a value when it is empty."""
    return np.argsort(mix(np.arange(bins * bins), 3).reshape(bins, bins), axis=1)


def minhash_bins(column: pa.Array, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` values for each text, and which texts have no word at all.

    Every shingle is hashed once: some bits choose the bin, the rest compete
    for its minimum.  An empty bin takes the value of the first filled one in
    a random order of its own (optimal densification).  The share of equal
    values of two texts estimates the Jaccard similarity of their shingles.
    """
    hashes, starts = shingles(column)
    bins = np.full(len(column) * count, _EMPTY)
    place = np.repeat(np.arange(len(column)) * count, np.diff(starts)) + (hashes % np.uint64(count)).astype(np.int64)
    np.minimum.at(bins, place, hashes >> np.uint64(8))
    bins = bins.reshape(-1, count)
    wordless = np.diff(starts) == 0
    filled = bins != _EMPTY
    row, at = np.nonzero(~filled & ~wordless[:, None])
    for attempt in range(count):
        if not len(row):
            break
        donor = _donors(count)[at, attempt]
        found = filled[row, donor]
        bins[row[found], at[found]] = bins[row[found], donor[found]]
        row, at = row[~found], at[~found]
    return bins, wordless
