"""Burrows-Wheeler transforms of byte blocks and their merging."""

from __future__ import annotations

import numpy as np


def rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``data``, read as a ring, in the order of their next ``depth`` bytes or more."""
    n = len(data)
    ring = np.resize(data, n + 8)
    code = np.zeros(n, np.uint64)
    for k in range(8):
        code = code << np.uint64(8) | ring[k : k + n]
    order = np.argsort(code, kind="stable")
    code = code[order]
    # Each place's rank is where the places with the same bytes so far begin in the order.
    new = np.append(True, code[1:] != code[:-1])
    rank = np.empty(n, np.uint64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    length = 8
    while length < depth:
        slots = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(slots):
            break
        tied = order[slots]
        code = rank[tied] << np.uint64(32) | rank[(tied + length) % n]
        by_code = np.argsort(code, kind="stable")
        tied, code = tied[by_code], code[by_code]
        order[slots] = tied
        new[slots] = np.append(True, code[1:] != code[:-1])
        rank[tied] = np.maximum.accumulate(np.where(new[slots], slots, 0))
        length *= 2
    return order


def merged_repeats(blocks: list[np.ndarray], depth: int) -> list[np.ndarray]:
    """For every place of every block, a number that places with the same next ``depth`` bytes share.

    Each block is sorted on its own and kept as its transform: the byte before
    each place, in sorted order.  The merged order starts with one block after
    the other.  Each round stably sorts it by the transforms' bytes, which
    puts it in the order of one more byte, or of two at a time.  Places that no round has parted
    have that many bytes in common, so after ``depth`` rounds the intervals
    between the partings are the repeated strings.  A place that is parted from
    both neighbours stays so and leaves the merge.
    """
    orders = [rotations(block, depth) for block in blocks]
    starts = np.cumsum([0, *map(len, blocks)])
    before = np.concatenate([block[order - 1] for block, order in zip(blocks, orders, strict=True)])
    # The place before each place, as a number in its own block's sorted order.
    back = np.empty(len(before), np.int32)
    for start, own in zip(starts.tolist(), (before[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)), strict=False):
        back[start + np.argsort(own, kind="stable")] = np.arange(start, start + len(own), dtype=np.int32)
    size = len(before)
    place = np.arange(size, dtype=np.int32)
    interval = np.zeros(size, np.int32)
    steps = [(before, back)] * (depth % 2)
    if depth > 1:
        steps += [(before[back].astype(np.uint16) << np.uint16(8) | before, back[back])] * (depth // 2)
    for before, back in steps:
        symbols = before[place]
        order = np.argsort(symbols, kind="stable")
        place, symbols, interval = back[place[order]], symbols[order], interval[order]
        parted = np.ones(len(place) + 1, bool)
        parted[1:-1] = (interval[1:] != interval[:-1]) | (symbols[1:] != symbols[:-1])
        shared = ~(parted[:-1] & parted[1:])
        place, interval = place[shared], np.cumsum(parted[:-1], dtype=np.int32)[shared]
    # Intervals are numbered up to the number of places; each place that left gets a number beyond that.
    merged = np.arange(1, size + 1, dtype=np.int32) + size
    merged[place] = interval
    return [_by_place(order, merged[start : start + len(order)]) for order, start in zip(orders, starts.tolist(), strict=False)]


def _by_place(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(order), np.int64)
    out[order] = values
    return out
