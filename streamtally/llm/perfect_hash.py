"""A minimal perfect hash over 64-bit keys, with fingerprints that reject other keys."""

from __future__ import annotations

import numpy as np

from streamtally.llm.text import mix

BITS_PER_KEY = 2
_FINGERPRINT_SEED = 10_007


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1 in constant time.

    Each level hashes the keys that are left into a bit array twice their
    number and sets the bits that exactly one key hits; the others go on to
    the next level.  A key's slot is the number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.sizes, self.bits, self.fingerprints = sizes, bits, fingerprints
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        self.bases = np.concatenate([[0], np.cumsum(sizes)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the function for distinct ``keys``."""
        left, sizes, levels = keys.astype(np.uint64), [], []
        while len(left):
            size = (BITS_PER_KEY * len(left) + 63) // 64 * 64
            at = (mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        made = cls(np.array(sizes, np.int64), bits, np.zeros(len(keys), np.uint16))
        made.fingerprints[made._slots(keys)] = made._fingerprint(keys)
        return made

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(keys, _FINGERPRINT_SEED) >> np.uint64(48)).astype(np.uint16)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        todo, keys = np.arange(len(keys)), keys.astype(np.uint64)
        for level, size in enumerate(self.sizes):
            at = (mix(keys[todo], level) % np.uint64(size)).astype(np.int64) + self.bases[level]
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            rank = self.before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[todo[hit]] = rank[hit]
            todo = todo[~hit]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for one that is not in the set.

        An absent key passes by chance once in 65,536 times.
        """
        slots = self._slots(keys)
        held = slots >= 0
        held[held] = self.fingerprints[slots[held]] == self._fingerprint(keys[held])
        return np.where(held, slots, -1)
