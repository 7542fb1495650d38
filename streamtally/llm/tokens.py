"""Exact subword encoding of whole Arrow text columns, one distinct word at a time."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from streamtally.llm.text import is_space, ragged, utf8

CACHED_WORDS = 1_200_000
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def read_vocabulary(path: str) -> str:
    """The tokenizer file's content, to be sent to the tasks (a few megabytes)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where ``data`` can be cut without changing its tokens.

    That is before white space that ends a word, and between an ASCII letter
    and a following ASCII mark or digit: no token of the supported
    vocabularies spans such a place.  After characters that may be wide
    Unicode spaces no cut is made.
    """
    space = is_space(data)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[2:-1] &= data[:-2] != 0xC2
    cut[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    letter = _LETTER[data]
    cut[1:-1] |= letter[:-1] & ~letter[1:] & (data[1:] < 128)
    cut[offsets] = True
    return np.flatnonzero(cut)


def uncut(cuts: np.ndarray, data: np.ndarray, offsets: np.ndarray, strings: list[bytes]) -> np.ndarray:
    """``cuts`` without those that would part one of ``strings`` within a text."""
    raw, inside = data.tobytes(), []
    for string in strings:
        at = raw.find(string)
        while at >= 0:
            end = at + len(string)
            if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end, "left"):
                inside.append(np.arange(at + 1, end))
            at = raw.find(string, at + 1)
    return np.setdiff1d(cuts, np.concatenate(inside)) if inside else cuts


class Encoder:
    """Encodes texts with a ``tokenizers`` vocabulary, as one call for each whole text would.

    So the string of a special token in a text gets that token's id.  Each
    distinct chunk of text is encoded once and remembered.
    """

    def __init__(self, vocabulary: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.array([self.end_id], np.uint32)
        self.starts, self.counts = np.array([0], np.int32), np.array([1], np.int32)

    def _learn(self, chunks: list[bytes]) -> None:
        words = [c.decode("utf-8", "replace") for c in chunks]
        encoded = self.tokenizer.encode_batch([words], is_pretokenized=True, add_special_tokens=False)[0]
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunks)).astype(np.int32)
        self.known.update(zip(chunks, range(len(self.counts), len(self.counts) + len(chunks)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts, dtype=np.int32) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.array(encoded.ids, np.uint32)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by the end id, and where each text's ids start."""
        data, offsets = utf8(column)
        cuts = uncut(chunk_starts(data, offsets), data, offsets, self.added)
        parts = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self._forget()
        if new := [c for c in distinct if c not in self.known]:
            self._learn(new)
        place = np.fromiter(map(self.known.get, distinct, repeat(0)), np.int32, len(distinct))
        codes = place[parts.indices.to_numpy()] if len(distinct) else np.zeros(0, np.int32)
        ends = np.searchsorted(cuts[:-1], offsets[1:])
        codes = np.insert(codes, ends, 0)
        counts = self.counts[codes]
        ids = self.ids[ragged(self.starts[codes], counts)]
        totals = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return ids, totals[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]


@lru_cache(maxsize=2)
def encoder(vocabulary: str, end_id: int) -> Encoder:
    """This process's encoder for a vocabulary."""
    return Encoder(vocabulary, end_id)
