"""Finding benchmark passages in documents by greedy string tiling."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.text import ngram_hashes, ragged, slices, utf8, word_hashes
from streamtally.storage import Staging

TILE_WORDS = 5
COVERAGE = 0.5
BLOCK_BYTES = 16 << 20
_MARKS = 1 << 22

#: Letters, digits and bytes of other characters stay; all else separates words.
_FOLD = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words without case and punctuation, and where each text's begin."""
    data, offsets = utf8(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")))
    return word_hashes(_FOLD[data], offsets)


def tile(seeds: np.ndarray, left: int, right: int, shortest: int = TILE_WORDS) -> int:
    """Words of the right text that non-overlapping matches with the left one cover.

    ``seeds`` holds pairs of places where ``shortest`` equal words begin.
    Seeds in a row on one diagonal form a match.  The longest match is marked
    first; what is left of a match that meets marked words competes again
    while it has ``shortest`` words.  Order doesn't matter, so a passage that
    was cut up and rearranged is still covered.
    """
    diagonal = seeds[:, 0] - seeds[:, 1]
    seeds = seeds[np.lexsort((seeds[:, 0], diagonal))]
    diagonal = seeds[:, 0] - seeds[:, 1]
    new = np.ones(len(seeds), bool)
    new[1:] = (diagonal[1:] != diagonal[:-1]) | (seeds[1:, 0] != seeds[:-1, 0] + 1)
    begins = np.flatnonzero(new)
    lengths = np.diff(np.append(begins, len(seeds))) + shortest - 1
    queue = [(-n, int(i), int(j)) for n, (i, j) in zip(lengths.tolist(), seeds[begins], strict=True)]
    heapq.heapify(queue)
    base = int(seeds[:, 0].min()) if len(seeds) else 0
    marked_left = np.zeros(left - base, bool)
    marked_right = np.zeros(right, bool)
    while queue:
        n, i, j = heapq.heappop(queue)
        n = -n
        free = ~(marked_left[i - base : i - base + n] | marked_right[j : j + n])
        if free.all():
            marked_left[i - base : i - base + n] = True
            marked_right[j : j + n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= shortest:
                heapq.heappush(queue, (a - b, i + a, j + a))
    return int(marked_right.sum())


@dataclass
class TestBlock:
    """The n-grams of some benchmark items, sorted, with the item and place of each."""

    items: list
    lengths: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, items: list, texts: list[str | None]) -> TestBlock:
        words, first = plain_words(pa.array(texts, pa.large_string()))
        grams, starts = ngram_hashes(words, first, TILE_WORDS)
        lengths = np.diff(first)
        owner = np.repeat(np.arange(len(items)), np.diff(starts))
        place = np.arange(len(grams)) - starts[owner]
        keep = lengths[owner] >= TILE_WORDS
        order = np.argsort(grams[keep], kind="stable")
        return cls(items, lengths, grams[keep][order], owner[keep][order], place[keep][order])

    def marks(self) -> np.ndarray:
        out = np.zeros(_MARKS, bool)
        out[(self.grams % np.uint64(_MARKS)).astype(np.int64)] = True
        return out

    def search(self, column: pa.Array, marks: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, covered words) for texts and items that share a seed."""
        words, first = plain_words(column)
        grams, starts = ngram_hashes(words, first, TILE_WORDS)
        at = np.flatnonzero(marks[(grams % np.uint64(_MARKS)).astype(np.int64)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        seed = ragged(low, high - low)
        at = np.repeat(at, high - low)
        doc = np.searchsorted(starts, at, "right") - 1
        order = np.lexsort((self.owners[seed], doc))
        doc, seed, at = doc[order], seed[order], at[order]
        owner = self.owners[seed]
        pairs = np.stack([at - starts[doc], self.places[seed]], axis=1)
        cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(owner) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(doc)], strict=True):
            if a < b:
                d, o = int(doc[a]), int(owner[a])
                yield d, o, tile(pairs[a:b], int(first[d + 1] - first[d]), int(self.lengths[o]))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words in runs of five or more.

    Returns ``key, item_id, coverage`` for each such pair.  Case and
    punctuation are ignored.  The benchmark is sent to the tasks in blocks of
    about ``block_bytes`` of text, each compared with all documents in one pass, so
    documents are never shuffled.  With several blocks, the matches of each are
    stored before the next one is read, and only one is in memory.  Null texts and items of fewer than five
    words match nothing.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size * 2 // block_bytes) if size > block_bytes else 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, item {dict(items.dtypes)['item']}, coverage double"
    item_type = items.select("item").limit(0).toArrow().schema.field("item").type

    def search(tests: TestBlock) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            marks = tests.marks()
            for part in (part for batch in batches for part in slices(batch, "text")):
                found = [(d, tests.items[o], n / tests.lengths[o]) for d, o, n in tests.search(part.column("text"), marks)]
                found = [x for x in found if x[2] >= coverage]
                at, names, shares = zip(*found, strict=True) if found else ((), (), ())
                keys = part.column("key").take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays([keys, pa.array(names, item_type), pa.array(shares, pa.float64())], ["key", "item", "coverage"])

        return rows.mapInArrow(run, schema)

    stage, found = Staging(docs.sparkSession, "contamination"), None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        part = search(TestBlock.build([r["item"] for r in own], [r["text"] for r in own]))
        if blocks > 1:
            part = stage.save(part, f"block-{block}")
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"key": key, "item": item})


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold half or more of a benchmark item."""
    docs, tests = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_contamination(docs, tests)
