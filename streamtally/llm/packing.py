"""Packing token sequences of documents into as few fixed-length sequences as possible.

Only the lengths matter for a packing, and there are at most ``size`` of them.
So the tasks count lengths, the driver plans fillings of lengths with how
often each is used, and the tasks give each piece its place by its rank among
the pieces of its length.  The plan's size does not depend on the data's.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.text import slices
from streamtally.llm.tokens import encoder, read_vocabulary
from streamtally.storage import Staging

SEQUENCE_TOKENS = 1024
END_ID = 2
SEARCH_STEPS = 20_000
SEARCH_FILLINGS = 2_000

Filling = tuple[tuple[int, ...], int]


def best_fit(counts: dict[int, int], size: int) -> list[Filling]:
    """Best-fit decreasing on counted lengths: each goes where it leaves the least room."""
    room: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fits = min((r for r in room if r >= length and room[r]), default=None)
            if fits is None:
                each = size // length
                if left >= each:
                    room[size - each * length][(length,) * each] += left // each
                if left % each:
                    room[size - left % each * length][(length,) * (left % each)] += 1
                break
            items, bins = next(iter(room[fits].items()))
            used = min(left, bins)
            room[fits][items] -= used
            if not room[fits][items]:
                del room[fits][items]
            if not room[fits]:
                del room[fits]
            room[fits - length][(*items, length)] += used
            left -= used
    return [(items, n) for group in room.values() for items, n in group.items() if n]


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> tuple[int, ...]:
    """The filling of ``room`` with least waste, found by branch and bound.

    The first filling tried is the greedy one.  Fillings of fewer and longer
    pieces come first and dominate later ones with the same waste, since
    short pieces are easier to place afterwards.  A branch ends when even all
    pieces left would not beat the best filling, and the search ends at no
    waste, or after a fixed number of steps with the best filling so far.
    """
    best: tuple[int, ...] = ()
    best_sum = steps = 0
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    while stack and best_sum < room and steps < SEARCH_STEPS:
        at, total, items = stack.pop()
        steps += 1
        if total > best_sum:
            best, best_sum = items, total
        while at < len(lengths) and lengths[at] > room - total:
            at += 1
        if at == len(lengths):
            continue
        length = lengths[at]
        stack.append((at + 1, total, items))
        if items.count(length) < counts[length]:
            stack.append((at, total + length, (*items, length)))
    return best


def completions(counts: dict[int, int], lengths: list[int], room: int, waste: int) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room`` that leave at most ``waste`` free, the fullest first.

    A filling is dominated if a piece that is left over fits in beside the
    others or in place of a shorter one.  The search ends after a fixed number of steps.
    """
    found, steps = [], 0
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    while stack and steps < SEARCH_STEPS:
        at, total, items = stack.pop()
        steps += 1
        while at < len(lengths) and lengths[at] > room - total:
            at += 1
        if at < len(lengths):
            length = lengths[at]
            stack.append((at + 1, total, items))
            if items.count(length) < counts[length]:
                stack.append((at, total + length, (*items, length)))
        elif room - total <= waste:
            free = [x for x in lengths if items.count(x) < counts[x]]
            if not any(x < y <= x + room - total for x in {0, *items} for y in free):
                found.append((room - total, len(found), items))
    return [items for _, _, items in sorted(found)]


def plan_fillings(counts: dict[int, int], size: int) -> list[Filling]:
    """Fillings of sequences of ``size`` tokens that use every counted length, and how often to use each.

    Bin completion: the longest piece left opens a sequence and a completion
    closes it.  The first plan takes the fullest completion each time, as
    often as the counts allow.  Then come plans that take another undominated
    completion, or the same one less often, at one place, at two, and so on.
    The best plan so far, at first the best-fit packing, is the incumbent: a
    branch ends when its waste shows that it cannot need fewer sequences.  The
    search ends when the tokens fit no fewer sequences, or after
    ``SEARCH_FILLINGS`` fillings beyond the first plan.
    """
    best = best_fit(counts, size)
    most = sum(n for _, n in best)
    tokens = sum(length * n for length, n in counts.items())
    # Changes from the fullest completions, minus the depth, a serial number, then the branch.
    queue: list[tuple] = [(0, 0, 0, dict(counts), (), 0, 0, None, False)]
    serial = tried = 0
    while queue and most > -(-tokens // size) and tried < SEARCH_FILLINGS:
        changes, depth, _, left, items, times, waste, plan, others = heapq.heappop(queue)
        spare = (most - 1) * size - tokens - waste
        if spare < 0:
            continue
        tried += changes > 0
        if times:
            left = {x: n - times * items.count(x) for x, n in left.items() if n > times * items.count(x)}
            plan = (items, times, plan)
        if not left:
            most, best = (tokens + waste) // size, []
            while plan:
                best.append(plan[:2])
                plan = plan[2]
            continue
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        lengths = sorted((x for x, n in rest.items() if n), reverse=True)
        first = fullest(rest, lengths, size - longest)
        for closing in completions(rest, lengths, size - longest, spare) if others else [first]:
            filling = (longest, *closing)
            often = min(left[x] // filling.count(x) for x in set(filling))
            if others and closing == first:
                often //= 2
            while often:
                serial += 1
                heapq.heappush(queue, (changes, depth - 1, serial, left, filling, often, waste + (size - sum(filling)) * often, plan, False))
                often = often // 2 if others else 0
        if not others:
            serial += 1
            heapq.heappush(queue, (changes + 1, depth, serial, left, (), 0, waste, plan, True))
    return best


class Places:
    """Turns a piece's length and rank into its sequence and offset."""

    def __init__(self, plan: list[Filling], size: int):
        used, runs, sequence = defaultdict(int), [], 0
        for items, times in plan:
            offset = 0
            for length in items:
                runs.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            sequence += times
        runs.sort()
        self.lengths, self.ranks, self.sequences, self.offsets = (np.array(x, np.int64) for x in zip(*runs, strict=True)) if runs else (np.zeros(0, np.int64),) * 4
        self.firsts = np.searchsorted(self.lengths, np.arange(size + 2))

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            own = lengths == length
            a, b = self.firsts[length], self.firsts[length + 1]
            run[own] = a + np.searchsorted(self.ranks[a:b], ranks[own], "right") - 1
        return self.sequences[run] + ranks - self.ranks[run], self.offsets[run]


def _running_ranks(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each piece's rank among those of its length; ``seen`` counts earlier ones and is updated."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    ranks = np.empty(len(lengths), np.int64)
    ranks[order] = np.arange(len(ordered)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(lengths, minlength=len(seen))
    return ranks


def cut_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int, with_ids: bool, key: str, text: str) -> DataFrame:
    """Encode documents and cut those longer than ``size``; only the first piece may then be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block = encoder(vocabulary, end_id), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for part in (part for batch in batches for part in slices(batch, "text")):
            ids, starts = encode.encode(part.column("text"))
            totals = np.diff(starts)
            pieces = -(-totals // size)
            doc = np.repeat(np.arange(len(part)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = totals[doc] - (pieces[doc] - 1 - number) * size
            start = np.maximum(stop - size, 0)
            data = memoryview(np.ascontiguousarray(ids.astype("<u4")))
            spans = list(zip((starts[doc] + start).tolist(), (starts[doc] + stop).tolist(), strict=True))
            columns = {
                "key": part.column("key").take(pa.array(doc)),
                "piece": pa.array(number, pa.int32()),
                "start": pa.array(start),
                "length": pa.array(stop - start),
                "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in spans], pa.int64()),
                "block": pa.array(np.full(len(doc), block), pa.int32()),
                "rank": pa.array(_running_ranks(stop - start, seen)),
            }
            if with_ids:
                columns["ids"] = pa.array([data[a:b].tolist() for a, b in spans], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = dict(docs.select(F.col(key).alias("key")).dtypes)["key"]
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, block int, rank long"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def pack_documents(
    docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as it can.

    Returns a row for each piece: ``key, piece, start, length, ids_crc32,
    sequence_id, offset``, and the token ids themselves where ``with_ids`` is
    set.  A null text counts as an empty one and is packed as its end id.
    Repeated rows are packed as often as they occur; an empty table gives none.
    """
    stage = Staging(docs.sparkSession, "packing")
    pieces = stage.save(cut_pieces(docs, vocabulary, size, end_id, with_ids, key, text), "pieces")
    blocks = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_fillings(counts, size), size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            batch = batch.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield batch.drop_columns(["rank"])

    ranked = pieces.join(bases, ["length", "block"]).withColumn("rank", F.col("rank") + F.col("base"))
    columns = ["key", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kinds = dict(ranked.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in columns), "sequence_id long", "offset long"])
    return ranked.select(*columns, "rank").mapInArrow(place, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
