"""Removing byte strings that an earlier document already holds.

Sorting all suffixes of a corpus, or merging transforms of all of it, costs
far more than the corpus has repeats.  So documents are first cut into
stretches around anchors: of all 20-byte strings in a window of 50 bytes, the
one with the smallest hash is its anchor, and equal windows have equal
anchors.  Only stretches whose anchor occurs more than once can hold a
repeat.  Those are gathered by anchor; equal stretches are merged, and the
Burrows-Wheeler transforms of the others are merged to find the windows that
unequal stretches share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bwt import merged_repeats
from streamtally.llm.text import RollingHash, mix, ragged, slices, utf8
from streamtally.storage import Staging

REPEAT_BYTES = 50
ANCHOR_BYTES = 20
PAGE_BYTES = 2 << 20
GROUP_BYTES = 4 << 20
MERGE_BYTES = 1 << 16
_LAST = np.iinfo(np.int64).max


class Stretches:
    """Runs of neighbouring windows with one anchor, in a page of documents.

    ``start`` is where a run's first window begins and ``windows`` their
    number.  Equal runs of the page are numbered alike in ``kind``; ``first``
    has one run of each kind.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, repeat: int):
        self.data, self.repeat = data, repeat
        n = len(data) - repeat + 1
        docs = np.flatnonzero(np.diff(offsets) >= repeat)
        if n <= 0 or not len(docs):
            self.start = self.windows = self.doc = np.zeros(0, np.int64)
            self.anchor = np.zeros(0, np.uint64)
            return
        self.hash = RollingHash(data)
        hashes = self.hash.each(ANCHOR_BYTES)
        low = (mix(hashes) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        width, span = repeat - ANCHOR_BYTES + 1, 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if width > span:
            low = np.minimum(low[: span - width], low[width - span :])
        at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(n, bool)
        new[1:] = at[1:] != at[:-1]
        begins, ends = offsets[docs], offsets[docs + 1] - repeat + 1
        new[begins] = True
        new[ends[ends < n]] = True
        start = np.flatnonzero(new)
        windows = np.diff(np.append(start, n))
        doc = np.searchsorted(offsets, start, "right") - 1
        whole = start + repeat <= offsets[doc + 1]
        self.start, self.windows, self.doc = start[whole], windows[whole], doc[whole]
        self.anchor = mix(hashes[at[self.start]], 5)

    def keep(self, chosen: np.ndarray) -> None:
        self.start, self.windows, self.doc, self.anchor = self.start[chosen], self.windows[chosen], self.doc[chosen], self.anchor[chosen]

    def number(self) -> None:
        """Number equal stretches alike, in the order of their anchors."""
        sizes = self.windows + self.repeat - 1
        content = self.hash.between(self.start, self.start + sizes) if len(sizes) else np.zeros(0, np.uint64)
        content = mix(content ^ mix(sizes, 9))
        order = np.lexsort((content, self.anchor))
        new = np.ones(len(order), bool)
        new[1:] = (content[order][1:] != content[order][:-1]) | (self.anchor[order][1:] != self.anchor[order][:-1])
        self.kind = np.empty(len(order), np.int64)
        self.kind[order] = np.cumsum(new) - 1
        self.first = order[new]


def _array(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, kind)


def _pages(docs: DataFrame) -> DataFrame:
    """Documents packed into pages of a few megabytes, one row each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in slices(batch, "text", PAGE_BYTES)):
            data, offsets = utf8(part.column("text"))
            keys = part.column("key").fill_null(_LAST).to_numpy()
            columns = [pa.array([number]), *(pa.array([x.tobytes()], pa.binary()) for x in (keys, offsets, data))]
            yield pa.RecordBatch.from_arrays(columns, ["page", "keys", "offsets", "data"])
            number += 1

    return docs.mapInArrow(pack, "page long, keys binary, offsets binary, data binary")


def _per_group(anchors: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted ``anchors`` that share their first ``bits`` bits."""
    if not len(anchors):
        return
    groups = (anchors >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    for a, b in zip(cuts, [*cuts[1:], len(groups)], strict=True):
        yield int(groups[a]), slice(int(a), int(b))


def _first_holders(strings: list[bytes], anchors: np.ndarray, holders: np.ndarray, repeat: int) -> list[np.ndarray]:
    """For each window of each distinct string, the smallest holder of a string with that window.

    ``anchors`` are in order.  A string that is alone with its anchor shares
    no window; the others are merged in portions that keep anchors together.
    """
    out = [np.full(len(s) - repeat + 1, h) for s, h in zip(strings, holders.tolist(), strict=True)]
    cuts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    portion, size = [], 0
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(strings)], strict=True):
        if b - a > 1:
            portion += range(a, b)
            size += sum(len(strings[i]) for i in range(a, b))
        if portion and (size >= 4 * MERGE_BYTES or b == len(strings)):
            _merge(portion, strings, holders, out, repeat)
            portion, size = [], 0
    return out


def _merge(portion: list[int], strings: list[bytes], holders: np.ndarray, out: list[np.ndarray], repeat: int) -> None:
    sizes = np.array([len(strings[i]) for i in portion])
    data = np.frombuffer(b"".join(strings[i] for i in portion), np.uint8)
    # Blocks end where a string ends.
    ends = np.cumsum(sizes)
    cuts = np.unique(np.append(ends[np.minimum(np.searchsorted(ends, np.arange(MERGE_BYTES, len(data), MERGE_BYTES)), len(ends) - 1)], len(data)))
    interval = np.concatenate(merged_repeats(np.split(data, cuts[:-1]), repeat))
    windows = sizes - repeat + 1
    at = ragged(ends - sizes, windows)
    least = np.full(int(interval.max()) + 1, _LAST)
    np.minimum.at(least, interval[at], np.repeat(holders[portion], windows))
    for i, found in zip(portion, np.split(least[interval[at]], np.cumsum(windows)[:-1]), strict=True):
        out[i] = found


def remove_repeats(docs: DataFrame, repeat: int = REPEAT_BYTES, with_text: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by a ``repeat``-byte string that also starts in a text with a smaller key.

    Texts are taken as UTF-8 bytes, matches never cross texts, and all are
    judged on the input.  Returns ``key, n_bytes, n_removed, n_spans,
    kept_sha256`` for every row, and with ``with_text`` the text that stays as
    ``kept``, without characters of which only some bytes stay.  A null text counts as an empty one.  Keys are integers; null
    keys come after all others, and rows with one key don't affect each other.
    """
    stage = Staging(docs.sparkSession, "repeats")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    pages = stage.save(_pages(rows), "pages", large_values=True)
    total = pages.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    bits = max(6, (total // GROUP_BYTES).bit_length())

    def stretches(row: dict) -> Stretches:
        return Stretches(_array(row["data"], np.uint8), _array(row["offsets"], np.int64), repeat)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            values, counts = np.unique(stretches(row).anchor, return_counts=True)
            found = [{"page": row["page"], "group": g, "anchors": values[s].tobytes(), "again": (counts[s] > 1).tobytes()} for g, s in _per_group(values, bits)]
            if found:
                yield pa.RecordBatch.from_pylist(found, pa.schema([("page", pa.int64()), ("group", pa.int64()), ("anchors", pa.binary()), ("again", pa.binary())]))

    def repeated(group: pa.Table) -> pa.Table:
        parts = [_array(x, np.uint64) for x in group.column("anchors").to_pylist()]
        values, place, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        again = np.concatenate([_array(x, np.bool_) for x in group.column("again").to_pylist()]) | (counts[place] > 1)
        marks = np.split(again, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"page": group.column("page"), "group": group.column("group"), "anchors": pa.array([p[m].tobytes() for p, m in zip(parts, marks, strict=True)], pa.binary())})

    found = pages.select("page", "offsets", "data").mapInArrow(anchors, "page long, group long, anchors binary, again binary")
    found = found.groupBy("group").applyInArrow(repeated, "page long, group long, anchors binary")
    by_page = stage.save(found.groupBy("page").agg(F.sort_array(F.collect_list(F.struct("group", "anchors"))).alias("found")), "anchors", large_values=True)

    def chosen(row: dict) -> Stretches:
        out = stretches(row)
        wanted = np.concatenate([_array(x["anchors"], np.uint64) for x in row["found"] or []] or [np.zeros(0, np.uint64)])
        if len(wanted):
            at = np.minimum(np.searchsorted(wanted, out.anchor), len(wanted) - 1)
            out.keep(wanted[at] == out.anchor)
        else:
            out.keep(np.zeros(len(out.start), bool))
        out.number()
        return out

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            own = chosen(row)
            holder = np.full(len(own.first), _LAST)
            np.minimum.at(holder, own.kind, _array(row["keys"], np.int64)[own.doc])
            sizes = own.windows[own.first] + repeat - 1
            for g, s in _per_group(own.anchor[own.first], bits):
                data = own.data[ragged(own.start[own.first[s]], sizes[s])]
                columns = [pa.array([row["page"]]), pa.array([g]), *(pa.array([x.tobytes()], pa.binary()) for x in (own.anchor[own.first[s]], sizes[s].astype(np.uint8), holder[s], data))]
                yield pa.RecordBatch.from_arrays(columns, ["page", "group", "anchors", "sizes", "holders", "data"])

    def holders(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        sizes = [_array(r["sizes"], np.uint8).astype(np.int64) for r in rows]
        ends = np.cumsum(np.concatenate(sizes))
        bounds = np.append(0, ends)
        strings = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(b"".join(r["data"] for r in rows))]).dictionary_encode()
        place = strings.indices.to_numpy()
        anchor = np.zeros(len(strings.dictionary), np.uint64)
        anchor[place] = np.concatenate([_array(r["anchors"], np.uint64) for r in rows])
        least = np.full(len(anchor), _LAST)
        np.minimum.at(least, place, np.concatenate([_array(r["holders"], np.int64) for r in rows]))
        order = np.argsort(anchor, kind="stable")
        held = _first_holders(strings.dictionary.take(pa.array(order)).to_pylist(), anchor[order], least[order], repeat)
        starts = np.cumsum([0, *map(len, held)])
        held = np.concatenate(held)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        own = np.split(rank[place], np.cumsum([len(s) for s in sizes])[:-1])
        # Neighbouring windows mostly have one holder, so runs of equal ones are sent.
        new = np.ones(len(held), bool)
        new[1:] = held[1:] != held[:-1]
        new[starts[:-1]] = True
        runs = np.flatnonzero(new)
        held, lengths = held[runs], np.diff(np.append(runs, starts[-1])).astype(np.uint8)
        starts = np.searchsorted(runs, starts)
        at = [ragged(starts[p], starts[p + 1] - starts[p]) for p in own]
        values, counts = (pa.array([x[i].tobytes() for i in at], pa.binary()) for x in (held, lengths))
        return pa.table({"page": group.column("page"), "group": group.column("group"), "holders": values, "runs": counts})

    strings = pages.join(by_page, "page").select("page", "keys", "offsets", "data", "found")
    strings = strings.mapInArrow(contents, "page long, group long, anchors binary, sizes binary, holders binary, data binary")
    first = strings.groupBy("group").applyInArrow(holders, "page long, group long, holders binary, runs binary")
    first = stage.save(first.groupBy("page").agg(F.sort_array(F.collect_list(F.struct("group", "holders", "runs"))).alias("first")), "holders", large_values=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            data, offsets, keys = _array(row["data"], np.uint8), _array(row["offsets"], np.int64), _array(row["keys"], np.int64)
            gone = np.zeros(len(data) + 1, np.int32)
            if row["first"]:
                own = chosen(row)
                held, runs = (np.concatenate([_array(x[c], t) for x in row["first"]]) for c, t in (("holders", np.int64), ("runs", np.uint8)))
                held = np.repeat(held, runs)
                bounds = np.cumsum(np.append(0, own.windows[own.first]))
                least = held[ragged(bounds[own.kind], own.windows)]
                at = ragged(own.start, own.windows)[least < np.repeat(keys[own.doc], own.windows)]
                gone[at] += 1
                gone[at + repeat] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            removed, spans = (np.append(0, np.cumsum(x))[offsets] for x in (gone, begins))
            kept_at = offsets - removed
            kept = data[~gone].tobytes()
            texts = [kept[a:b] for a, b in zip(kept_at[:-1].tolist(), kept_at[1:].tolist(), strict=True)]
            columns = {
                "key": pa.array(keys, mask=keys == _LAST),
                "n_bytes": pa.array(np.diff(offsets)),
                "n_removed": pa.array(np.diff(removed)),
                "n_spans": pa.array(np.diff(spans)),
                "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"kept": pa.array([t.decode("utf-8", "ignore") for t in texts], pa.string())} if with_text else {}))

    whole = pages.join(by_page, "page", "left").join(first, "page", "left").select("keys", "offsets", "data", "found", "first")
    schema = "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text
    return whole.mapInArrow(cut, schema).withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 50-byte strings that earlier documents hold."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
