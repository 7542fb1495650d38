"""User-defined state folds over a stream that see every record, however many a key has.

A fold is a Python function ``fn(key, records, state) -> state``.  It is called
exactly once per key and tick, from the key's first tick on, idle ticks
included.  ``records`` is an iterator over the key's records of that tick, in order.
They are streamed from Spark's sorted partitions as the function asks for
them, so a key with very many records needs no more memory than others.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from streamtally.operators.totals import spread_by_keys
from streamtally.streaming.jobs import write_epoch
from streamtally.streaming.ticks import TickJob, Ticks

RecordFold = Callable[[tuple, Iterator[tuple], "tuple | None"], "tuple | None"]
OUT_BATCH_ROWS = 16_384


def fold_key(fn: RecordFold, key: tuple, rows: Iterator[tuple], ticks: Ticks) -> Iterator[tuple]:
    """``(tick, *state)`` of one key at each tick; ``rows`` are ``(tick, state, record)`` in order.

    The key's old state comes first, if it has one, with a null tick.  A
    null state drops the key; it starts again without one when records come.
    """
    head = next(rows, None)
    state, tick = None, ticks.first
    if head and head[0] is None:
        state, head = head[1], next(rows, None)

    def records() -> Iterator[tuple]:
        nonlocal head
        while head and head[0] == tick:
            yield head[2]
            head = next(rows, None)

    while tick <= ticks.last:
        if state is None:
            if not head:
                return
            tick = head[0]
        given = records()
        state = fn(key, given, state)
        for _ in given:
            pass
        if state is not None:
            yield tick, *state
        tick += ticks.step


def fold_records(fn: RecordFold, keys: Sequence[str], records: Sequence[str], order: Sequence[str], state: StructType, table: str) -> TickJob:
    """The tick job that folds ``fn`` over the columns ``records`` of each key, ordered by ``order``.

    ``table`` gets ``*keys, batch_ms`` and the fields of ``state``, one row per key and tick.
    """

    def act(rows: DataFrame, ticks: Ticks, before: DataFrame | None) -> DataFrame:
        columns = [F.col(k) for k in keys], F.struct(*records).alias("_record"), [F.col(c).alias(f"_{i}") for i, c in enumerate(order)]
        rows = rows.select(*columns[0], F.col("batch_ms").alias("_tick"), columns[1], *columns[2])
        out = StructType([*(rows.schema[k] for k in keys), StructField("batch_ms", LongType()), *state.fields])
        if before is not None:
            kept = before.select(*keys, F.struct(*state.fieldNames()).alias("_state"))
            rows = rows.unionByName(kept, allowMissingColumns=True)
        else:
            rows = rows.withColumn("_state", F.lit(None).cast(state))
        ordered = spread_by_keys(rows, keys).sortWithinPartitions(*keys, "_tick", *(f"_{i}" for i in range(len(order))))
        schema = to_arrow_schema(out, prefers_large_types=False)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def plain(batch: pa.RecordBatch) -> Iterator[tuple]:
                parts = [list(zip(*(c.to_pylist() for c in batch.column(name).flatten()), strict=True)) for name in ("_state", "_record")]
                key = zip(*(batch.column(k).to_pylist() for k in keys), strict=True)
                return zip(key, batch.column("_tick").to_pylist(), *parts, strict=True)

            stream = itertools.chain.from_iterable(map(plain, batches))
            groups = itertools.groupby(stream, key=lambda row: row[0])
            found = ((*key, *row) for key, rows in groups for row in fold_key(fn, key, (r[1:] for r in rows), ticks))
            while part := list(itertools.islice(found, OUT_BATCH_ROWS)):
                arrays = [pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

        chosen = ordered.select(*keys, "_tick", "_state", "_record")
        folded = write_epoch(chosen.mapInArrow(run, out), table, ticks.epoch)
        return folded.where(F.col("batch_ms") == ticks.last).drop("batch_ms")

    return act
