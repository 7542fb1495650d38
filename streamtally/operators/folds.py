"""User-defined state folds over keyed ticks, idle ticks included.

A fold is a plain Python function ``fn(key, values, state) -> state``.  It is
called once per key at every tick from the key's first tick with input up to
the last tick, with that tick's values (an empty list on an idle tick) and the
state it returned at the previous tick (``None`` the first time).  Returning
``None`` drops the key from that tick on.

Spark counts each distinct value per (key, tick) before the fold, combining
inside each map task first, so a key holds one row per tick and distinct value
however many records fed it.  The fold receives them as :class:`TickValues`, a
read-only list that repeats each value by its multiplicity, so memory follows
the distinct values of a tick and not its records.  Rows are hashed to
partitions by key and sorted by key and tick there; one Python pass per
partition (``mapInPandas``) then folds key after key, with no per-key setup.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from streamtally.operators.totals import spread_by_keys

FoldFn = Callable[[tuple, "TickValues", "tuple | None"], "tuple | None"]


class TickValues(Sequence):
    """The values one key received in one tick, as a read-only list.

    Stored as distinct values with their multiplicities; indexing and
    iteration repeat each value that many times, in no particular order (as
    records of one batch have none).  ``items()`` gives the pairs, so a fold
    can sum a hot key's weights without visiting every record.
    """

    __slots__ = ("_values", "_counts", "_ends")

    def __init__(self, pairs: Sequence[tuple[Any, int]] = ()) -> None:
        self._values = [v for v, _ in pairs]
        self._counts = [int(n) for _, n in pairs]
        self._ends = list(itertools.accumulate(self._counts))

    def __len__(self) -> int:
        return self._ends[-1] if self._ends else 0

    def __bool__(self) -> bool:
        return bool(self._counts)

    def __getitem__(self, i):
        if isinstance(i, slice):
            return [self[j] for j in range(*i.indices(len(self)))]
        n = len(self)
        if i < 0:
            i += n
        if not 0 <= i < n:
            raise IndexError("tick value index out of range")
        return self._values[bisect.bisect_right(self._ends, i)]

    def __iter__(self) -> Iterator[Any]:
        for v, n in zip(self._values, self._counts):
            yield from itertools.repeat(v, n)

    def items(self) -> list[tuple[Any, int]]:
        """``(value, multiplicity)`` pairs."""
        return list(zip(self._values, self._counts))

    def __repr__(self) -> str:
        return f"TickValues({self.items()!r})"


# Output rows handed back to Spark per Arrow batch.
OUT_BATCH_ROWS = 65_536


_NO_VALUES = TickValues()
# Spark types of non-null output fields built as fixed-width arrays.
_NUMPY_TYPES = (
    (LongType, np.int64),
    (IntegerType, np.int32),
    (ShortType, np.int16),
    (ByteType, np.int8),
    (DoubleType, np.float64),
    (FloatType, np.float32),
    (BooleanType, np.bool_),
)


def _numpy_type(field: StructField) -> Any:
    """Array type for an output column: a fixed-width type when the field is a non-null number."""
    if not field.nullable:
        for spark_type, np_type in _NUMPY_TYPES:
            if isinstance(field.dataType, spark_type):
                return np_type
    return object


def _fold_partition(
    fn: FoldFn, keys: Sequence[str], time_col: str, step_ms: int, out_schema: StructType
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Fold every key of a partition whose rows arrive sorted by key, then tick.

    Each input row is one distinct value of a (key, tick) with its multiplicity
    ``_n``; consecutive rows of one (key, tick) form that tick's values.
    """

    names = out_schema.fieldNames()
    dtypes = [_numpy_type(f) for f in out_schema.fields]
    n_keys = len(keys)

    def column(values: Sequence[Any], dtype: Any) -> np.ndarray:
        if dtype is not object:
            return np.array(values, dtype=dtype)
        out = np.empty(len(values), dtype=object)
        out[:] = values
        return out

    def frame(out_keys: list, out_ticks: list, out_states: list) -> pd.DataFrame:
        key_cols = list(zip(*out_keys)) if n_keys > 1 else [[k[0] for k in out_keys]]
        cols = [*key_cols, out_ticks, *zip(*out_states)]
        return pd.DataFrame({n: column(c, d) for n, c, d in zip(names, cols, dtypes)}, copy=False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out_keys: list[tuple] = []
        out_ticks: list[int] = []
        out_states: list[tuple] = []
        key: tuple | None = None
        state = None
        alive = False
        t = end = 0

        def advance(until: int) -> None:
            nonlocal state, alive, t
            while alive and t < until:
                state = fn(key, _NO_VALUES, state)
                if state is None:
                    alive = False
                    return
                out_keys.append(key)
                out_ticks.append(t)
                out_states.append(state)
                t += step_ms

        def apply(k: tuple, tick: int, pairs: list, tick_end: int) -> None:
            nonlocal key, state, alive, t, end
            if k != key:
                advance(end + 1)
                key, state, alive, t, end = k, None, True, tick, tick_end
            advance(tick)
            if not alive:
                # A key that was dropped starts again without state when input comes.
                state, alive, t = None, True, tick
            if t <= end:
                state = fn(key, TickValues(pairs), state)
                if state is None:
                    alive = False
                else:
                    out_keys.append(key)
                    out_ticks.append(t)
                    out_states.append(state)
                    t += step_ms

        group: tuple | None = None
        pairs: list[tuple[Any, int]] = []
        group_end = 0
        for pdf in batches:
            cols = [pdf[k].tolist() for k in keys]
            times = pdf[time_col].tolist()
            values = pdf["_value"].tolist()
            counts = pdf["_n"].tolist()
            ends = pdf["_end"].tolist()
            for i, tick in enumerate(times):
                g = (tuple(c[i] for c in cols), int(tick))
                if g != group:
                    if group is not None:
                        apply(*group, pairs, group_end)
                    group, pairs, group_end = g, [], int(ends[i])
                pairs.append((values[i], int(counts[i])))
                if len(out_ticks) >= OUT_BATCH_ROWS:
                    yield frame(out_keys, out_ticks, out_states)
                    out_keys.clear()
                    out_ticks.clear()
                    out_states.clear()
        if group is not None:
            apply(*group, pairs, group_end)
        advance(end + 1)
        if out_ticks:
            yield frame(out_keys, out_ticks, out_states)

    return run


def fold_state(
    values: DataFrame,
    keys: Sequence[str],
    fn: FoldFn,
    state_schema: StructType,
    step_ms: int,
    end: Column,
    time_col: str = "batch_ms",
    value_col: str = "value",
) -> DataFrame:
    """Fold ``fn`` over every key's ticks, ``step_ms`` apart, up to the tick ``end``.

    ``values`` holds ``keys, time_col, value_col``, one row per record (or
    per pre-reduced value); ``fn`` gets a tick's values as :class:`TickValues`.
    The output holds ``keys, time_col`` and the state fields, one row per key
    and tick while the key is kept.
    """
    per_value = values.groupBy(*keys, time_col, F.col(value_col).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_value = per_value.withColumn("_end", end.cast("bigint"))
    key_fields = [values.schema[k] for k in keys]
    out_schema = StructType(
        [*key_fields, StructField(time_col, LongType(), False), *state_schema.fields]
    )
    runner = _fold_partition(fn, keys, time_col, int(step_ms), out_schema)
    ordered = spread_by_keys(per_value, keys).sortWithinPartitions(*keys, time_col)
    return ordered.mapInPandas(runner, out_schema)


def fold_state_keyed(
    values: DataFrame,
    keys: Sequence[str],
    fn: FoldFn,
    state_schema: StructType,
    step_ms: int,
    end: Column,
    time_col: str = "batch_ms",
    value_col: str = "value",
) -> DataFrame:
    """As :func:`fold_state`; the key is always passed to ``fn`` and the values are
    the raw per-record weights, not reduced beforehand."""
    return fold_state(values, keys, fn, state_schema, step_ms, end, time_col, value_col)
