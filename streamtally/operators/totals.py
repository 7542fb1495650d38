"""Running totals in table form: every key ever seen, repeated at every tick.

Per-batch counts (the delta) are summed per key in batch order with a running
window frame.  Each delta row then stands for its key at every tick until the
key's next delta row (or the end of the stream), so the snapshot rows are
generated by ``sequence``/``explode`` instead of a join of keys with ticks.
A key holds at most one delta row per tick, so no window partition grows with
the data volume, only with the number of ticks.

The snapshot is far larger than the delta it is generated from, so the delta
is hashed by key into the session's full shuffle partition count before the
window.  Adaptive execution would otherwise merge the small delta into a few
partitions, and each of those few tasks would then generate a large share of
the snapshot alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Ticks generated per array before exploding; bounds the size of one array.
CHUNK_TICKS = 1024
# Ticks whose rows are brought together before they are made.
GROUP_TICKS = 16


def fill_forward(
    df: DataFrame, time_col: str, until_col: str, step_ms: int, out_col: str
) -> DataFrame:
    """Repeat each row at ``time_col, time_col + step, ...`` up to ``until_col`` inclusive.

    Rows whose ``until`` precedes their time give nothing.  Ticks are generated
    in chunks so that no single array grows with the length of the stream.
    """
    step = F.lit(int(step_ms)).cast("bigint")
    chunk = F.lit(int(step_ms) * CHUNK_TICKS).cast("bigint")
    t, u = F.col(time_col), F.col(until_col)
    chunked = df.where(u >= t).withColumn("_chunk", F.explode(F.sequence(t, u, chunk)))
    c = F.col("_chunk")
    last = F.least(c + chunk - step, u)
    return chunked.withColumn(out_col, F.explode(F.sequence(c, last, step))).drop("_chunk")


def grouped_by_ticks(spans: DataFrame, step_ms: int) -> DataFrame:
    """``spans`` cut at every ``GROUP_TICKS`` ticks, and all pieces of such a group of ticks brought together.

    The rows that are made of them then lie tick by tick in few tasks, while a
    shuffle carries one row per key and group instead of one per key and tick.
    Spark splits a group that is much larger than the others over several tasks.
    """
    size = F.lit(int(step_ms) * GROUP_TICKS).cast("bigint")
    first, last = (F.floor(F.col(c) / size).cast("bigint") for c in ("from_ms", "until_ms"))
    cut = spans.withColumn("_group", F.explode(F.sequence(first, last)))
    start = F.col("_group") * size
    # A span begins at a tick, but ticks need not be multiples of the step.
    later = start + F.pmod(F.col("from_ms") - start, F.lit(int(step_ms)))
    cut = cut.withColumns({
        "first_ms": F.greatest("from_ms", later),
        "until_ms": F.least("until_ms", start + size - 1),
    })
    return cut.where("until_ms >= first_ms").hint("rebalance", "_group").drop("_group")


def spread_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` hashed by ``keys`` into ``spark.sql.shuffle.partitions`` partitions, none merged.

    The exchange satisfies a window partitioned by ``keys``, so it replaces the
    one the window would add rather than adding another.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def _cumulative(
    delta: DataFrame, keys: Sequence[str], time_col: str, value_col: str, extra: Sequence[Column] = ()
) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(time_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return delta.select(
        *keys,
        time_col,
        F.sum(value_col).over(running).cast("bigint").alias("total"),
        F.lead(time_col).over(w).alias("_next"),
        *extra,
    )


def total_spans(
    delta: DataFrame,
    step_ms: int,
    end: Column,
    keys: Sequence[str] = ("word",),
    time_col: str = "batch_ms",
    value_col: str = "cnt",
) -> DataFrame:
    """``*keys, total, from_ms, until_ms``: the first and last of the ticks at which a key has each of its totals.

    These are the rows of :func:`running_totals`, one for all ticks between
    two changes of a key, and so no more than ``delta`` has.
    """
    cum = _cumulative(spread_by_keys(delta, keys), keys, time_col, value_col, [end.alias("_end")])
    until = F.least(F.coalesce(F.col("_next") - F.lit(int(step_ms)), F.col("_end")), F.col("_end"))
    return cum.select(*keys, "total", F.col(time_col).alias("from_ms"), until.alias("until_ms")).where("until_ms >= from_ms")


def running_totals(
    delta: DataFrame,
    step_ms: int,
    end: Column,
    keys: Sequence[str] = ("word",),
    time_col: str = "batch_ms",
    value_col: str = "cnt",
    flag: bool = False,
    ticks: DataFrame | None = None,
    by_tick: bool = False,
) -> DataFrame:
    """Total of every key at every tick from its first batch to ``end``.

    ``delta`` holds one row per (tick, key) with a positive ``value_col``.
    ``end`` is the last tick: a constant, a scalar subquery, or a column of
    ``delta`` (for example the end of the run a row belongs to).  With
    ``flag`` the output carries ``is_updated``: true exactly when the key had
    input in that tick.  ``ticks`` (one column ``time_col``) restricts output
    to the ticks that fired, for jobs that were down between runs.  With
    ``by_tick`` the rows of a tick lie together, as it suits a table with a
    folder for each tick; otherwise those of a key do.
    """
    spans, start = total_spans(delta, step_ms, end, keys, time_col, value_col), "from_ms"
    if by_tick:
        spans, start = grouped_by_ticks(spans, step_ms), "first_ms"
    rows = fill_forward(spans, start, "until_ms", step_ms, time_col)
    if ticks is not None:
        rows = rows.join(ticks, time_col, "left_semi")
    cols = [F.col(time_col), *[F.col(k) for k in keys], F.col("total")]
    if flag:
        cols.append((F.col(time_col) == F.col("from_ms")).alias("is_updated"))
    return rows.select(*cols)


def flagged_totals(
    delta: DataFrame,
    step_ms: int,
    end: Column,
    keys: Sequence[str] = ("word",),
    time_col: str = "batch_ms",
    value_col: str = "cnt",
    ticks: DataFrame | None = None,
) -> DataFrame:
    """Running totals with ``is_updated``; the flag resets on ticks without input."""
    return running_totals(delta, step_ms, end, keys, time_col, value_col, True, ticks)


def changed_keys(
    delta: DataFrame,
    keys: Sequence[str] = ("word",),
    time_col: str = "batch_ms",
    value_col: str = "cnt",
) -> DataFrame:
    """Changed-key feed: for each tick, the keys with input and their running totals."""
    cum = _cumulative(delta, keys, time_col, value_col)
    return cum.select(time_col, *keys, "total")


def totals_as_of(
    delta: DataFrame,
    as_of_ms: int,
    keys: Sequence[str] = ("word",),
    time_col: str = "batch_ms",
    value_col: str = "cnt",
) -> DataFrame:
    """Totals of every key over the batches ending at or before ``as_of_ms``."""
    return (
        delta.where(F.col(time_col) <= F.lit(int(as_of_ms)))
        .groupBy(*keys)
        .agg(F.sum(value_col).cast("bigint").alias("total"))
    )
