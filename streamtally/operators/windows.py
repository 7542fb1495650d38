"""Sliding windows over batches, as the stream windows of the counting jobs.

Slide ticks are ``origin + n * slide`` (n >= 1), counted from the start of a
stream rather than from the epoch.  A batch ``b`` lies in every window whose
end ``t`` satisfies ``t - window < b <= t``; those ends are computed per row
with ``sequence``, so assigning rows to windows needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.time import first_tick_at_or_after
from streamtally.operators.totals import running_totals


def _lit_or_col(v: Column | int) -> Column:
    return F.lit(int(v)).cast("bigint") if isinstance(v, int) else v


def window_ends(batch: Column | str, window_ms: int, slide_ms: int, origin: Column | int) -> Column:
    """Array of the ends of all windows holding batch ``batch`` (epoch ms)."""
    b = F.col(batch) if isinstance(batch, str) else batch
    origin_c = _lit_or_col(origin)
    t0 = first_tick_at_or_after(b, origin_c, slide_ms)
    last = b + F.lit(int(window_ms) - 1)
    # Between windows shorter than the slide, a batch may be in none.
    ends = F.when(t0 <= last, F.sequence(t0, last, F.lit(int(slide_ms)).cast("bigint")))
    return F.filter(ends, lambda t: t > origin_c)


def sliding_window_rows(
    delta: DataFrame,
    window_ms: int,
    slide_ms: int,
    origin: Column | int,
    keys: Sequence[str] = ("word",),
    batch_col: str = "batch_ms",
    value_col: str = "cnt",
) -> DataFrame:
    """Repeat each per-batch row into every window that holds its batch, unmerged."""
    return delta.select(
        F.explode(window_ends(batch_col, window_ms, slide_ms, origin)).alias("window_end_ms"),
        F.col(batch_col),
        *[F.col(k) for k in keys],
        F.col(value_col),
    )


def window_sums(
    df: DataFrame,
    window_ms: int,
    slide_ms: int,
    origin: Column | int,
    keys: Sequence[str] = ("word",),
    batch_col: str = "batch_ms",
    weight_col: str | None = None,
    out_col: str = "cnt",
    group: Sequence[str] = (),
) -> DataFrame:
    """Sum weights (or count rows) per window end and key.

    Rows are assigned to windows before the aggregate, so tokens are combined
    per window inside each map task and only one shuffle runs.
    """
    value = F.lit(1).cast("bigint") if weight_col is None else F.col(weight_col)
    exploded = df.select(
        *[F.col(g) for g in group],
        F.explode(window_ends(batch_col, window_ms, slide_ms, origin)).alias("window_end_ms"),
        *[F.col(k) for k in keys],
        value.alias("_w"),
    )
    return exploded.groupBy(*group, "window_end_ms", *keys).agg(F.sum("_w").cast("bigint").alias(out_col))


def window_running_totals(
    sums: DataFrame,
    slide_ms: int,
    end: Column,
    keys: Sequence[str] = ("word",),
    value_col: str = "cnt",
) -> DataFrame:
    """Add each window's sums to the key's total at every slide tick up to ``end``.

    Every token lies in ``window / slide`` windows, so it is counted that many
    times; use running totals over batches for a true total.
    """
    out = running_totals(sums, slide_ms, end, keys, "window_end_ms", value_col)
    return out.withColumnRenamed("window_end_ms", "batch_ms")
