"""Batch labels and per-batch keyed counts (nothing carried between batches)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.time import batch_end


def assign_batches(
    df: DataFrame, time_col: str, interval_ms: int, batch_col: str = "batch_ms"
) -> DataFrame:
    """Label each row with the end of its tumbling processing-time batch."""
    return df.withColumn(batch_col, batch_end(F.col(time_col), interval_ms))


def batch_counts(
    df: DataFrame,
    keys: Sequence[str] = ("word",),
    batch_col: str = "batch_ms",
    weight_col: str | None = None,
    out_col: str = "cnt",
) -> DataFrame:
    """Sum weights (or count rows) per batch and key.

    Spark plans this as a partial aggregate before the shuffle and a final one
    after it, so a hot key is combined inside each map task first.
    """
    agg = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
    return df.groupBy(batch_col, *keys).agg(agg.cast("bigint").alias(out_col))


def batch_record_counts(
    df: DataFrame,
    keys: Sequence[str] = ("word",),
    batch_col: str = "batch_ms",
    weight_col: str | None = None,
) -> DataFrame:
    """Per-batch counts in the record form that feeds flagged state: count plus a cleared flag."""
    return batch_counts(df, keys, batch_col, weight_col).withColumn("is_updated", F.lit(False))
