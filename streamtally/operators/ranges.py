"""Joins of rows to time intervals (runs, gaps, claim ranges)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_MS = 60_000


def join_intervals(
    df: DataFrame, ts_col: str, intervals: DataFrame, start_col: str, end_col: str, bin_ms: int = BIN_MS, how: str = "inner"
) -> DataFrame:
    """Join each row to the intervals with ``start <= ts < end``.

    A null start means the interval is open to the past.  ``end`` must not be
    null.  Intervals are cut into bins of ``bin_ms``, joined on the bin and
    then tested exactly, so a row never meets all intervals.
    """
    ts, start, end = F.col(ts_col), F.col(start_col), F.col(end_col)
    width = bin_ms * 1000
    lowest = df.agg(F.min(ts_col)).scalar()
    low = F.floor(F.unix_micros(F.coalesce(start, lowest)) / width)
    high = F.floor((F.unix_micros(end) - 1) / width)
    binned = intervals.withColumn("_bin", F.explode(F.when(low <= high, F.sequence(low, high))))
    rows = df.withColumn("_bin", F.floor(F.unix_micros(ts) / width))
    inside = (start.isNull() | (ts >= start)) & (ts < end)
    return rows.join(binned, (rows["_bin"] == binned["_bin"]) & inside, how).drop("_bin")


def end_or(ts: Column, default_ms: int) -> Column:
    """``ts``, or the instant ``default_ms`` when ``ts`` is null."""
    return F.coalesce(ts, F.timestamp_millis(F.lit(int(default_ms))))
