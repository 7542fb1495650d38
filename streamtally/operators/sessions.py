"""Sessions: runs of a key's rows that no long pause interrupts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_sessions(rows: DataFrame, key: str, time_col: str, pause_s: int, kind: str) -> DataFrame:
    """``key, session_start, session_end, records, kinds``: a key's rows between pauses longer than ``pause_s``.

    ``kinds`` is an array of the distinct values of column ``kind``, which should
    have few.  Rows within one stretch of ``pause_s`` seconds always share a
    session, so they are summed up first.  Only these sums are ordered by
    key, and a busy key has no more of them than the time it spans allows.
    """
    pause_us = int(pause_s) * 1_000_000
    stretch = F.floor(F.unix_micros(time_col) / F.lit(pause_us)).alias("_stretch")
    spans = rows.groupBy(key, stretch).agg(
        F.min(time_col).alias("_from"), F.max(time_col).alias("_to"), F.count(F.lit(1)).alias("_n"), F.collect_set(kind).alias("_kinds")
    )
    order = Window.partitionBy(key).orderBy("_stretch")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(order))
    starts = spans.withColumn("_starts", F.coalesce(pause > pause_us, F.lit(True)).cast("long"))
    return (
        starts.withColumn("_session", F.sum("_starts").over(order))
        .groupBy(key, "_session")
        .agg(
            F.min("_from").alias("session_start"),
            F.max("_to").alias("session_end"),
            F.sum("_n").alias("records"),
            F.array_distinct(F.flatten(F.collect_list("_kinds"))).alias("kinds"),
        )
        .drop("_session")
    )
