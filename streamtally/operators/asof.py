"""As-of join: what was last known about a key at the time of each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_latest(rows: DataFrame, known: DataFrame, key: str, time_col: str, value: Column, out_col: str, block_s: int = 900) -> DataFrame:
    """``rows`` with ``out_col``: the greatest ``value`` of the key's latest ``known`` rows, null if there is none.

    A known row counts from its own time on.  ``value`` must be a struct that begins
    with ``time_col``; its other fields settle ties.  Both tables need ``key``,
    not null, and ``time_col``.

    Time is cut into blocks, so that a busy key is searched in many tasks.  What
    was known before a block comes from one row per key and block.
    """
    block = F.floor(F.unix_seconds(time_col) / F.lit(int(block_s)))
    asked = rows.select(key, time_col, block.alias("_block"), F.struct(*rows.columns).alias("_row"))
    both = asked.unionByName(known.select(key, time_col, block.alias("_block"), value.alias("_value")), allowMissingColumns=True)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy(key, "_block").agg(F.max("_value").alias("_value"))
    before = blocks.select(key, "_block", F.max("_value").over(earlier).alias("_before"))
    so_far = F.max("_value").over(Window.partitionBy(key, "_block").orderBy(time_col))
    found = both.withColumn("_value", so_far).where(F.col("_row").isNotNull()).join(before, [key, "_block"])
    return found.select("_row.*", F.coalesce("_value", "_before").alias(out_col))
