"""The first k keys, in key order, of a key set that grows tick by tick.

A report that prints a running snapshot sorted by key shows only its first
``k`` keys.  Those change only when a new key sorts before the current k-th,
so the head is computed from each key's first tick alone, never from the
keys x ticks snapshot.

Ticks are cut into blocks of ``BLOCK_TICKS``.  Only the ``k`` smallest keys
first seen at one tick can enter the head there, so each tick keeps at most
``k`` rows (a window rank filter that Spark limits inside each map task).
Each block's own ``k`` smallest new keys are found the same way.  One short
pass over these block heads, at most ``k`` rows per block, gives the head
carried into every block.  Each block then sweeps its own ticks from the
carried head, all blocks in parallel, and emits the span of ticks that each
key spends in the head.

Keys are compared as Python strings, by code point, which is the UTF-8 byte
order Spark sorts strings in.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Ticks swept by one task; the sequential pass sees k rows per block.
BLOCK_TICKS = 1024


def head_spans(
    firsts: DataFrame,
    key_col: str,
    time_col: str,
    k: int,
    step_ms: int,
    origin: Column,
    end: Column,
    block_ticks: int = BLOCK_TICKS,
) -> DataFrame:
    """``key_col, _from, _until``: the ticks during which a key is among the ``k`` smallest seen.

    ``firsts`` holds one row per distinct (string) key with the tick it was
    first seen, ``time_col``.  Ticks are ``origin + n * step_ms`` up to
    ``end``; a key is seen from its first tick on.  Spans are inclusive and
    a key may have several (one per block it stays in).
    """
    span = int(step_ms) * int(block_ticks)
    step = int(step_ms)
    key_type = firsts.schema[key_col].dataType
    base = firsts.select(
        F.col(key_col).alias("_key"),
        F.col(time_col).cast("bigint").alias("_t"),
        origin.cast("bigint").alias("_origin"),
        end.cast("bigint").alias("_end"),
    ).withColumn("_blk", F.floor((F.col("_t") - F.col("_origin")) / span).cast("bigint"))

    per_tick = Window.partitionBy("_t").orderBy("_key")
    entering = base.withColumn("_rn", F.row_number().over(per_tick)).where(F.col("_rn") <= k)
    per_block = Window.partitionBy("_blk").orderBy("_key")
    block_heads = (
        entering.withColumn("_rn", F.row_number().over(per_block))
        .where(F.col("_rn") <= k)
        .select("_blk", "_key", F.floor((F.col("_end") - F.col("_origin")) / span).cast("bigint").alias("_last"))
    )

    carried_schema = StructType([StructField("_blk", LongType(), False), StructField("_key", key_type, False)])

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        last = int(pdf["_last"].iloc[0])
        by_block = pdf.groupby("_blk")["_key"].apply(list).to_dict()
        head: list = []
        blocks, keys = [], []
        for b in range(last + 1):
            blocks.extend([b] * len(head))
            keys.extend(head)
            if b in by_block:
                head = sorted(head + by_block[b])[:k]
        return pd.DataFrame({"_blk": pd.Series(blocks, dtype="int64"), "_key": pd.Series(keys, dtype=object)})

    carried = (
        block_heads.withColumn("_all", F.lit(0))
        .groupBy("_all")
        .applyInPandas(carry, carried_schema)
        .select("_blk", "_key", F.lit(None).cast("bigint").alias("_t"), F.lit(True).alias("_carried"))
    )
    new = entering.select("_blk", "_key", "_t", F.lit(False).alias("_carried"))
    rows = (
        carried.unionByName(new)
        .withColumn("_origin", origin.cast("bigint"))
        .withColumn("_end", end.cast("bigint"))
    )

    span_schema = StructType(
        [
            StructField("_key", key_type, False),
            StructField("_from", LongType(), False),
            StructField("_until", LongType(), False),
        ]
    )

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        blk = int(pdf["_blk"].iloc[0])
        start = int(pdf["_origin"].iloc[0]) + blk * span
        stop = min(start + span - step, int(pdf["_end"].iloc[0]))
        head = {w: start for w in pdf.loc[pdf["_carried"], "_key"]}
        fresh = pdf.loc[~pdf["_carried"], ["_t", "_key"]].sort_values("_t")
        out_keys, out_from, out_until = [], [], []
        for t, words in fresh.groupby("_t", sort=True)["_key"]:
            t = int(t)
            keep = set(sorted([*head, *words])[:k])
            for w in [w for w in head if w not in keep]:
                out_keys.append(w)
                out_from.append(head.pop(w))
                out_until.append(t - step)
            for w in words:
                if w in keep:
                    head[w] = t
        for w, since in head.items():
            out_keys.append(w)
            out_from.append(since)
            out_until.append(stop)
        return pd.DataFrame(
            {
                "_key": pd.Series(out_keys, dtype=object),
                "_from": pd.Series(out_from, dtype="int64"),
                "_until": pd.Series(out_until, dtype="int64"),
            }
        )

    spans = rows.groupBy("_blk").applyInPandas(sweep, span_schema)
    return spans.where(F.col("_until") >= F.col("_from")).withColumnRenamed("_key", key_col)
