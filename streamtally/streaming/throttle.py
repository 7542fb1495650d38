"""Sending out a stream's first rows at once, and holding back their repeats for a while."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from streamtally.storage import read_stored
from streamtally.streaming.jobs import EPOCH_COL, write_epoch


def _sent(times: Column, hold: Column) -> Column:
    """Of the times at which a key had rows, in order, those that send one; ``n`` also counts the rows held back after it."""

    def add(done: Column, x: Column) -> Column:
        last = done["last"]
        due = x["at"] >= last["at"] + hold
        longer = F.struct(last["fresh"].alias("fresh"), last["at"].alias("at"), last["first"].alias("first"), (last["n"] + x["n"]).alias("n"))
        return F.struct(
            F.when(due, F.concat(done["sent"], F.array(last))).otherwise(done["sent"]).alias("sent"),
            F.when(due, x).otherwise(longer).alias("last"),
        )

    start = F.struct(F.slice(times, 1, 0).alias("sent"), times[0].alias("last"))
    return F.aggregate(F.slice(times, 2, F.size(times)), start, add, lambda done: F.concat(done["sent"], F.array(done["last"])))


def hold_repeats(rows: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str], hold_s: int, folder: str) -> StreamingQuery:
    """Save each key's first row under ``<folder>/sent``, then the first one ``hold_s`` seconds or more after it, and so on.

    Rows must arrive in order of ``time_col``, at least from one micro-batch to the
    next; ``order`` settles ties.  A row is saved by the micro-batch that
    brings it, with columns ``keys``, ``time_col``, ``order`` and ``held_back``, the
    repeats held back so far.  Later micro-batches add rows that repeat it with the
    repeats they brought, so ``held_back`` must be summed up.

    The last rows saved are also the state: keys that may send again are forgotten.
    A retried micro-batch replaces what it had saved.  Rows of one key that share a
    time are first counted, so that a storm of repeats is one entry for each
    distinct time.
    """
    schema = StructType([rows.schema[c] for c in (*keys, time_col, *order)]).add(StructField("held_back", LongType()))
    hold = F.expr(f"interval {int(hold_s)} seconds")

    def run(batch: DataFrame, epoch: int) -> None:
        first = F.struct(*order)
        times = batch.groupBy(*keys, F.col(time_col).alias("at")).agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n"))
        before = read_stored(batch.sparkSession, f"{folder}/sent/{EPOCH_COL}={epoch - 1}", schema)
        held = before.where(F.col(time_col) + hold > batch.agg(F.min(time_col)).scalar())
        held = held.select(*keys, F.col(time_col).alias("at"), first.alias("first"), F.lit(0).cast("long").alias("n"), F.lit(False).alias("fresh"))
        entries = times.withColumn("fresh", F.lit(True)).unionByName(held)
        # False sorts before true: what was sent earlier leads.
        ordered = F.array_sort(F.collect_list(F.struct("fresh", "at", "first", "n")))
        sent = entries.groupBy(*keys).agg(ordered.alias("times")).select(*keys, F.explode(_sent(F.col("times"), hold)).alias("s"))
        repeats = (F.col("s.n") - F.col("s.fresh").cast("long")).alias("held_back")
        write_epoch(sent.select(*keys, F.col("s.at").alias(time_col), "s.first.*", repeats), f"{folder}/sent", epoch)

    writer = rows.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(availableNow=True).start()
