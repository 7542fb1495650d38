"""Structured Streaming jobs: landing and checkpointed running totals.

Every job writes through a checkpoint, so a stop and restart resumes where it
left off.  Sinks that Spark cannot make exactly-once by itself are written
per micro-batch with ``foreachBatch`` into a folder named after the batch id
(``epoch=<id>``) with overwrite: a retried batch replaces its own output and
never adds a second copy.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.time import batch_end
from streamtally.sinks.reports import REPORTS, follow_ticks
from streamtally.storage import shuffles_removed

EPOCH_COL = "epoch"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def land_lines(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    interval_ms: int,
    time_col: str = "arrival",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append a stream of lines to a Parquet table partitioned by ``batch_ms``.

    The file sink commits each micro-batch in its log under the table, so a
    restart from the checkpoint neither loses nor repeats a row.
    """
    out = lines.withColumn("batch_ms", batch_end(time_col, interval_ms))
    writer = out.writeStream.format("parquet").partitionBy("batch_ms").option("path", table)
    return _start(writer, checkpoint, trigger)


def write_epoch(df: DataFrame, table: str, epoch_id: int) -> DataFrame:
    """Write one micro-batch's rows to ``<table>/epoch=<id>``, replacing an earlier attempt, and return them as stored."""
    path = f"{table.rstrip('/')}/{EPOCH_COL}={int(epoch_id)}"
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_counts(
    rows: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    folder: str,
    report: Callable[[DataFrame], DataFrame] | None = None,
    ends: bool = False,
) -> DataFrame:
    """Counts of everything that a job has read so far, by ``count``'s key columns.

    ``count`` reduces a micro-batch to its keys and ``cnt``.  ``folder`` holds
    the job's checkpoint and the counts of each micro-batch under its id.
    After a stop or a failure, a job with the same folder goes on behind the
    last micro-batch that was stored.

    ``report`` makes the reports of all ticks from such counts.  If someone
    follows them, each is logged once, when its tick is over: when a
    micro-batch has brought a row of a later one, or when the whole input
    ``ends``.  Rows must then arrive in the order of their ticks.
    """
    spark = rows.sparkSession

    def stored() -> DataFrame:
        deltas = spark.read.parquet(f"{folder}/counts").drop(EPOCH_COL)
        return deltas.groupBy(*(c for c in deltas.columns if c != "cnt")).agg(F.sum("cnt").cast("bigint").alias("cnt"))

    def store(batch: DataFrame, epoch_id: int) -> None:
        fresh = write_epoch(count(batch), f"{folder}/counts", epoch_id)
        if report and REPORTS.isEnabledFor(logging.INFO):
            latest = fresh.agg(F.max("batch_ms")).first()[0]
            if latest is not None:
                follow_ticks(report(stored()), folder, latest)

    run_to_end(_start(rows.writeStream.foreachBatch(store), f"{folder}/checkpoint", None))
    if report and ends and REPORTS.isEnabledFor(logging.INFO):
        follow_ticks(report(stored()), folder)
    return stored()


def totals_stream(
    tokens: DataFrame, keys: Sequence[str], table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count per key in the checkpointed state store, changed keys saved per batch.

    Update mode emits only the keys a batch touched; they are stored as that
    batch's delta, and :func:`latest_per_key` reads the current totals.
    """
    counts = tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    return changed_rows_stream(counts, table, checkpoint, trigger)


def changed_rows_stream(counts: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Save the rows of a streamed aggregate that each micro-batch changed, under its id."""
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch_id: write_epoch(batch, table, epoch_id)
    )
    return _start(writer, checkpoint, trigger)


def latest_per_key(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The row of each key from the latest batch that wrote it."""
    return latest_rows(spark.read.parquet(table), keys)


def latest_rows(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of rows stored per micro-batch, the latest one of each key."""
    w = Window.partitionBy(*keys).orderBy(F.col(EPOCH_COL).desc())
    ranked = stored.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn", EPOCH_COL)


def watermarked_window_counts(
    tokens: DataFrame, time_col: str, delay: str, window: str, keys: Sequence[str]
) -> DataFrame:
    """Counts per key in event-time windows; rows older than the watermark are dropped.

    The watermark trails the latest event time seen by ``delay``; a window is
    emitted once the watermark passes its end (append mode) and its state is
    then dropped, so state stays bounded by the delay.
    """
    timed = tokens.withWatermark(time_col, delay)
    counts = timed.groupBy(*keys, F.window(time_col, window).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(*keys, F.col("w.start").alias("window_start"), "cnt")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise its error if it failed."""
    query.awaitTermination()
