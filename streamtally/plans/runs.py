"""Runs of the counting jobs, taken from the run log ``job_runs``.

A run is up from ``started`` to ``stopped``; a null ``stopped`` means it was
still up when the log was taken.  Ticks fire at every multiple of a job's
batch interval inside a run, with or without input.  The run log is a small
control table, so joins of data rows to runs broadcast it after checking its
size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.time import epoch_ms
from streamtally.operators.ranges import end_or, join_intervals
from streamtally.plans.common import LOG_END_MS
from streamtally.sources.tables import job_runs


def runs_of(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """``run_id, started, stopped``: the runs of ``job``, an open run ending at the log's end."""
    return (
        job_runs(spark, data_dir)
        .where(F.col("job") == job)
        .select("run_id", "started", end_or(F.col("stopped"), LOG_END_MS).alias("stopped"))
    )


def counted_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines that arrived while a run was up (``started <= arrival < stopped``), with the run."""
    return join_intervals(lines, "arrival", runs, "started", "stopped")


def first_tick_after(ts: Column | str, interval_ms: int) -> Column:
    """First multiple of the interval strictly after ``ts``."""
    ms = epoch_ms(ts)
    b = F.lit(int(interval_ms))
    return ms - F.pmod(ms, b) + b


def last_tick_at_or_before(ts: Column | str, interval_ms: int) -> Column:
    """Last multiple of the interval at or before ``ts``."""
    ms = epoch_ms(ts)
    return ms - F.pmod(ms, F.lit(int(interval_ms)))


def run_ticks(runs: DataFrame, interval_ms: int) -> DataFrame:
    """``run_id, batch_ms``: every multiple t of the interval with started < t <= stopped."""
    lo = first_tick_after("started", interval_ms)
    hi = last_tick_at_or_before("stopped", interval_ms)
    step = F.lit(int(interval_ms)).cast("bigint")
    return runs.where(hi >= lo).select("run_id", F.explode(F.sequence(lo, hi, step)).alias("batch_ms"))


def run_segments(runs: DataFrame, interval_ms: int) -> DataFrame:
    """Two time ranges per run for a source that keeps its records while a job is down.

    ``run_id, seg_start, seg_end, in_run, first_batch_ms, last_batch_ms``: the run itself
    ``[started, stopped)`` and the downtime before it ``[previous stop,
    started)``, open to the past for the first run.  A record in the downtime
    is read at the restart and lands in the run's first batch.
    """
    order = Window.orderBy("started")
    with_prev = runs.select(
        "run_id",
        "started",
        "stopped",
        F.lag("stopped").over(order).alias("prev_stopped"),
        first_tick_after("started", interval_ms).alias("first_batch_ms"),
        last_tick_at_or_before("stopped", interval_ms).alias("last_batch_ms"),
    )
    up = with_prev.select(
        "run_id",
        F.col("started").alias("seg_start"),
        F.col("stopped").alias("seg_end"),
        F.lit(True).alias("in_run"),
        "first_batch_ms",
        "last_batch_ms",
    )
    down = with_prev.select(
        "run_id",
        F.col("prev_stopped").alias("seg_start"),
        F.col("started").alias("seg_end"),
        F.lit(False).alias("in_run"),
        "first_batch_ms",
        "last_batch_ms",
    )
    return up.unionByName(down)


def placed_records(records: DataFrame, runs: DataFrame, ts_col: str, interval_ms: int) -> DataFrame:
    """Records with the ``run_id`` and ``batch_ms`` that a resuming reader gives them.

    Adds ``run_id, in_run, first_batch_ms, last_batch_ms, batch_ms``.
    Inside a run a record falls in the batch of its time; in the downtime
    before a run it falls in that run's first batch.  Records after the last
    stop are not read.
    """
    segs = run_segments(runs, interval_ms)
    joined = join_intervals(records, ts_col, segs, "seg_start", "seg_end")
    ms = epoch_ms(ts_col)
    step = F.lit(int(interval_ms))
    batch = F.when(F.col("in_run"), ms - F.pmod(ms, step) + step).otherwise(F.col("first_batch_ms"))
    return joined.withColumn("batch_ms", batch.cast("bigint")).drop("seg_start", "seg_end")
