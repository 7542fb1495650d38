"""The socket counting jobs, run as streams over the stored feeds.

A job counts only lines that arrive while one of its runs is up; lines that
arrive while it is down are lost.  Runs come from the run log ``job_runs``
(a small control table); a null ``stopped`` means the run was still up when
the log was taken.  Ticks fire at every multiple of the batch interval inside
a run, with or without input.

Each job counts its lines micro-batch by micro-batch and keeps the counts and
its checkpoint in ``folder``, by default a new one.  A job that gets the
folder of an earlier, stopped one goes on where that one ended.  Its reports
go to the logger ``streamtally.reports``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.time import epoch_ms
from streamtally.operators.counts import batch_counts
from streamtally.operators.totals import flagged_totals, running_totals
from streamtally.operators.windows import window_running_totals, window_sums
from streamtally.plans.runs import counted_lines, last_tick_at_or_before, run_ticks, runs_of
from streamtally.plans.common import (
    SLIDE_MS,
    SOCKET_BATCH_MS,
    WINDOW_MS,
    socket_tokens,
)
from streamtally.sinks.reports import changes_report, count_report
from streamtally.sources.tables import SOCKET_LINES
from streamtally.storage import shared_folder
from streamtally.streaming.jobs import kept_counts
from streamtally.streaming.sources import table_stream

BATCH_JOB = "sock_batch"
RUNNING_JOB = "sock_running"
CHANGED_JOB = "sock_changed"
WINDOW_JOB = "sock_window"


def _job_counts(
    spark: SparkSession,
    data_dir: str,
    job: str,
    folder: str | None,
    report: Callable[[DataFrame], DataFrame],
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """``batch_ms, *keys, word, cnt`` of the lines that the job's runs received; keys are columns of the runs.

    Without a ``folder`` the job can't go on later, so its last ticks are reported as well.
    """

    def count(lines: DataFrame) -> DataFrame:
        received = counted_lines(lines, runs_of(lines.sparkSession, data_dir, job))
        return batch_counts(socket_tokens(received, keep=keys), keys=(*keys, "word"))

    lines = table_stream(spark, data_dir, SOCKET_LINES).select("arrival", "line")
    return kept_counts(lines, count, folder or shared_folder(spark, job), report, ends=folder is None)


def _job_ticks(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return run_ticks(runs_of(spark, data_dir, job), SOCKET_BATCH_MS).select("batch_ms")


def batch_word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``batch_ms, word, cnt``: per-batch word counts of the lines each run received."""
    ticks = _job_ticks(spark, data_dir, BATCH_JOB)
    return _job_counts(spark, data_dir, BATCH_JOB, folder, lambda counts: count_report(ticks, counts))


def running_word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``batch_ms, word, total``: every word ever counted, at every tick of every run.

    Totals carry across downtime (the job resumes from its checkpoint).
    """
    ticks = _job_ticks(spark, data_dir, RUNNING_JOB)
    end = ticks.agg(F.max("batch_ms")).scalar()

    def totals(counts: DataFrame) -> DataFrame:
        return running_totals(counts, SOCKET_BATCH_MS, end, ticks=ticks)

    def report(counts: DataFrame) -> DataFrame:
        return count_report(ticks, totals(counts), value_col="total")

    return totals(_job_counts(spark, data_dir, RUNNING_JOB, folder, report))


def changed_word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``batch_ms, word, total, is_updated``: running totals flagged when the word had input.

    Each tick's report lists all words, then the changed ones.
    """
    ticks = _job_ticks(spark, data_dir, CHANGED_JOB)
    end = ticks.agg(F.max("batch_ms")).scalar()

    def totals(counts: DataFrame) -> DataFrame:
        return flagged_totals(counts, SOCKET_BATCH_MS, end, ticks=ticks)

    def report(counts: DataFrame) -> DataFrame:
        return changes_report(ticks, totals(counts), totals(counts).where("is_updated"))

    return totals(_job_counts(spark, data_dir, CHANGED_JOB, folder, report))


def window_word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``batch_ms, word, total``: running totals of 20 s window sums at each 10 s slide.

    Each run starts from zero.  Slide ticks of a run are ``z + n * 10 s``
    (n >= 1, t <= stopped) where ``z`` is its start rounded down to 5 s.
    """
    runs = runs_of(spark, data_dir, WINDOW_JOB).select(
        "run_id",
        "stopped",
        last_tick_at_or_before("started", SOCKET_BATCH_MS).alias("origin_ms"),
    )
    runs = runs.withColumn(
        "last_slide_ms",
        F.col("origin_ms")
        + F.floor((epoch_ms("stopped") - F.col("origin_ms")) / SLIDE_MS).cast("bigint") * SLIDE_MS,
    )
    slides = F.sequence(F.col("origin_ms") + SLIDE_MS, F.col("last_slide_ms"), F.lit(SLIDE_MS).cast("bigint"))
    ticks = runs.where(F.col("last_slide_ms") > F.col("origin_ms")).select(F.explode(slides).alias("batch_ms"))

    def totals(counts: DataFrame) -> DataFrame:
        sums = window_sums(
            counts.join(runs.drop("stopped"), "run_id"),
            WINDOW_MS,
            SLIDE_MS,
            F.col("origin_ms"),
            keys=("word",),
            group=("run_id", "origin_ms", "last_slide_ms"),
            weight_col="cnt",
        ).where(F.col("window_end_ms") <= F.col("last_slide_ms"))
        found = window_running_totals(sums, SLIDE_MS, F.col("last_slide_ms"), keys=("run_id", "word"))
        return found.select("batch_ms", "word", "total")

    def report(counts: DataFrame) -> DataFrame:
        return count_report(ticks, totals(counts), value_col="total")

    return totals(_job_counts(spark, data_dir, WINDOW_JOB, folder, report, keys=("run_id",)))


_RUNS_SQL = """
runs AS (SELECT run_id, started, coalesce(stopped, TIMESTAMPTZ '2024-03-04 12:00:00+00') AS stopped
         FROM job_runs WHERE job = '{job}'),
counted AS (SELECT l.*, r.run_id, r.started FROM socket_lines l JOIN runs r
            ON l.arrival >= r.started AND l.arrival < r.stopped),
tokens AS (
  SELECT run_id, started, ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms,
         unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM counted),
delta AS (SELECT batch_ms, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY ALL),
ticks AS (SELECT unnest(generate_series(((epoch_us(started) // 1000) // 5000 + 1) * 5000,
                                        (epoch_us(stopped) // 1000) // 5000 * 5000, 5000)) AS t FROM runs)
"""

BATCH_WORD_COUNT_SQL = "WITH " + _RUNS_SQL.format(job=BATCH_JOB) + "SELECT * FROM delta"

_SNAPSHOT_SQL = """,
firsts AS (SELECT word, min(batch_ms) AS f FROM delta GROUP BY word),
grid AS (SELECT t, firsts.word FROM ticks JOIN firsts ON t >= f),
snapshot AS (
  SELECT g.t AS batch_ms, g.word,
         sum(coalesce(d.cnt, 0)) OVER (PARTITION BY g.word ORDER BY g.t)::BIGINT AS total,
         d.cnt IS NOT NULL AS is_updated
  FROM grid g LEFT JOIN delta d ON d.batch_ms = g.t AND d.word = g.word)
"""

RUNNING_WORD_COUNT_SQL = (
    "WITH " + _RUNS_SQL.format(job=RUNNING_JOB) + _SNAPSHOT_SQL + "SELECT batch_ms, word, total FROM snapshot"
)

CHANGED_WORD_COUNT_SQL = (
    "WITH "
    + _RUNS_SQL.format(job=CHANGED_JOB)
    + _SNAPSHOT_SQL
    + "SELECT batch_ms, word, total, is_updated FROM snapshot"
)

WINDOW_WORD_COUNT_SQL = "WITH " + _RUNS_SQL.format(job=WINDOW_JOB) + """,
slides AS (SELECT run_id, unnest(generate_series((epoch_us(started) // 1000) // 5000 * 5000 + 10000,
                                                 (epoch_us(stopped) // 1000), 10000)) AS t FROM runs),
run_delta AS (SELECT run_id, batch_ms, word, count(*) AS cnt FROM tokens GROUP BY ALL),
sums AS (SELECT s.run_id, s.t, d.word, sum(d.cnt) AS s FROM slides s JOIN run_delta d
         ON d.run_id = s.run_id AND d.batch_ms > s.t - 20000 AND d.batch_ms <= s.t GROUP BY ALL),
firsts AS (SELECT run_id, word, min(t) AS f FROM sums GROUP BY ALL),
grid AS (SELECT s.run_id, s.t, f.word FROM slides s JOIN firsts f ON s.run_id = f.run_id AND s.t >= f.f)
SELECT g.t AS batch_ms, g.word,
       sum(coalesce(x.s, 0)) OVER (PARTITION BY g.run_id, g.word ORDER BY g.t)::BIGINT AS total
FROM grid g LEFT JOIN sums x ON x.run_id = g.run_id AND x.t = g.t AND x.word = g.word
"""
