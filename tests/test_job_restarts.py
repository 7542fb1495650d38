"""The counting jobs as streams: stopped, started again with the same folder, and what they save and report."""

from __future__ import annotations

import datetime as dt
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from streamtally.operators.counts import batch_counts
from streamtally.plans import kafka, socket_jobs
from streamtally.plans.common import socket_tokens
from streamtally.sinks.reports import count_report
from streamtally.sinks.text import read_batch_folders
from streamtally.streaming.jobs import kept_counts
from streamtally.streaming.sources import folder_stream


def _digest(df):
    """Number of rows and a sum of their hashes, which two frames share if they hold the same rows."""
    return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()


def test_totals_are_saved_at_each_tick(spark, small_dir, scratch):
    totals = kafka.kafka_word_count(spark, small_dir, f"{scratch}/job")
    want = totals.select("batch_ms", F.format_string("(%s,%d)", "word", "total").alias("line"))
    saved = read_batch_folders(spark, f"{scratch}/job/out/kafka_running/").select("batch_ms", "line")
    assert _digest(saved) == _digest(want)


def test_saved_totals_take_less_than_their_text(spark, small_dir, scratch):
    """Every tick repeats all words, so the saved lines are packed."""
    kafka.kafka_word_count(spark, small_dir, f"{scratch}/job")
    lines = read_batch_folders(spark, f"{scratch}/job/out/kafka_running/")
    text = lines.agg(F.sum(F.octet_length("line") + 1)).first()[0]
    saved = sum(p.stat().st_size for p in Path(f"{scratch}/job/out").rglob("part-*"))
    assert 0 < saved < text / 2


def test_reports_are_logged_in_tick_order(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "streamtally.reports"):
        socket_jobs.changed_word_count(spark, small_dir)
    ticks = [int(m.split(":")[1].split(" ")[0]) for m in caplog.messages]
    assert ticks and ticks == sorted(set(ticks))
    assert all(",all:List(" in m and ",now:List(" in m for m in caplog.messages)


def test_ticks_are_reported_while_the_job_runs(spark, small_dir, scratch, caplog):
    """Over several micro-batches and a restart, each tick that is over is logged once, idle ones too."""
    # Made-up lines: ticks 5, 10 and 25 s after nine have words; the job is up from nine on.
    start = dt.datetime(2024, 3, 4, 9, tzinfo=dt.timezone.utc)
    ticks = spark.range(1, 9).select((F.lit(int(start.timestamp()) * 1000) + F.col("id") * 5000).alias("batch_ms"))
    logged = []

    def count(lines):
        logged.append(len(caplog.messages))
        return batch_counts(socket_tokens(lines))

    def run(ends=False):
        lines = folder_stream(spark, f"{scratch}/in", rows, max_files_per_trigger=1)
        kept_counts(lines, count, f"{scratch}/job", lambda counts: count_report(ticks, counts), ends)

    with caplog.at_level(logging.INFO, "streamtally.reports"):
        for drop in ([(1, "a"), (6, "b a")], [(7, "b"), (21, "c")], [(22, "c")]):
            rows = spark.createDataFrame([(start + dt.timedelta(seconds=s), x) for s, x in drop], "arrival timestamp, line string")
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            if drop[0][0] != 1:
                run()
        run(ends=True)
    assert logged == [0, 1, 4]
    assert [m.partition("List")[2] for m in caplog.messages] == ["((a,1))", "((a,1), (b,2))", "()", "()", "((c,2))", "()", "()", "()"]


@pytest.mark.parametrize("job", [kafka.kafka_word_count, kafka.kafka_topics_running_count], ids=lambda j: j.__name__)
def test_saved_lines_are_made_behind_the_last_shuffle(spark, small_dir, scratch, monkeypatch, job):
    """Ticks are brought together first, and only then repeated for every word."""
    plans = []
    monkeypatch.setattr(kafka, "write_batch_folders", lambda lines, *_, **__: plans.append(lines._jdf.queryExecution().optimizedPlan().toString()))
    job(spark, small_dir, f"{scratch}/job")
    above, found, _ = plans[0].partition("Rebalance")
    assert found and "Generate explode(sequence(" in above
