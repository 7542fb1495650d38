"""Streaming jobs: results against DuckDB, restarts, retries and watermarks."""

from __future__ import annotations

import datetime as dt
from itertools import permutations
from pathlib import Path

import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from streamtally.plans import streams as st
from streamtally.plans.common import distinct_records
from streamtally.streaming import jobs
from streamtally.streaming.merge import MergedTable
from streamtally.streaming.sources import folder_stream

CASES = [
    (st.socket_lines_landing, st.SOCKET_LINES_LANDING_SQL),
    (st.kafka_records_landing, st.KAFKA_RECORDS_LANDING_SQL),
    (st.kafka_current_values, st.KAFKA_CURRENT_VALUES_SQL),
    (st.word_totals_upsert, st.WORD_TOTALS_UPSERT_SQL),
    (st.resumable_totals, st.RESUMABLE_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small_dir, query, sql):
    assert assert_same_rows(query(spark, small_dir), sql, duck(small_dir)) > 0


def _utc(h, m, s=0):
    return dt.datetime(2024, 3, 4, h, m, s, tzinfo=dt.timezone.utc)


def test_landing_restart_neither_loses_nor_repeats(spark, scratch):
    # Made-up lines, including an empty and a spaces-only one, arriving in two drops.
    first = spark.createDataFrame(
        [(1, "a:1", _utc(9, 0, 1), "x y"), (2, "a:1", _utc(9, 0, 6), ""), (3, "b:2", _utc(9, 0, 7), "  ")],
        "line_id long, endpoint string, arrival timestamp, line string",
    )
    second = spark.createDataFrame(
        [(4, "a:1", _utc(9, 0, 9), "x y"), (5, "b:2", _utc(9, 0, 11), "z")],
        "line_id long, endpoint string, arrival timestamp, line string",
    )
    first.write.parquet(f"{scratch}/in")
    for extra in (None, second, None):
        if extra is not None:
            extra.write.mode("append").parquet(f"{scratch}/in")
        q = jobs.land_lines(folder_stream(spark, f"{scratch}/in", first), f"{scratch}/out", f"{scratch}/ck", 5000)
        jobs.run_to_end(q)
    got = spark.read.parquet(f"{scratch}/out").orderBy("line_id").collect()
    assert [r.line_id for r in got] == [1, 2, 3, 4, 5]
    assert [r.batch_ms for r in got] == [1709542805000, 1709542810000, 1709542810000, 1709542810000, 1709542815000]


RECORDS = "topic string, partition int, key string, offset long, timestamp timestamp, value string"


def test_merge_of_a_retried_batch_changes_nothing(spark, scratch):
    # Made-up records: offset 7 is delivered twice, once in each batch.
    rows = spark.createDataFrame([("t", 0, 7, "a"), ("t", 0, 7, "a"), ("t", 0, 8, "b")], "topic string, partition int, offset long, line string")
    later = spark.createDataFrame([("t", 0, 7, "a"), ("t", 0, 9, "c")], rows.schema)
    table = MergedTable(spark, f"{scratch}/t", st.RECORD_KEY, distinct_records, buckets=16)
    for batch, epoch in ((rows, 0), (rows, 0), (later, 1), (later, 1)):
        table.merge(batch, epoch)
    assert sorted(r.offset for r in table.rows(rows.schema).collect()) == [7, 8, 9]


def test_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    """Totals add up over batches, and a batch with one word writes one bucket."""
    schema = "word string, total long, first_batch_ms long, last_batch_ms long"
    table = MergedTable(spark, f"{scratch}/t", ["word"], st.merged_word_totals, buckets=16)
    table.merge(spark.createDataFrame([(f"w{i}", 1, 5, 5) for i in range(200)], schema), 0)
    for _ in range(2):
        table.merge(spark.createDataFrame([("w3", 2, 10, 10), ("w3", 1, 15, 15)], schema), 1)
    written = {n.name for n in Path(f"{scratch}/t/rows/epoch=1").iterdir() if n.is_dir()}
    got = {r.word: r[1:] for r in table.rows(spark.createDataFrame([], schema).schema).collect()}
    assert len(written) == 1 and len(got) == 200
    assert got.pop("w3") == (4, 5, 15) and set(got.values()) == {(1, 5, 5)}


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_current_values_do_not_depend_on_reading_order(spark, scratch, order):
    # Made-up records: key a is deleted last, key b is deleted and set again.
    when = _utc(9, 0)
    parts = [
        [("t", 0, "a", 1, when, "x"), ("t", 0, "b", 2, when, "x"), ("t", 1, "a", 1, when, "")],
        [("t", 0, "a", 5, when, None), ("t", 0, "b", 4, when, None), ("t", 0, "a", 3, when, "y")],
        [("t", 0, "b", 6, when, "z"), ("t", 0, "a", 4, when, "old")],
    ]
    table = MergedTable(spark, f"{scratch}/t", st.VALUE_KEY, st.latest_values, buckets=2)
    for epoch, part in enumerate(order):
        table.merge(spark.createDataFrame(parts[part], RECORDS), epoch)
    held = table.rows(spark.createDataFrame([], RECORDS).schema).where("value is not null").collect()
    assert {(r.partition, r.key, r.offset, r.value) for r in held} == {(0, "b", 6, "z"), (1, "a", 1, "")}


def test_tables_are_read_wherever_they_lie(spark, small_dir, scratch):
    """A file, a folder, and a folder named with its scheme give the same stream; an empty table gives no rows."""
    lines = spark.read.parquet(f"{small_dir}/socket_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/in/socket_lines.parquet")
    want = st.word_totals_upsert(spark, small_dir)
    for place in (f"{scratch}/in", f"file:{scratch}/in"):
        got = st.word_totals_upsert(spark, place)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    lines.limit(0).write.parquet(f"{scratch}/none/socket_lines.parquet")
    assert st.word_totals_upsert(spark, f"{scratch}/none").isEmpty() and st.socket_lines_landing(spark, f"{scratch}/none").isEmpty()


def test_resumed_equals_unbroken(spark, small_dir, scratch):
    """One run over all counted lines gives the same totals as the stopped and resumed job."""
    from streamtally.operators.tokenize import split_words
    from streamtally.plans.runs import counted_lines, runs_of
    from streamtally.sources.tables import socket_lines

    runs = runs_of(spark, small_dir, st.RESUMING_JOB)
    lines = counted_lines(socket_lines(spark, small_dir).select("arrival", "line"), runs).select("arrival", "line")
    lines.write.parquet(f"{scratch}/in")
    q = jobs.totals_stream(split_words(folder_stream(spark, f"{scratch}/in", lines)), ["word"], f"{scratch}/t", f"{scratch}/ck")
    jobs.run_to_end(q)
    unbroken = jobs.latest_per_key(spark, f"{scratch}/t", ["word"])
    resumed = st.resumable_totals(spark, small_dir)
    assert unbroken.exceptAll(resumed).count() == 0 and resumed.exceptAll(unbroken).count() == 0


def test_stream_watermark_drops_late_rows(spark, scratch):
    # Made-up tokens: the second drop holds one row 10 minutes late and one on time.
    schema = "topic string, ts timestamp, word string"
    first = spark.createDataFrame([("t", _utc(10, 0), "a"), ("t", _utc(10, 5), "a")], schema)
    second = spark.createDataFrame([("t", _utc(9, 55), "late"), ("t", _utc(10, 4), "b"), ("t", _utc(10, 30), "c")], schema)
    first.write.parquet(f"{scratch}/in")
    q = (
        jobs.watermarked_window_counts(folder_stream(spark, f"{scratch}/in", first), "ts", "2 minutes", "1 minute", ["topic", "word"])
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
    )
    jobs.run_to_end(q.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    second.write.mode("append").parquet(f"{scratch}/in")
    jobs.run_to_end(q.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    words = {r.word for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert "late" not in words
    assert {"a", "b"} <= words


def test_event_time_counts_drop_late_records(spark, mid_dir):
    """Records that an hour's reading finds behind the watermark are missing, and all others count."""
    from streamtally.plans.kafka import kafka_batch_counts

    counted = st.watermarked_event_time_counts(spark, mid_dir).agg(F.sum("cnt")).first()[0]
    total = kafka_batch_counts(spark, mid_dir).agg(F.sum("cnt")).first()[0]
    assert 0.9 * total < counted < total
