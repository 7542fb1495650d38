"""Tick reports, per-batch text folders and the changed-key feed."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck

from streamtally.plans import reports as rp
from streamtally.sinks.reports import item_list, print_reports
from streamtally.sinks.text import batch_folder_lines, read_batch_folders, write_batch_folders

CASES = [
    (rp.batch_report, rp.BATCH_REPORT_SQL),
    (rp.write_batches, rp.WRITE_BATCHES_SQL),
    (rp.snapshot_and_changes, rp.SNAPSHOT_AND_CHANGES_SQL),
    (rp.changed_totals_to_kafka, rp.CHANGED_TOTALS_TO_KAFKA_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small_dir, query, sql):
    assert assert_same_rows(query(spark, small_dir), sql, duck(small_dir)) > 0


def test_item_list_cut_and_order(spark):
    from pyspark.sql import functions as F

    rows = [(1, f"w{i:03d}") for i in range(5)] + [(2, "b"), (2, "a"), (2, "")]
    df = spark.createDataFrame(rows, "g long, word string")
    got = dict(item_list(df, "g", "word", F.col("word"), "s", max_items=3).collect())
    assert got == {1: "w000, w001, w002, ...", 2: ", a, b"}


def test_written_folders_read_back(spark, scratch):
    """Each batch's folder holds exactly that batch's lines, and a rewrite replaces it."""
    # Made-up counts; words may be empty or hold a carriage return or a comma.
    rows = [(5000, "a", 2), (5000, "", 1), (10000, "b\r", 3), (10000, "c,1", 1)]
    counts = spark.createDataFrame(rows, "batch_ms long, word string, cnt long")
    prefix = f"{scratch}/counts"
    assert write_batch_folders(batch_folder_lines(counts), prefix) == 2
    again = spark.createDataFrame([(10000, "b\r", 4)], counts.schema)
    assert write_batch_folders(batch_folder_lines(again), prefix) == 1
    back = {tuple(r) for r in read_batch_folders(spark, prefix).collect()}
    assert back == {(5000, "a", "(a,2)"), (5000, "", "(,1)"), (10000, "b\r", "(b\r,4)")}


def test_print_reports_in_tick_order(spark, small_dir):
    out: list[str] = []
    print_reports(rp.batch_report(spark, small_dir), out.append)
    stamps = [int(s.split(":")[1].split(" ")[0]) for s in out]
    assert stamps == sorted(stamps) and len(stamps) == len(set(stamps))
    assert any(s.endswith(",List()") for s in out)
