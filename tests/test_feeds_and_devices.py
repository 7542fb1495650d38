"""Alarms held back, surges, sessions and as-of joins on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtally.operators.asof import join_latest
from streamtally.operators.sessions import key_sessions
from streamtally.plans import alarms, devices, feeds, watches

START = dt.datetime(2024, 3, 4, 9, tzinfo=dt.timezone.utc)


def _part(time_col: str, seconds: int):
    """Parts of a replay, each so many seconds long."""
    return F.floor((F.unix_seconds(time_col) - int(START.timestamp())) / seconds)


def _at(second: float) -> dt.datetime:
    return START + dt.timedelta(seconds=second)


def _second(time: dt.datetime) -> float:
    return (time.astimezone(dt.timezone.utc) - START).total_seconds()


@pytest.mark.parametrize("query", [alarms.alarm_notifications, watches.feed_surges, feeds.feed_overlap, devices.device_sessions, devices.alert_context])
def test_empty_tables_give_no_rows(spark, small_dir, scratch, query):
    for name in ("socket_lines", "alarm_lines", "kafka_records"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert query(spark, scratch).isEmpty()


def test_sessions_end_after_a_longer_pause_only(spark):
    rows = [("a", 0, "x"), ("a", 900, "y"), ("a", 1800.000001, "x"), ("a", 1801, "x"), ("b", 5, "x"), ("b", 5, "z"), ("a", -899, "x")]
    table = spark.createDataFrame([(k, _at(t), x) for k, t, x in rows], "key string, at timestamp, kind string")
    got = {(r.key, _second(r.session_start), _second(r.session_end), r.records, "".join(sorted(r.kinds))) for r in key_sessions(table, "key", "at", 900, "kind").collect()}
    assert got == {("a", -899, 900, 3, "xy"), ("a", 1800.000001, 1801, 2, "x"), ("b", 5, 5, 2, "xz")}


@pytest.mark.parametrize("block_s", [1, 10, 10_000])
def test_latest_known_row_however_old(spark, block_s):
    """Ties go to the greatest value, a row of the same time counts, and blocks change nothing."""
    asked = spark.createDataFrame([(n, k, _at(t)) for n, k, t in [(1, "a", 5), (2, "a", 4), (3, "a", 500), (4, "b", 9), (5, "a", 5)]], "n long, key string, at timestamp")
    known = spark.createDataFrame([(k, _at(t), v) for k, t, v in [("a", 5, "p"), ("a", 5, "q"), ("a", 6, "c"), ("b", 10, "late"), ("c", 0, "")]], "key string, at timestamp, v string")
    found = join_latest(asked, known, "key", "at", F.struct("at", "v"), "last", block_s)
    assert {(r.n, r.last and r.last.v) for r in found.collect()} == {(1, "q"), (2, None), (3, "c"), (4, None), (5, "q")}


def test_feeds_are_compared_by_who_was_first(spark):
    rows = [("a", "x", 1), ("a", "x", 9), ("b", "x", 2), ("b", "y", 3), ("a", "y", 4), ("c", "", 5), ("b", "", 6), ("a", "X", 7), ("d", "x ", 8)]
    lines = spark.createDataFrame(rows, "endpoint string, line string, n long")
    got = {tuple(r) for r in feeds.shared_texts(lines, "endpoint", "line", ("n",)).collect()}
    assert got == {("a", "b", 3, 3, 2, 1, 1), ("b", "c", 3, 1, 1, 0, 1)}
