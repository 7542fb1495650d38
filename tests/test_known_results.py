"""Small inputs with known results at every tick, for each way of counting.

Times are batch ends in epoch milliseconds, and each line arrives three seconds before its own.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamtally.operators.counts import batch_counts
from streamtally.operators.totals import GROUP_TICKS, changed_keys, flagged_totals, grouped_by_ticks, running_totals, total_spans
from streamtally.operators.windows import window_running_totals, window_sums
from streamtally.plans.common import labelled_tokens, socket_delta
from streamtally.sinks.reports import count_report


@pytest.fixture()
def lines(spark):
    def make(rows: dict[int, list[str]]):
        flat = [(ms - 3000, line) for ms, texts in rows.items() for line in texts]
        return spark.createDataFrame(flat, "ms long, line string").select(F.timestamp_millis("ms").alias("arrival"), "line")

    return make


def rows(df, *columns: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_batches_carry_nothing_over(spark, lines):
    delta = socket_delta(lines({1520407620000: ["b b b b a"], 1520407625000: ["c"]}))
    assert rows(delta, "batch_ms", "word", "cnt") == [(1520407620000, "a", 1), (1520407620000, "b", 4), (1520407625000, "c", 1)]
    ticks = spark.createDataFrame([(1520407620000,), (1520407625000,), (1520407630000,)], "batch_ms long")
    assert [r[1] for r in rows(count_report(ticks, delta), "batch_ms", "report")] == [
        "count time:1520407620000 ms,List((a,1), (b,4))",
        "count time:1520407625000 ms,List((c,1))",
        "count time:1520407630000 ms,List()",
    ]


def test_totals_repeat_on_idle_ticks(lines):
    delta = socket_delta(lines({1520406880000: ["a a a  b b b b"], 1520406885000: ["a c c"]}))
    got = rows(running_totals(delta, 5000, F.lit(1520406910000)), "batch_ms", "word", "total")
    later = [("", 1), ("a", 4), ("b", 4), ("c", 2)]
    want = [(1520406880000, w, n) for w, n in (("", 1), ("a", 3), ("b", 4))]
    assert got == want + [(t, w, n) for t in range(1520406885000, 1520406910001, 5000) for w, n in later]


def test_flags_reset_on_idle_ticks(lines):
    delta = socket_delta(lines({1520406645000: ["a a a a a a"], 1520406650000: ["b b b"]}))
    got = rows(flagged_totals(delta, 5000, F.lit(1520406660000)), "batch_ms", "word", "total", "is_updated")
    idle = [(t, w, n, False) for t in (1520406655000, 1520406660000) for w, n in (("a", 6), ("b", 3))]
    assert got == [(1520406645000, "a", 6, True), (1520406650000, "a", 6, False), (1520406650000, "b", 3, True), *idle]
    assert rows(changed_keys(delta), "batch_ms", "word", "total") == [(1520406645000, "a", 6), (1520406650000, "b", 3)]


def test_windows_count_each_word_twice(lines):
    delta = socket_delta(lines({1520407505000: ["a a"], 1520407515000: ["a b"], 1520407525000: ["b b"]}))
    sums = window_sums(delta, 20_000, 10_000, 1520407495000, weight_col="cnt")
    got = rows(window_running_totals(sums, 10_000, F.lit(1520407545000)), "batch_ms", "word", "total")
    totals = {1520407505000: {"a": 2}, 1520407515000: {"a": 5, "b": 1}, 1520407525000: {"a": 6, "b": 4}}
    totals |= dict.fromkeys((1520407535000, 1520407545000), {"a": 6, "b": 6})
    assert got == [(t, w, n) for t, words in totals.items() for w, n in words.items()]


def test_messages_are_totalled_every_ten_seconds(lines):
    messages = [f"test_{i}" for i in (1, 2, 3, 4, 1, 2, 3, 4, 5, 6, 7)] + ["asd", "ok"]
    delta = batch_counts(labelled_tokens(lines({1521168010000: messages}), "arrival", 10_000))
    got = rows(running_totals(delta, 10_000, F.lit(1521168020000)), "batch_ms", "word", "total")
    want = sorted([(f"test_{i}", 2 if i < 5 else 1) for i in range(1, 8)] + [("asd", 1), ("ok", 1)])
    assert got == [(t, w, n) for t in (1521168010000, 1521168020000) for w, n in want]


def test_rows_by_tick_are_made_behind_the_last_shuffle(spark):
    """Brought together by ticks, totals are the same, and the shuffle has a row per key and group of ticks, not per tick."""
    delta = spark.createDataFrame([(7000, "a", 2), (7000, "b", 1), (52_000, "a", 3), (5_002_000, "c", 1)], "batch_ms long, word string, cnt long")
    end = F.lit(5_002_000).cast("bigint")
    want = running_totals(delta, 5000, end, flag=True)
    got = running_totals(delta, 5000, end, flag=True, by_tick=True)
    assert got.count() == want.count() == 2001 and got.exceptAll(want).isEmpty()
    assert grouped_by_ticks(total_spans(delta, 5000, end), 5000).count() < 2001 / GROUP_TICKS + 5
