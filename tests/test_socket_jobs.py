"""Socket jobs replayed run by run, against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck

from streamtally.plans import socket_jobs as sj

CASES = [
    (sj.batch_word_count, sj.BATCH_WORD_COUNT_SQL),
    (sj.running_word_count, sj.RUNNING_WORD_COUNT_SQL),
    (sj.changed_word_count, sj.CHANGED_WORD_COUNT_SQL),
    (sj.window_word_count, sj.WINDOW_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small_dir, query, sql):
    assert assert_same_rows(query(spark, small_dir), sql, duck(small_dir)) > 0


def test_downtime_ticks_absent(spark, small_dir):
    """No tick of the running job falls in the gap between its two runs (10:00:00-10:03:20)."""
    out = sj.running_word_count(spark, small_dir)
    gap = out.where("batch_ms > 1709546400000 AND batch_ms <= 1709546600000")
    assert gap.count() == 0
