"""Socket statistics: exact queries against DuckDB, approximate ones against exact counts."""

from __future__ import annotations

import unicodedata

import pytest
from oracle import assert_same_rows, duck

from streamtally.plans import socket_stats as ss

CASES = [
    (ss.top_words_per_tick, ss.TOP_WORDS_PER_TICK_SQL),
    (ss.top_words_overall, ss.TOP_WORDS_OVERALL_SQL),
    (ss.word_first_last_seen, ss.WORD_FIRST_LAST_SEEN_SQL),
    (ss.new_words_per_tick, ss.NEW_WORDS_PER_TICK_SQL),
    (ss.endpoint_batch_counts, ss.ENDPOINT_BATCH_COUNTS_SQL),
    (ss.line_shape_audit, ss.LINE_SHAPE_AUDIT_SQL),
    (ss.tick_activity_summary, ss.TICK_ACTIVITY_SUMMARY_SQL),
    (ss.all_sources_word_totals, ss.ALL_SOURCES_WORD_TOTALS_SQL),
    (ss.socket_downtime_lost_lines, ss.SOCKET_DOWNTIME_LOST_LINES_SQL),
    (ss.socket_job_ticks, ss.SOCKET_JOB_TICKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small_dir, query, sql):
    assert assert_same_rows(query(spark, small_dir), sql, duck(small_dir)) > 0


def test_trending_matches_sql(spark, mid_dir):
    """Trending needs 20 tokens in a window, so it is checked on the larger tables."""
    assert assert_same_rows(ss.trending_words(spark, mid_dir), ss.TRENDING_WORDS_SQL, duck(mid_dir)) > 0


def _exact(con, sql):
    return dict(con.execute(sql).fetchall())


def test_distinct_per_tick_within_bound(spark, mid_dir):
    con = duck(mid_dir)
    exact = _exact(con, ss.SOCKET_DELTA_SQL + """,
        lines AS (SELECT DISTINCT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms FROM socket_lines)
        SELECT l.batch_ms, count(d.word) FROM lines l LEFT JOIN delta d USING (batch_ms) GROUP BY 1""")
    got = dict(ss.approx_distinct_words_per_tick(spark, mid_dir).collect())
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.1 * n, (b, got[b], n)


def test_distinct_per_window_within_bound(spark, mid_dir):
    con = duck(mid_dir)
    exact = _exact(con, ss.SOCKET_DELTA_SQL + """,
        lines AS (SELECT DISTINCT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms FROM socket_lines),
        slides AS (SELECT DISTINCT 1709542795000 + n * 10000 AS t FROM lines,
                   LATERAL (SELECT unnest(generate_series((batch_ms - 1709542795000) // 10000,
                                                          (batch_ms - 1709542795000 + 19999) // 10000)) AS n)
                   WHERE n >= 1)
        SELECT s.t, count(DISTINCT d.word) FROM slides s
        JOIN lines l ON l.batch_ms > s.t - 20000 AND l.batch_ms <= s.t
        LEFT JOIN delta d ON d.batch_ms = l.batch_ms GROUP BY 1""")
    got = dict(ss.approx_distinct_words_per_window(spark, mid_dir).collect())
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.1 * n, (t, got[t], n)


def test_heavy_hitters_bounds(spark, mid_dir):
    con = duck(mid_dir)
    exact = _exact(con, ss.SOCKET_DELTA_SQL + "SELECT word, sum(cnt) FROM delta GROUP BY word")
    n = sum(exact.values())
    got = dict(ss.approx_heavy_hitters(spark, mid_dir).collect())
    must = {w for w, c in exact.items() if c >= 0.01 * n}
    assert must and must <= set(got)
    for w, est in got.items():
        assert exact[w] >= 0.005 * n
        assert abs(est - exact[w]) <= 0.1 * exact[w]


def test_line_length_quantiles_rank_bounds(spark, mid_dir):
    import numpy as np

    con = duck(mid_dir)
    lengths = {}
    for ep, arr in con.execute("SELECT endpoint, list(length(line)) FROM socket_lines GROUP BY 1").fetchall():
        lengths[ep] = np.array(arr)
    rows = ss.approx_line_length_quantiles(spark, mid_dir).collect()
    assert {r.endpoint for r in rows} == set(lengths)
    for r in rows:
        a = lengths[r.endpoint]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (a <= v).mean() >= q - 0.01
            assert (a < v).mean() <= q + 0.01


def test_normalize_word_laws():
    # Made-up spellings of one word: case, full-width letters, decomposed accent, padding.
    assert ss.normalize_word("KALO") == ss.normalize_word("kalo") == ss.normalize_word("ｋａｌｏ")
    assert ss.normalize_word("café") == ss.normalize_word("café")
    assert ss.normalize_word(" kalo　") == "kalo"
    assert ss.normalize_word("​kalo") == "​kalo"


def test_normalized_totals_brute_force(spark, small_dir):
    """Totals equal a plain Python pass over every line of the table."""
    from collections import Counter

    con = duck(small_dir)
    want: Counter = Counter()
    for (line,) in con.execute("SELECT line FROM socket_lines").fetchall():
        stripped = line.rstrip(" ")
        pieces = [] if (line and not stripped) else stripped.split(" ")
        for p in pieces:
            w = unicodedata.normalize("NFKC", p).lower().strip(ss.UNICODE_WHITE_SPACE)
            if w:
                want[w] += 1
    got = {r.word: r.total for r in ss.normalized_word_totals(spark, small_dir).collect()}
    assert got == dict(want)
