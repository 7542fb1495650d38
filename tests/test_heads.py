"""The first k keys of a growing key set, against a brute-force replay of every tick."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from streamtally.operators.heads import head_spans
from streamtally.operators.totals import fill_forward


def brute_force(firsts: dict[str, int], k: int, origin: int, end: int, step: int) -> set[tuple[int, str]]:
    out = set()
    for t in range(origin, end + 1, step):
        seen = sorted(w for w, f in firsts.items() if f <= t)
        out.update((t, w) for w in seen[:k])
    return out


@pytest.mark.parametrize("block_ticks", [1, 3, 1024])
@pytest.mark.parametrize("seed", [0, 1])
def test_head_matches_brute_force(spark, block_ticks, seed):
    rng = random.Random(seed)
    step, origin, end, k = 10, 100, 400, 4
    # Odd keys on purpose: the empty string, non-ASCII, prefixes of other keys.
    alphabet = ["", "a", "ab", "b", "é", "z", "Z", "ä", "日本", "aa", " "]
    words = alphabet + [f"w{i:02d}" for i in range(30)]
    firsts = {w: origin + step * rng.randrange(0, (end - origin) // step + 1) for w in words}
    df = spark.createDataFrame(list(firsts.items()), "word string, first_ms long")
    spans = head_spans(df, "word", "first_ms", k, step, F.lit(origin), F.lit(end), block_ticks=block_ticks)
    got = {(r.batch_ms, r.word) for r in fill_forward(spans, "_from", "_until", step, "batch_ms").collect()}
    assert got == brute_force(firsts, k, origin, end, step)


def test_head_with_idle_blocks_and_late_small_keys(spark):
    """Blocks with no new key carry the head; a late small key pushes the largest one out."""
    step = 5
    firsts = {"m": 0, "n": 0, "o": 5, "b": 60, "a": 95}
    df = spark.createDataFrame(list(firsts.items()), "word string, first_ms long")
    spans = head_spans(df, "word", "first_ms", 2, step, F.lit(0), F.lit(100), block_ticks=2)
    got = {(r.batch_ms, r.word) for r in fill_forward(spans, "_from", "_until", step, "batch_ms").collect()}
    assert got == brute_force(firsts, 2, 0, 100, step)
