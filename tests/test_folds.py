"""State folds with user functions, against DuckDB and against running totals."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck

from streamtally.plans import folds as fo


@pytest.mark.parametrize(
    "query,sql", [(fo.fold_state, fo.FOLD_STATE_SQL), (fo.fold_state_keyed, fo.FOLD_STATE_KEYED_SQL)],
    ids=["fold_state", "fold_state_keyed"],
)
def test_matches_sql(spark, small_dir, query, sql):
    assert assert_same_rows(query(spark, small_dir), sql, duck(small_dir)) > 0


def test_dropping_fold_ends_key(spark):
    """A fold that returns None removes the key from that tick on; idle ticks still call it."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StructField, StructType

    from streamtally.operators.folds import fold_state

    calls = StructType([StructField("calls", LongType(), False)])

    def stop_after_three(key, values, state):
        n = (state[0] if state else 0) + 1
        return None if n > 3 else (n,)

    df = spark.createDataFrame([("a", 10, 1), ("b", 30, 1)], "k string, batch_ms long, value long")
    out = fold_state(df, ["k"], stop_after_three, calls, 10, F.lit(100)).orderBy("k", "batch_ms").collect()
    assert [(r.k, r.batch_ms, r.calls) for r in out] == [
        ("a", 10, 1), ("a", 20, 2), ("a", 30, 3), ("b", 30, 1), ("b", 40, 2), ("b", 50, 3),
    ]


def test_streak_fold_laws(spark, small_dir):
    rows = fo.custom_state_fold(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert 0 <= r.active_streak <= r.best_streak


def test_tick_values_behave_as_a_list():
    from streamtally.operators.folds import TickValues

    v = TickValues([("x", 2), ("y", 1), ("z", 3)])
    assert len(v) == 6
    assert list(v) == ["x", "x", "y", "z", "z", "z"]
    assert v[0] == "x" and v[2] == "y" and v[-1] == "z" and v[-4] == "y"
    assert v[1:4] == ["x", "y", "z"]
    assert v.items() == [("x", 2), ("y", 1), ("z", 3)]
    assert not TickValues() and len(TickValues()) == 0
    with pytest.raises(IndexError):
        v[6]


def test_fold_sees_every_record_of_a_hot_key(spark):
    """Repeated values reach the fold with their multiplicity, none dropped or merged away."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StructField, StructType

    from streamtally.operators.folds import fold_state

    seen = StructType(
        [
            StructField("records", LongType(), False),
            StructField("weight", LongType(), False),
            StructField("distinct", LongType(), False),
        ]
    )

    def look(key, values, state):
        return (len(values), sum(values), len(values.items()))

    rows = [("hot", 10, 1)] * 5000 + [("hot", 10, 7), ("hot", 10, 7), ("cold", 10, 2), ("hot", 20, 3)]
    df = spark.createDataFrame(rows, "k string, batch_ms long, value long").repartition(4)
    out = fold_state(df, ["k"], look, seen, 10, F.lit(30)).orderBy("k", "batch_ms").collect()
    assert [(r.k, r.batch_ms, r.records, r.weight, r.distinct) for r in out] == [
        ("cold", 10, 1, 2, 1), ("cold", 20, 0, 0, 0), ("cold", 30, 0, 0, 0),
        ("hot", 10, 5002, 5014, 2), ("hot", 20, 1, 3, 1), ("hot", 30, 0, 0, 0),
    ]
