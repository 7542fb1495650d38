"""Cases at the edge of a millisecond, a line or a state, with their results written out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamtally.functions import content_lines
from streamtally.operators import fold_state, join_intervals
from streamtally.operators.windows import window_ends


def test_interval_that_ends_within_a_millisecond(spark):
    rows = spark.createDataFrame([(1, datetime(2024, 1, 1, 10, 0, 0, 200)), (2, datetime(2024, 1, 1, 10, 0, 0, 500))], "id int, ts timestamp")
    spans = spark.createDataFrame([(None, datetime(2024, 1, 1, 10, 0, 0, 500))], "a timestamp, b timestamp")
    assert [r.id for r in join_intervals(rows, "ts", spans, "a", "b").collect()] == [1]


def test_last_line_of_one_separator_character(spark):
    row = spark.createDataFrame([("x\n\u0085",)], "t string").select(content_lines("t").alias("lines")).first()
    assert row.lines == ["x", "\u0085"]


def test_window_shorter_than_the_slide(spark):
    ends = spark.createDataFrame([(5,), (12,), (20,)], "b long").select("b", window_ends("b", 5, 10, 0).alias("e"))
    assert {r.b: r.e or [] for r in ends.collect()} == {5: [], 12: [], 20: [20]}


def test_dropped_key_starts_again_with_new_input(spark):
    def drop_at_third_call(key, values, state):
        calls = 0 if state is None else state[0]
        return None if calls == 2 else (calls + 1,)

    rows = spark.createDataFrame([("a", 10, 1), ("a", 60, 1)], "k string, batch_ms long, value long")
    schema = StructType([StructField("calls", LongType())])
    found = fold_state(rows, ["k"], drop_at_third_call, schema, 10, F.lit(70))
    assert sorted((r.batch_ms, r.calls) for r in found.collect()) == [(10, 1), (20, 2), (60, 1), (70, 2)]
