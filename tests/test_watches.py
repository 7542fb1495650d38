"""Streams that act tick by tick: results against DuckDB, and restarts in bad moments."""

from __future__ import annotations

import datetime as dt
import pathlib
import re
import time

import pytest
from pyspark.sql import functions as F
from streamtally.streaming.jobs import write_epoch

START = dt.datetime(2024, 3, 4, 9, tzinfo=dt.timezone.utc)


def _lines(spark, rows):
    """Made-up lines: seconds after nine, feed, text."""
    made = [(START + dt.timedelta(seconds=s), e, x) for s, e, x in rows]
    return spark.createDataFrame(made, "arrival timestamp, endpoint string, line string")


def test_shuffles_of_a_stored_micro_batch_are_removed(spark, scratch):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return set(re.findall(r"shuffle_\d+", blocks.getAllBlocks().mkString(" ")))

    before = shuffles()
    write_epoch(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), scratch, 0)
    ends = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < ends:
        time.sleep(0.1)
    assert not shuffles() - before
