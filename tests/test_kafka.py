"""Kafka record queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck

from streamtally.plans import kafka as k

CASES = [
    (k.kafka_batch_counts, k.KAFKA_BATCH_COUNTS_SQL),
    (k.kafka_topic_batch_counts, k.KAFKA_TOPIC_BATCH_COUNTS_SQL),
    (k.kafka_topic_merge, k.KAFKA_TOPIC_MERGE_SQL),
    (k.kafka_message_decode, k.KAFKA_MESSAGE_DECODE_SQL),
    (k.kafka_publish, k.KAFKA_PUBLISH_SQL),
    (k.kafka_dedup_word_totals, k.KAFKA_DEDUP_WORD_TOTALS_SQL),
    (k.kafka_duplicate_records, k.KAFKA_DUPLICATE_RECORDS_SQL),
    (k.kafka_payload_validation, k.KAFKA_PAYLOAD_VALIDATION_SQL),
    (k.kafka_offset_progress, k.KAFKA_OFFSET_PROGRESS_SQL),
    (k.kafka_late_records, k.KAFKA_LATE_RECORDS_SQL),
    (k.kafka_event_time_window_counts, k.KAFKA_EVENT_TIME_WINDOW_COUNTS_SQL),
    (k.kafka_restart_backlog, k.KAFKA_RESTART_BACKLOG_SQL),
    (k.kafka_word_count, k.KAFKA_WORD_COUNT_SQL),
    (k.kafka_topics_running_count, k.KAFKA_TOPICS_RUNNING_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small_dir, query, sql):
    assert assert_same_rows(query(spark, small_dir), sql, duck(small_dir)) > 0


def test_small_offset_blocks_match_sql(spark, small_dir):
    """The two-level look-back gives the same late records with tiny offset blocks."""
    from pyspark.sql import functions as F

    from streamtally.plans.common import distinct_records
    from streamtally.sources.tables import kafka_records

    recs = distinct_records(kafka_records(spark, small_dir).select("topic", "partition", "offset", "timestamp"))
    prev = k.latest_before(recs, ("topic", "partition"), "offset", "timestamp", "_prev", block=7)
    lateness_us = F.unix_micros(F.col("_prev")) - F.unix_micros(F.col("timestamp"))
    got = prev.where(lateness_us > 60_000_000).select(
        "topic", "partition", "offset", "timestamp", F.floor(lateness_us / 1000).cast("bigint")
    )
    assert assert_same_rows(got, k.KAFKA_LATE_RECORDS_SQL, duck(small_dir)) > 0


def test_quarantine_round_trip(spark, small_dir):
    """Every distinct record lands in exactly one table; usable text re-encodes to its bytes."""
    from pyspark.sql import functions as F

    from streamtally.sources.tables import kafka_records

    classified = k.classified_records(spark, small_dir)
    ok, bad = k.split_payloads(classified)
    assert ok.count() + bad.count() == classified.count()
    assert bad.where("status = 'ok'").count() == 0
    assert bad.where("status = 'bad_utf8'").count() > 0
    raw = kafka_records(spark, small_dir).select("topic", "partition", "offset", "value").distinct()
    joined = ok.join(raw, ["topic", "partition", "offset"])
    assert joined.count() == ok.count()
    assert joined.where(F.encode("line", "UTF-8") != F.col("value")).count() == 0
