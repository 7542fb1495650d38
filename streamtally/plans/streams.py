"""Streaming jobs run over the stored feeds: landing, upserts, resumable totals, event-time windows.

Each query replays a stored table as a Structured Streaming source, runs the
job to the end of its input with an ``availableNow`` trigger, and returns the
table the job wrote.  Checkpoints and outputs go to a new folder under the
session's shared folder (``spark.checkpoint.dir``), so executors on any node
can read them and a lost executor only reruns its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.text import decode_utf8
from streamtally.functions.time import batch_end
from streamtally.operators.tokenize import split_words
from streamtally.plans.common import DECODED_VALUE_SQL, SOCKET_BATCH_MS, distinct_records
from streamtally.plans.runs import counted_lines, runs_of
from streamtally.sources.tables import KAFKA_RECORDS, SOCKET_LINES, kafka_records, socket_lines
from streamtally.storage import read_stored, shared_folder
from streamtally.streaming.jobs import (
    EPOCH_COL,
    changed_rows_stream,
    land_lines,
    latest_per_key,
    latest_rows,
    run_to_end,
    totals_stream,
    watermarked_window_counts,
)
from streamtally.streaming.merge import MergedTable, merge_stream
from streamtally.streaming.replay import hours, replay
from streamtally.streaming.sources import folder_stream, table_stream

RESUMING_JOB = "sock_running"
RECORD_KEY = ("topic", "partition", "offset")
VALUE_KEY = ("topic", "partition", "key")
# Event-time windows and how far behind the latest record time a record may arrive.
EVENT_WINDOW = "1 minute"
WATERMARK_DELAY = "2 minutes"
OFFSET_BLOCKS = 256


def socket_lines_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, endpoint, arrival, line, batch_ms``: the feeds landed by a stream, exactly once."""
    folder = shared_folder(spark, "socket-lines-landing")
    stream = table_stream(spark, data_dir, SOCKET_LINES)
    run_to_end(land_lines(stream, f"{folder}/table", f"{folder}/checkpoint", SOCKET_BATCH_MS))
    schema = stream.withColumn("batch_ms", F.lit(0).cast("bigint")).schema
    return read_stored(spark, f"{folder}/table", schema).select("line_id", "endpoint", "arrival", "line", "batch_ms")


def decoded_records(records: DataFrame) -> DataFrame:
    """Records with key and value as text (invalid UTF-8 as U+FFFD) and the value's validity."""
    value = F.col("value")
    valid = F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(F.is_valid_utf8(value.cast("string")))
    return records.select(
        *RECORD_KEY,
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("line"),
        valid.alias("valid_utf8"),
        "timestamp",
        "timestampType",
    )


def kafka_records_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct Kafka record landed as text, merged by (topic, partition, offset)."""
    folder = shared_folder(spark, "kafka-records-landing")
    stream = decoded_records(table_stream(spark, data_dir, KAFKA_RECORDS))
    table = MergedTable(spark, f"{folder}/table", RECORD_KEY, distinct_records)
    run_to_end(merge_stream(stream, table, f"{folder}/checkpoint"))
    return table.rows(stream.schema)


def latest_values(records: DataFrame) -> DataFrame:
    """The record with the highest offset of each topic, partition and key."""
    rest = F.max_by(F.struct("timestamp", "value"), "offset").alias("latest")
    latest = records.groupBy(*VALUE_KEY).agg(F.max("offset").alias("offset"), rest)
    return latest.select(*VALUE_KEY, "offset", "latest.timestamp", "latest.value")


def kafka_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, key, offset, timestamp, line``: the present value of every Kafka key.

    A null value deletes its key.  The table keeps such records, so that an
    older one that is read later doesn't bring the key back.
    """
    folder = shared_folder(spark, "kafka-current-values")
    stream = table_stream(spark, data_dir, KAFKA_RECORDS).where("key is not null").select(*VALUE_KEY, "offset", "timestamp", "value")
    table = MergedTable(spark, f"{folder}/table", VALUE_KEY, latest_values)
    run_to_end(merge_stream(stream, table, f"{folder}/checkpoint"))
    held = table.rows(stream.schema).where("value is not null")
    return held.select(*VALUE_KEY, "offset", "timestamp", decode_utf8("value").alias("line"))


KAFKA_CURRENT_VALUES_SQL = f"""
SELECT topic, "partition", key, "offset", "timestamp", {DECODED_VALUE_SQL} AS line
FROM (SELECT DISTINCT * FROM kafka_records WHERE key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1 AND value IS NOT NULL
"""


def merged_word_totals(rows: DataFrame) -> DataFrame:
    """``word, total, first_batch_ms, last_batch_ms``: rows with these columns summed up by word."""
    return rows.groupBy("word").agg(
        F.sum("total").alias("total"),
        F.min("first_batch_ms").alias("first_batch_ms"),
        F.max("last_batch_ms").alias("last_batch_ms"),
    )


def word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, total, first_batch_ms, last_batch_ms``: a table of totals into which a stream merges its words."""
    folder = shared_folder(spark, "word-totals-upsert")
    lines = table_stream(spark, data_dir, SOCKET_LINES)
    tokens = split_words(lines.select(batch_end("arrival", SOCKET_BATCH_MS).alias("batch_ms"), "line"), keep=("batch_ms",))
    ones = tokens.select("word", F.lit(1).cast("bigint").alias("total"), F.col("batch_ms").alias("first_batch_ms"), F.col("batch_ms").alias("last_batch_ms"))
    table = MergedTable(spark, f"{folder}/table", ["word"], merged_word_totals)
    run_to_end(merge_stream(ones, table, f"{folder}/checkpoint"))
    return table.rows(ones.schema)


def resumable_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, total``: socket word totals of job sock_running, stopped after each run and
    resumed from one checkpoint.

    The lines each run received land in the job's input folder before the run
    starts; each run drains what is new and stops.  The totals live in the
    checkpointed state store, so every run continues from the last one.
    """
    folder = shared_folder(spark, "resumable-totals")
    runs = runs_of(spark, data_dir, RESUMING_JOB)
    lines = socket_lines(spark, data_dir).select("arrival", "line")
    run_ids = [r.run_id for r in runs.select("run_id").orderBy("started").toLocalIterator()]
    for run_id in run_ids:
        received = counted_lines(lines, runs.where(F.col("run_id") == run_id)).select("arrival", "line")
        received.write.mode("append").parquet(f"{folder}/input")
        stream = folder_stream(spark, f"{folder}/input", received)
        tokens = split_words(stream)
        run_to_end(totals_stream(tokens, ["word"], f"{folder}/table", f"{folder}/checkpoint"))
    return latest_per_key(spark, f"{folder}/table", ["word"]).select("word", F.col("total").cast("bigint"))


RESUMABLE_TOTALS_SQL = """
WITH runs AS (SELECT started, coalesce(stopped, TIMESTAMPTZ '2024-03-04 12:00:00+00') AS stopped
              FROM job_runs WHERE job = 'sock_running'),
lines AS (SELECT l.line FROM socket_lines l JOIN runs r ON l.arrival >= r.started AND l.arrival < r.stopped)
SELECT word, count(*)::BIGINT AS total
FROM (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM lines)
GROUP BY word
"""


def reading_hours(records: DataFrame, blocks: int = OFFSET_BLOCKS) -> DataFrame:
    """``records`` with the hour ``part`` in which they could be read, whatever time they carry.

    Offsets tell the order in which a partition got its records.  Each
    partition is cut into ``blocks`` stretches of offsets, and a stretch was
    there by the latest time of its records: times can lag, but not run ahead.
    """
    ends = records.groupBy("topic", "partition").agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    block = F.floor((F.col("offset") - F.col("_low")) * blocks / (F.col("_high") - F.col("_low") + 1))
    placed = records.join(ends, ["topic", "partition"]).withColumn("_block", block)
    times = placed.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_read"))
    return placed.join(times, ["topic", "partition", "_block"]).withColumn("part", hours("_read")).drop("_low", "_high", "_block", "_read")


def watermarked_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, window_start, word, cnt``: one-minute event-time counts without late records.

    The records are read hour by hour, in order of their offsets.  Those that
    are further behind the latest time of earlier hours than ``WATERMARK_DELAY`` are dropped.  Redelivered copies count again.
    Windows that are still open at the end are included.
    """
    folder = shared_folder(spark, "event-time-counts")
    records = reading_hours(kafka_records(spark, data_dir).select(*RECORD_KEY, "timestamp", "value"))

    def start(stream: DataFrame) -> StreamingQuery:
        lines = stream.select("topic", "timestamp", decode_utf8("value").alias("line"))
        tokens = split_words(lines, keep=("topic", "timestamp"))
        counts = watermarked_window_counts(tokens, "timestamp", WATERMARK_DELAY, EVENT_WINDOW, ["topic", "word"])
        return changed_rows_stream(counts, f"{folder}/table", f"{folder}/checkpoint")

    replay(records, F.col("part"), folder, start)
    schema = f"topic string, word string, window_start timestamp, cnt long, {EPOCH_COL} int"
    found = latest_rows(read_stored(spark, f"{folder}/table", schema), ["topic", "window_start", "word"])
    return found.select("topic", "window_start", "word", "cnt")


SOCKET_LINES_LANDING_SQL = """
SELECT line_id, endpoint, arrival, line, ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms FROM socket_lines
"""

KAFKA_RECORDS_LANDING_SQL = """
SELECT topic, "partition", "offset",
       coalesce(try(decode(key)), try(decode(key[1:octet_length(key) - 1])) || chr(65533)) AS key_text,
       coalesce(try(decode(value)), try(decode(value[1:octet_length(value) - 1])) || chr(65533),
                try(decode(value[1:octet_length(value) - 2])) || chr(65533)) AS line,
       CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) IS NOT NULL END AS valid_utf8,
       "timestamp", "timestampType"
FROM (SELECT DISTINCT * FROM kafka_records)
"""

WORD_TOTALS_UPSERT_SQL = """
WITH t AS (SELECT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms,
                  unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM socket_lines)
SELECT word, count(*)::BIGINT AS total, min(batch_ms) AS first_batch_ms, max(batch_ms) AS last_batch_ms
FROM t GROUP BY word
"""
