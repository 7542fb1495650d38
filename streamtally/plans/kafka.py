"""Queries over Kafka records in the Kafka source's own schema.

Values are payload bytes, decoded as UTF-8 with each invalid sequence
replaced by U+FFFD; a null value is a tombstone and gives no tokens.
(topic, partition, offset) names a record, and redelivered copies are
identical rows, so queries that need each record once drop duplicates on that
triple.  The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, java_split
from streamtally.functions.time import batch_end
from streamtally.operators.counts import batch_counts
from streamtally.operators.tokenize import split_words
from streamtally.operators.totals import running_totals
from streamtally.plans.common import (
    DECODED_VALUE_SQL,
    KAFKA_BATCH_MS,
    distinct_records,
    kafka_lines,
    labelled_tokens,
    output_prefix,
    token_count_sql,
    tokens_sql,
)
from streamtally.plans.runs import placed_records, run_ticks, runs_of
from streamtally.sinks.reports import count_report
from streamtally.sinks.text import batch_folder_lines, read_batch_folders, write_batch_folders
from streamtally.sources.tables import KAFKA_RECORDS, kafka_records, stream_jobs
from streamtally.storage import Staging, shared_folder
from streamtally.streaming.jobs import kept_counts
from streamtally.streaming.sources import table_stream

MAIN_TOPIC = "tally.main"
COUNTS_TOPIC = "tally.counts"
RUNNING_JOB = "kafka_running"
MULTI_JOB = "kafka_multi"
# Offsets per block when looking back along a partition; blocks keep the
# ordered scan of one partition from landing in a single task.
OFFSET_BLOCK = 1 << 16


def subscribed_topics(jobs: DataFrame, job: str) -> DataFrame:
    """``topic``: a job's comma-separated topic list, items trimmed of spaces, empty items dropped."""
    items = jobs.where(F.col("job") == job).select(F.explode(F.split("topics", ",", -1)).alias("t"))
    return items.select(F.trim("t").alias("topic")).where(F.col("topic") != "").distinct()


def records_of_job(records: DataFrame, data_dir: str, job: str) -> DataFrame:
    """The records of the topics a job subscribes to, copies kept."""
    topics = subscribed_topics(stream_jobs(records.sparkSession, data_dir), job)
    return records.join(topics, "topic", "left_semi")


def token_count(line: Column) -> Column:
    """Number of Java-split tokens of ``line``; 0 for a null line."""
    return F.coalesce(F.size(java_split(line)), F.lit(0))


def kafka_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, word, cnt``: word counts per 10 s batch over all topics, copies included."""
    lines = kafka_lines(kafka_records(spark, data_dir), keep=("timestamp",))
    return batch_counts(labelled_tokens(lines, "timestamp", KAFKA_BATCH_MS))


KAFKA_BATCH_COUNTS_SQL = f"""
SELECT batch_ms, word, count(*)::BIGINT AS cnt FROM (
  SELECT ((epoch_us("timestamp") // 1000) // 10000 + 1) * 10000 AS batch_ms, {tokens_sql("line")} AS word
  FROM (SELECT "timestamp", {DECODED_VALUE_SQL} AS line FROM kafka_records))
GROUP BY ALL
"""


def kafka_topic_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, batch_ms, records, value_bytes, tombstones, tokens`` per topic and 10 s batch."""
    records = kafka_records(spark, data_dir).select("topic", "timestamp", "value")
    per_row = records.select(
        "topic",
        batch_end("timestamp", KAFKA_BATCH_MS).alias("batch_ms"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("nbytes"),
        F.col("value").isNull().cast("int").alias("tomb"),
        token_count(decode_utf8("value")).alias("ntok"),
    )
    return per_row.groupBy("topic", "batch_ms").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("nbytes").cast("bigint").alias("value_bytes"),
        F.sum("tomb").cast("bigint").alias("tombstones"),
        F.sum("ntok").cast("bigint").alias("tokens"),
    )


KAFKA_TOPIC_BATCH_COUNTS_SQL = f"""
SELECT topic, ((epoch_us("timestamp") // 1000) // 10000 + 1) * 10000 AS batch_ms, count(*)::BIGINT AS records,
       sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones,
       sum({token_count_sql("line")})::BIGINT AS tokens
FROM (SELECT *, {DECODED_VALUE_SQL} AS line FROM kafka_records)
GROUP BY ALL
"""


def kafka_topic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, timestamp, line``: records of job kafka_multi's topics, merged."""
    return kafka_lines(records_of_job(kafka_records(spark, data_dir), data_dir, MULTI_JOB))


KAFKA_TOPIC_MERGE_SQL = f"""
WITH topics AS (SELECT DISTINCT trim(t) AS topic
                FROM (SELECT unnest(string_split(topics, ',')) AS t FROM stream_jobs WHERE job = 'kafka_multi')
                WHERE trim(t) <> '')
SELECT topic, "partition", "offset", "timestamp", {DECODED_VALUE_SQL} AS line
FROM kafka_records WHERE topic IN (SELECT topic FROM topics)
"""


def kafka_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, line``: every payload decoded to text, nothing aggregated."""
    return kafka_lines(kafka_records(spark, data_dir), keep=("topic", "partition", "offset"))


KAFKA_MESSAGE_DECODE_SQL = f"""
SELECT topic, "partition", "offset", {DECODED_VALUE_SQL} AS line FROM kafka_records
"""


def publish_messages(counts: DataFrame, topic: str) -> DataFrame:
    """``topic, key, value``: one unkeyed message ``(word,cnt)`` per counted row."""
    return counts.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.format_string("(%s,%d)", F.col("word"), F.col("cnt")).alias("value"),
    )


def kafka_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages ``(word,cnt)`` of tally.main's per-batch counts, addressed to topic tally.counts."""
    records = kafka_records(spark, data_dir).where(F.col("topic") == MAIN_TOPIC)
    tokens = labelled_tokens(kafka_lines(records, keep=("timestamp",)), "timestamp", KAFKA_BATCH_MS)
    return publish_messages(batch_counts(tokens), COUNTS_TOPIC)


KAFKA_PUBLISH_SQL = f"""
SELECT 'tally.counts' AS topic, NULL::BLOB AS key, '(' || word || ',' || count(*) || ')' AS value
FROM (SELECT ((epoch_us("timestamp") // 1000) // 10000 + 1) * 10000 AS batch_ms, {tokens_sql("line")} AS word
      FROM (SELECT "timestamp", {DECODED_VALUE_SQL} AS line FROM kafka_records WHERE topic = 'tally.main'))
GROUP BY batch_ms, word
"""


def kafka_dedup_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, word, total``: per-topic word totals counting each record once."""
    records = distinct_records(kafka_records(spark, data_dir).select("topic", "partition", "offset", "value"))
    tokens = split_words(kafka_lines(records, keep=("topic",)), keep=("topic",))
    return tokens.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("total"))


KAFKA_DEDUP_WORD_TOTALS_SQL = f"""
SELECT topic, word, count(*)::BIGINT AS total FROM (
  SELECT topic, {tokens_sql("line")} AS word
  FROM (SELECT topic, {DECODED_VALUE_SQL} AS line
        FROM (SELECT DISTINCT topic, "partition", "offset", value FROM kafka_records)))
GROUP BY ALL
"""


def kafka_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, copies``: records delivered more than once."""
    keys = kafka_records(spark, data_dir).select("topic", "partition", "offset")
    return keys.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


KAFKA_DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM kafka_records
GROUP BY ALL HAVING count(*) > 1
"""


def payload_status(value: str = "value") -> Column:
    """'tombstone' for a null value, 'bad_utf8' for invalid UTF-8, else 'ok' (empty is ok)."""
    v = F.col(value)
    return (
        F.when(v.isNull(), F.lit("tombstone"))
        .when(~F.is_valid_utf8(v.cast("string")), F.lit("bad_utf8"))
        .otherwise(F.lit("ok"))
    )


def classified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with their payload ``status`` and the raw columns."""
    records = distinct_records(kafka_records(spark, data_dir))
    return records.withColumn("status", payload_status())


def kafka_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, status``: each distinct record's payload classified.

    Usable records are written as text to the table ``ok``, the others, raw,
    to the table ``quarantine`` of a new shared folder; the rows returned are
    those of the two tables.
    """
    stage = Staging(spark, "payloads")
    ok, bad = split_payloads(classified_records(spark, data_dir))
    columns = ["topic", "partition", "offset", "status"]
    ok = stage.save(ok, "ok").withColumn("status", F.lit("ok")).select(columns)
    return ok.unionByName(stage.save(bad, "quarantine").select(columns))


def split_payloads(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable records with their text as ``line``, and the others as they came, with their ``status``."""
    ok = classified.where(F.col("status") == "ok").select(
        "topic", "partition", "offset", "timestamp", decode_utf8("value").alias("line")
    )
    bad = classified.where(F.col("status") != "ok").select(
        "topic", "partition", "offset", "timestamp", "timestampType", "key", "value", "status"
    )
    return ok, bad


KAFKA_PAYLOAD_VALIDATION_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'tombstone' WHEN try(decode(value)) IS NULL THEN 'bad_utf8' ELSE 'ok' END AS status
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM kafka_records)
"""


def kafka_offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, min_offset, max_offset, records, copies, missing`` per partition.

    Rows are first counted per offset, so the distinct count needs no second
    pass over the records.
    """
    per_offset = (
        kafka_records(spark, data_dir)
        .groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("rows").alias("_rows"),
    )
    return agg.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "records",
        (F.col("_rows") - F.col("records")).alias("copies"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
    )


KAFKA_OFFSET_PROGRESS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS copies,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM kafka_records GROUP BY ALL
"""


def latest_before(
    records: DataFrame,
    part: tuple[str, ...],
    order_col: str,
    value_col: str,
    out_col: str,
    block: int = OFFSET_BLOCK,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows of the same ``part`` with a smaller ``order_col``.

    A partition of a busy topic can hold a large share of all rows, so the
    running maximum is taken in two levels: per block of ``block`` order
    values (a small table, scanned in order per partition), and within each
    block.  Both levels are window frames over bounded groups.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("bigint")
    rows = records.withColumn("_blk", blk)
    per_block = rows.groupBy(*part, "_blk").agg(F.max(value_col).alias("_bmax"))
    before = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select(*part, "_blk", F.max("_bmax").over(before).alias("_prior"))
    joined = rows.join(prior, [*part, "_blk"])
    inside = Window.partitionBy(*part, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    in_block = F.max(value_col).over(inside)
    latest = F.greatest(F.col("_prior"), in_block)
    return joined.withColumn(out_col, latest).drop("_blk", "_prior")


def kafka_late_records(spark: SparkSession, data_dir: str, lag_ms: int = 60_000) -> DataFrame:
    """``topic, partition, offset, timestamp, lateness_ms``: records timed more than
    ``lag_ms`` before the latest time among earlier offsets of their partition."""
    records = distinct_records(kafka_records(spark, data_dir).select("topic", "partition", "offset", "timestamp"))
    prev = latest_before(records, ("topic", "partition"), "offset", "timestamp", "_prev")
    lateness_us = F.unix_micros(F.col("_prev")) - F.unix_micros(F.col("timestamp"))
    return prev.where(lateness_us > lag_ms * 1000).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.floor(lateness_us / 1000).cast("bigint").alias("lateness_ms"),
    )


KAFKA_LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM kafka_records),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT topic, "partition", "offset", "timestamp",
       floor((epoch_us(prev) - epoch_us("timestamp")) / 1000)::BIGINT AS lateness_ms
FROM p WHERE epoch_us(prev) - epoch_us("timestamp") > 60000000
"""


def kafka_event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, window_start, word, cnt``: one-minute windows of record time, late records included."""
    records = distinct_records(
        kafka_records(spark, data_dir).select("topic", "partition", "offset", "timestamp", "value")
    )
    lines = records.select(
        "topic", F.date_trunc("minute", "timestamp").alias("window_start"), decode_utf8("value").alias("line")
    )
    tokens = split_words(lines, keep=("topic", "window_start"))
    return tokens.groupBy("topic", "window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))


KAFKA_EVENT_TIME_WINDOW_COUNTS_SQL = f"""
SELECT topic, window_start, word, count(*)::BIGINT AS cnt FROM (
  SELECT topic, date_trunc('minute', "timestamp") AS window_start, {tokens_sql("line")} AS word
  FROM (SELECT topic, "timestamp", {DECODED_VALUE_SQL} AS line
        FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM kafka_records)))
GROUP BY ALL
"""


def _placed_lines(records: DataFrame, data_dir: str, job: str) -> DataFrame:
    runs = runs_of(records.sparkSession, data_dir, job)
    records = records_of_job(records, data_dir, job).select("timestamp", "value")
    placed = placed_records(records, runs, "timestamp", KAFKA_BATCH_MS)
    return placed.select(
        "run_id", "in_run", "first_batch_ms", "last_batch_ms", "batch_ms", decode_utf8("value").alias("line")
    )


def kafka_restart_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run_id, first_batch_ms, records, tokens``: records of job kafka_running that piled
    up while it was down and land in the first batch of the next run (zero rows too)."""
    backlog = (
        _placed_lines(kafka_records(spark, data_dir), data_dir, RUNNING_JOB)
        .where(~F.col("in_run"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(token_count(F.col("line"))).cast("bigint").alias("tokens"))
    )
    runs = runs_of(spark, data_dir, RUNNING_JOB).select(
        "run_id", batch_end("started", KAFKA_BATCH_MS).alias("first_batch_ms")
    )
    return runs.join(backlog, "run_id", "left").select(
        "run_id",
        "first_batch_ms",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
    )


_KAFKA_RUNS_SQL = f"""
runs AS (SELECT run_id, started, coalesce(stopped, TIMESTAMPTZ '2024-03-04 12:00:00+00') AS stopped
         FROM job_runs WHERE job = '{{job}}'),
r2 AS (SELECT *, lag(stopped) OVER (ORDER BY started) AS prev_stopped,
              ((epoch_us(started) // 1000) // 10000 + 1) * 10000 AS first_b, (epoch_us(stopped) // 1000) // 10000 * 10000 AS last_b
       FROM runs),
recs AS (SELECT "timestamp" AS ts, {DECODED_VALUE_SQL} AS line FROM kafka_records WHERE topic IN ({{topics}})),
placed AS (SELECT r.run_id, k.ts >= r.started AS in_run, r.first_b, r.last_b,
                  CASE WHEN k.ts >= r.started THEN ((epoch_us(k.ts) // 1000) // 10000 + 1) * 10000 ELSE r.first_b END AS batch_ms,
                  k.line
           FROM recs k JOIN r2 r ON k.ts < r.stopped AND (r.prev_stopped IS NULL OR k.ts >= r.prev_stopped)),
ticks AS (SELECT run_id, unnest(generate_series(first_b, last_b, 10000)) AS t FROM r2)
"""

KAFKA_RESTART_BACKLOG_SQL = (
    "WITH "
    + _KAFKA_RUNS_SQL.format(job=RUNNING_JOB, topics="'tally.main'")
    + f"""
SELECT r.run_id, r.first_b AS first_batch_ms, count(p.run_id)::BIGINT AS records,
       coalesce(sum({token_count_sql("p.line")}), 0)::BIGINT AS tokens
FROM r2 r LEFT JOIN placed p ON p.run_id = r.run_id AND NOT p.in_run
GROUP BY r.run_id, r.first_b
"""
)


def _job_totals(
    spark: SparkSession, data_dir: str, job: str, folder: str | None, totals: Callable[..., DataFrame], keys: tuple[str, ...] = ()
) -> DataFrame:
    """``batch_ms, word, total`` of the records that a job has read, counted by a checkpointed stream.

    ``totals`` makes them from the counts by batch, ``keys`` and word, and the
    ticks that fired; ``by_tick`` is as in :func:`running_totals`.  Each tick's
    totals are saved as gzipped text, since they repeat every word, and reported.
    """
    place = folder or shared_folder(spark, job)
    ticks = run_ticks(runs_of(spark, data_dir, job), KAFKA_BATCH_MS).select("batch_ms")

    def count(records: DataFrame) -> DataFrame:
        placed = _placed_lines(records, data_dir, job)
        return batch_counts(split_words(placed, keep=(*keys, "batch_ms")), keys=(*keys, "word"))

    def report(counts: DataFrame) -> DataFrame:
        return count_report(ticks, totals(counts, ticks), value_col="total")

    records = table_stream(spark, data_dir, KAFKA_RECORDS).select("topic", "timestamp", "value")
    counts = kept_counts(records, count, place, report, ends=folder is None)
    lines = batch_folder_lines(totals(counts, ticks, by_tick=True), value_col="total")
    write_batch_folders(lines, output_prefix(spark, data_dir, job, place), by_batch=True, packed=True)
    return totals(counts, ticks)


def kafka_word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``batch_ms, word, total``: running totals of job kafka_running at every 10 s tick.

    Each run starts from zero; records that arrived while the job was down
    land in the next run's first batch.  Checkpoint, counts and the saved
    ``(word,total)`` lines of each tick are in ``folder``, by default a new one.
    """

    def totals(counts: DataFrame, ticks: DataFrame, by_tick: bool = False) -> DataFrame:
        keys = ("run_id", "last_batch_ms", "word")
        found = running_totals(counts, KAFKA_BATCH_MS, F.col("last_batch_ms"), keys=keys, by_tick=by_tick)
        return found.select("batch_ms", "word", "total")

    return _job_totals(spark, data_dir, RUNNING_JOB, folder, totals, keys=("run_id", "last_batch_ms"))


KAFKA_WORD_COUNT_SQL = (
    "WITH "
    + _KAFKA_RUNS_SQL.format(job=RUNNING_JOB, topics="'tally.main'")
    + f""",
delta AS (SELECT run_id, batch_ms, word, count(*) AS cnt
          FROM (SELECT run_id, batch_ms, {tokens_sql("line")} AS word FROM placed) GROUP BY ALL),
cum AS (SELECT run_id, batch_ms, word, sum(cnt) OVER (PARTITION BY run_id, word ORDER BY batch_ms) AS total FROM delta),
words AS (SELECT DISTINCT run_id, word FROM delta),
grid AS (SELECT t.run_id, t.t, w.word FROM ticks t JOIN words w ON w.run_id = t.run_id)
SELECT g.t AS batch_ms, g.word, c.total::BIGINT AS total
FROM grid g ASOF JOIN cum c ON c.run_id = g.run_id AND c.word = g.word AND g.t >= c.batch_ms
"""
)


def kafka_saved_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, line``: the ``(word,total)`` lines that job kafka_running saved at each tick, read back.

    Only line feeds end lines, so a word that holds one spans several rows.
    """
    folder = shared_folder(spark, RUNNING_JOB)
    kafka_word_count(spark, data_dir, folder)
    return read_batch_folders(spark, output_prefix(spark, data_dir, RUNNING_JOB, folder)).select("batch_ms", "line")


KAFKA_SAVED_TOTALS_SQL = f"""
SELECT batch_ms, unnest(string_split('(' || word || ',' || total || ')', chr(10))) AS line FROM ({KAFKA_WORD_COUNT_SQL})
"""


def kafka_topics_running_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``batch_ms, word, total``: running totals of job kafka_multi over its topic list.

    Totals carry across runs (the job resumes from its checkpoint); records
    that arrived while it was down land in the next run's first batch.
    ``folder`` is used as in :func:`kafka_word_count`.
    """

    def totals(counts: DataFrame, ticks: DataFrame, by_tick: bool = False) -> DataFrame:
        return running_totals(counts, KAFKA_BATCH_MS, ticks.agg(F.max("batch_ms")).scalar(), ticks=ticks, by_tick=by_tick)

    return _job_totals(spark, data_dir, MULTI_JOB, folder, totals)


KAFKA_TOPICS_RUNNING_COUNT_SQL = (
    "WITH "
    + _KAFKA_RUNS_SQL.format(job=MULTI_JOB, topics="'tally.chat-en', 'tally.chat-mix', 'tally.quiet'")
    + f""",
delta AS (SELECT batch_ms, word, count(*) AS cnt
          FROM (SELECT batch_ms, {tokens_sql("line")} AS word FROM placed) GROUP BY ALL),
cum AS (SELECT batch_ms, word, sum(cnt) OVER (PARTITION BY word ORDER BY batch_ms) AS total FROM delta),
words AS (SELECT DISTINCT word FROM delta),
grid AS (SELECT t.t, w.word FROM ticks t, words w)
SELECT g.t AS batch_ms, g.word, c.total::BIGINT AS total
FROM grid g ASOF JOIN cum c ON c.word = g.word AND g.t >= c.batch_ms
"""
)
