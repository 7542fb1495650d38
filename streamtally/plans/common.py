"""Building blocks shared by the named queries over the feeds' tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.functions.time import batch_end
from streamtally.operators.counts import batch_counts
from streamtally.operators.tokenize import split_words
from streamtally.sources.tables import stream_jobs

SOCKET_BATCH_MS = 5_000
KAFKA_BATCH_MS = 10_000
FILE_BATCH_MS = 30_000
WINDOW_MS = 20_000
SLIDE_MS = 10_000
# Slide ticks of the socket window reports: 09:00:05, 09:00:15, ... on 2024-03-04 UTC.
SOCKET_SLIDE_ORIGIN_MS = 1_709_542_795_000
# Instant the run log calls "now": 2024-03-04 12:00:00 UTC; a null stop means still running.
LOG_END_MS = 1_709_553_600_000


def labelled_tokens(
    lines: DataFrame,
    time_col: str,
    interval_ms: int,
    keep: Sequence[str] = (),
    line_col: str = "line",
) -> DataFrame:
    """``batch_ms, *keep, word``: one row per token, labelled with its batch end."""
    labelled = lines.select(
        batch_end(time_col, interval_ms).alias("batch_ms"), *[F.col(k) for k in keep], F.col(line_col)
    )
    return split_words(labelled, line_col, keep=("batch_ms", *keep))


def socket_tokens(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tokens of socket lines labelled with their 5 s batch."""
    return labelled_tokens(lines, "arrival", SOCKET_BATCH_MS, keep)


def socket_delta(lines: DataFrame) -> DataFrame:
    """``batch_ms, word, cnt`` per 5 s batch of socket lines."""
    return batch_counts(socket_tokens(lines))


def last_batch(lines: DataFrame, time_col: str, interval_ms: int) -> Column:
    """Scalar subquery: label of the latest batch holding any row."""
    return lines.agg(F.max(batch_end(time_col, interval_ms))).scalar()


def kafka_lines(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Kafka records with the value decoded to ``line`` (null for tombstones)."""
    return records.select(*[F.col(k) for k in keep], decode_utf8("value").alias("line"))


def output_prefix(spark: SparkSession, data_dir: str, job: str, folder: str) -> str:
    """Where a job saves its batches: the job table's ``output_prefix``, placed under ``folder``."""
    setting = stream_jobs(spark, data_dir).where(F.col("job") == job).select("output_prefix").first()
    return f"{folder}/{(setting and setting.output_prefix or job).lstrip('/')}"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical rows."""
    return records.dropDuplicates(["topic", "partition", "offset"])


# DuckDB: ``value`` bytes decoded as UTF-8 with an invalid tail of one or two
# bytes replaced by one U+FFFD, as Spark's ``make_valid_utf8`` does for the
# payloads in the tables (a lone Latin-1 byte, a cut multi-byte sequence, 0xFF).
DECODED_VALUE_SQL = (
    "coalesce(try(decode(value)), "
    "try(decode(value[1:octet_length(value) - 1])) || chr(65533), "
    "try(decode(value[1:octet_length(value) - 2])) || chr(65533))"
)


def tokens_sql(line: str) -> str:
    """DuckDB: unnest the Java-split tokens of ``line`` (a null line gives none)."""
    return (
        f"unnest(CASE WHEN {line} <> '' AND rtrim({line}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({line}, ' '), ' ') END)"
    )


def token_count_sql(line: str) -> str:
    """DuckDB: number of Java-split tokens of ``line``; 0 for a null line."""
    return (
        f"coalesce(CASE WHEN {line} <> '' AND rtrim({line}, ' ') = '' THEN 0 "
        f"ELSE len(string_split(rtrim({line}, ' '), ' ')) END, 0)"
    )
