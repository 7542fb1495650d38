"""State folds over the feeds with user functions: feed activity, word totals, streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamtally.functions.time import batch_end
from streamtally.operators.folds import TickValues
from streamtally.operators.folds import fold_state as fold
from streamtally.operators.folds import fold_state_keyed as fold_keyed
from streamtally.operators.tokenize import split_words
from streamtally.plans.common import (
    DECODED_VALUE_SQL,
    KAFKA_BATCH_MS,
    SOCKET_BATCH_MS,
    kafka_lines,
    tokens_sql,
)
from streamtally.sources.tables import kafka_records, socket_lines

MAIN_TOPIC = "tally.main"

FEED_STATE = StructType(
    [StructField("total_lines", LongType(), False), StructField("idle_ticks", LongType(), False)]
)


def feed_activity(key: tuple, counts: TickValues, state: tuple | None) -> tuple:
    """Line total and number of ticks since the feed last had lines."""
    total, idle = state if state is not None else (0, 0)
    if counts:
        return (total + sum(counts), 0)
    return (total, idle + 1)


def _socket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return socket_lines(spark, data_dir).select(
        "endpoint", batch_end("arrival", SOCKET_BATCH_MS).alias("batch_ms"), "line"
    )


def fold_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, endpoint, total_lines, idle_ticks``: feed activity folded at every 5 s tick."""
    lines = _socket_batches(spark, data_dir)
    end = lines.agg(F.max("batch_ms")).scalar()
    counts = lines.groupBy("endpoint", "batch_ms").agg(F.count(F.lit(1)).alias("value"))
    out = fold(counts, ["endpoint"], feed_activity, FEED_STATE, SOCKET_BATCH_MS, end)
    return out.select("batch_ms", "endpoint", "total_lines", "idle_ticks")


FOLD_STATE_SQL = """
WITH b AS (SELECT endpoint, ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms FROM socket_lines),
c AS (SELECT endpoint, batch_ms, count(*) AS n FROM b GROUP BY ALL),
ticks AS (SELECT unnest(generate_series(min(batch_ms), max(batch_ms), 5000)) AS t FROM b),
firsts AS (SELECT endpoint, min(batch_ms) AS f FROM c GROUP BY endpoint),
grid AS (SELECT t, endpoint FROM ticks JOIN firsts ON t >= f),
g AS (SELECT grid.t, grid.endpoint, c.n,
             max(CASE WHEN c.n IS NOT NULL THEN grid.t END) OVER (PARTITION BY grid.endpoint ORDER BY grid.t) AS last_active
      FROM grid LEFT JOIN c ON c.endpoint = grid.endpoint AND c.batch_ms = grid.t)
SELECT t AS batch_ms, endpoint,
       sum(coalesce(n, 0)) OVER (PARTITION BY endpoint ORDER BY t)::BIGINT AS total_lines,
       ((t - last_active) // 5000)::BIGINT AS idle_ticks
FROM g
"""

TOTAL_STATE = StructType([StructField("total", LongType(), False)])


def keyed_total(key: tuple, weights: TickValues, state: tuple | None) -> tuple:
    """The previous total (0 if none) plus the sum of the batch's weights.

    The weights are summed from their (value, multiplicity) pairs, so a word
    with millions of tokens in one batch costs one multiplication.
    """
    previous = state[0] if state is not None else 0
    if not weights:
        return (previous,)
    return (previous + sum(v * n for v, n in weights.items()),)


def fold_state_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, word, total``: running totals of tally.main words folded from unit weights."""
    records = kafka_records(spark, data_dir).where(F.col("topic") == MAIN_TOPIC)
    lines = kafka_lines(records, keep=("timestamp",)).select(
        batch_end("timestamp", KAFKA_BATCH_MS).alias("batch_ms"), "line"
    )
    end = lines.agg(F.max("batch_ms")).scalar()
    weights = split_words(lines, keep=("batch_ms",)).withColumn("value", F.lit(1).cast("bigint"))
    out = fold_keyed(weights, ["word"], keyed_total, TOTAL_STATE, KAFKA_BATCH_MS, end)
    return out.select("batch_ms", "word", "total")


FOLD_STATE_KEYED_SQL = f"""
WITH recs AS (SELECT ((epoch_us("timestamp") // 1000) // 10000 + 1) * 10000 AS batch_ms, {DECODED_VALUE_SQL} AS line
              FROM kafka_records WHERE topic = 'tally.main'),
delta AS (SELECT batch_ms, word, count(*) AS cnt FROM (SELECT batch_ms, {tokens_sql("line")} AS word FROM recs)
          GROUP BY ALL),
ticks AS (SELECT unnest(generate_series(min(batch_ms), max(batch_ms), 10000)) AS t FROM recs),
cum AS (SELECT batch_ms, word, sum(cnt) OVER (PARTITION BY word ORDER BY batch_ms) AS total FROM delta),
words AS (SELECT DISTINCT word FROM delta)
SELECT g.t AS batch_ms, g.word, c.total::BIGINT AS total
FROM (SELECT t, word FROM ticks, words) g ASOF JOIN cum c ON c.word = g.word AND g.t >= c.batch_ms
"""

STREAK_STATE = StructType(
    [
        StructField("total_tokens", LongType(), False),
        StructField("active_streak", LongType(), False),
        StructField("best_streak", LongType(), False),
    ]
)


def token_streaks(key: tuple, counts: TickValues, state: tuple | None) -> tuple:
    """Token total, current run of consecutive ticks with tokens, and the longest such run."""
    total, streak, best = state if state is not None else (0, 0, 0)
    if counts and sum(counts) > 0:
        streak += 1
        return (total + sum(counts), streak, max(best, streak))
    return (total, 0, best)


def custom_state_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, endpoint, total_tokens, active_streak, best_streak`` per feed at every 5 s tick.

    An example of a user-supplied fold: any function with the same shape as
    :func:`token_streaks` can be passed to the fold operator instead.
    """
    lines = _socket_batches(spark, data_dir)
    end = lines.agg(F.max("batch_ms")).scalar()
    counts = split_words(lines, keep=("endpoint", "batch_ms")).groupBy("endpoint", "batch_ms").agg(
        F.count(F.lit(1)).alias("value")
    )
    out = fold(counts, ["endpoint"], token_streaks, STREAK_STATE, SOCKET_BATCH_MS, end)
    return out.select("batch_ms", "endpoint", "total_tokens", "active_streak", "best_streak")
