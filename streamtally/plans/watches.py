"""Streams that watch the feeds tick by tick: silent feeds, and words that come and go.

The stored lines are replayed in parts of an hour, and the streams resume from
their checkpoints for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.time import batch_end
from streamtally.operators.counts import batch_counts
from streamtally.operators.lives import key_lives
from streamtally.operators.tokenize import split_words
from streamtally.plans.common import SOCKET_BATCH_MS, tokens_sql
from streamtally.sources.tables import socket_lines
from streamtally.storage import read_stored, shared_folder
from streamtally.streaming.jobs import EPOCH_COL, write_epoch
from streamtally.streaming.keyed import ROCKSDB, silence_alerts
from streamtally.streaming.replay import hours, replay, replay_ticks, with_clock
from streamtally.streaming.ticks import TickJob, Ticks

SILENT_MS = 60_000
FORGET_MS = 600_000
MINUTE_MS = 60_000
SURGES = "endpoint string, minute_ms long, lines long, before long"
LIVES = "word string, first_batch_ms long, last_batch_ms long, total long, expired_ms long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def last_tick(lines: DataFrame) -> Column:
    """Scalar subquery: the end of the tick that holds the latest line, null without lines."""
    return lines.agg(F.max(batch_end("arrival", SOCKET_BATCH_MS))).scalar()


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``endpoint, last_batch_ms, alert_ms, back_ms, idle_ticks``: times without a line from a feed.

    The stream raises an alert when a feed has been silent for a minute, and
    tells later when the feed is back.  Feeds that stay silent have a null ``back_ms``.
    """
    lines = socket_lines(spark, data_dir).select("endpoint", "arrival")
    folder = shared_folder(spark, "feed-outages")

    def start(stream: DataFrame) -> StreamingQuery:
        alerts = silence_alerts(stream, "endpoint", "arrival", SOCKET_BATCH_MS, SILENT_MS).where("endpoint is not null")
        writer = alerts.writeStream.format("parquet").option("path", f"{folder}/alerts")
        return writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        replay(with_clock(lines, "arrival", SOCKET_BATCH_MS), hours("arrival"), folder, start)
    finally:
        spark.conf.set(STATE_STORE, before)
    alerts = read_stored(spark, f"{folder}/alerts", "endpoint string, last_batch_ms long, alert_ms long, back_ms long")
    outages = alerts.groupBy("endpoint", "last_batch_ms", "alert_ms").agg(F.max("back_ms").alias("back_ms"))
    silent_to = F.coalesce(F.col("back_ms") - SOCKET_BATCH_MS, last_tick(lines))
    return outages.withColumn("idle_ticks", F.floor((silent_to - F.col("last_batch_ms")) / SOCKET_BATCH_MS).cast("long"))


FEED_OUTAGES_SQL = """
WITH b AS (SELECT DISTINCT endpoint, ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS t FROM socket_lines),
n AS (SELECT *, lead(t) OVER (PARTITION BY endpoint ORDER BY t) AS back, (SELECT max(t) FROM b) AS latest FROM b)
SELECT endpoint, t AS last_batch_ms, t + 60000 AS alert_ms, back AS back_ms, (coalesce(back - 5000, latest) - t) // 5000 AS idle_ticks
FROM n WHERE coalesce(back - 5000, latest) - t >= 60000
"""


def forget_idle_words(folder: str, idle_ms: int = FORGET_MS) -> TickJob:
    """The tick job that totals words, and drops those idle for ``idle_ms`` from its state.

    ``<folder>/lives`` gets the words of each micro-batch's state, and those
    just dropped with the tick ``expired_ms`` that dropped them.
    """

    def act(counts: DataFrame, ticks: Ticks, state: DataFrame | None) -> DataFrame:
        spans = counts.groupBy("word", F.col("batch_ms").alias("first_batch_ms")).agg(F.sum("cnt").alias("total"))
        spans = spans.select("word", "first_batch_ms", F.col("first_batch_ms").alias("last_batch_ms"), "total")
        lives = key_lives(spans if state is None else spans.unionByName(state), ["word"], idle_ms)
        expires = F.col("last_batch_ms") + idle_ms
        lives = write_epoch(lives.withColumn("expired_ms", F.when(expires <= ticks.last, expires)), f"{folder}/lives", ticks.epoch)
        return lives.where("expired_ms is null").drop("expired_ms")

    return act


def word_counts(lines: DataFrame) -> DataFrame:
    """``batch_ms, word, cnt`` of lines that carry their tick."""
    return batch_counts(split_words(lines, keep=("batch_ms",)))


def expiring_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, first_batch_ms, last_batch_ms, total, expired_ms``: one row per life of a word.

    A word without a token for ten minutes is forgotten, and starts again from
    zero if it comes back.  Words that are still kept at the end have a null ``expired_ms``.
    """
    folder = shared_folder(spark, "expiring-totals")
    lines = socket_lines(spark, data_dir).select("arrival", "line")
    replay_ticks(lines, "arrival", SOCKET_BATCH_MS, word_counts, forget_idle_words(folder), folder)
    lives = read_stored(spark, f"{folder}/lives", f"{LIVES}, {EPOCH_COL} int")
    present = F.col(EPOCH_COL) == lives.agg(F.max(EPOCH_COL)).scalar()
    return lives.where(F.col("expired_ms").isNotNull() | present).drop(EPOCH_COL)


EXPIRING_WORD_TOTALS_SQL = f"""
WITH d AS (SELECT word, t, count(*) AS n FROM (SELECT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS t, {tokens_sql("line")} AS word
                                               FROM socket_lines) GROUP BY ALL),
f AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY word ORDER BY t) > 600000, true)::INT AS fresh FROM d),
l AS (SELECT *, sum(fresh) OVER (PARTITION BY word ORDER BY t) AS life FROM f),
latest AS (SELECT max(((epoch_us(arrival) // 1000) // 5000 + 1) * 5000) AS latest FROM socket_lines)
SELECT word, min(t) AS first_batch_ms, max(t) AS last_batch_ms, sum(n)::BIGINT AS total,
       CASE WHEN max(t) + 600000 <= (SELECT latest FROM latest) THEN max(t) + 600000 END AS expired_ms
FROM l GROUP BY word, life
"""


def find_surges(folder: str, minutes: int = 10, least: int = 10, factor: int = 3) -> TickJob:
    """The tick job that saves surges under ``<folder>/surges``: minutes with more than ``factor`` times the usual lines.

    Usual is a feed's mean of the ``minutes`` before.  The state is the feeds' counts of as many minutes, and
    a row without a feed for the minute in which the stream began.
    """
    span = minutes * MINUTE_MS

    def act(counts: DataFrame, ticks: Ticks, state: DataFrame | None) -> DataFrame:
        if state is None:
            state = counts.sparkSession.createDataFrame([(None, ticks.first, 0)], "endpoint string, batch_ms long, cnt long")
        known = state.unionByName(counts).groupBy("endpoint", "batch_ms").agg(F.sum("cnt").alias("cnt"))
        earlier = Window.partitionBy("endpoint").orderBy("batch_ms").rangeBetween(-span, -MINUTE_MS)
        judged = known.withColumn("before", F.coalesce(F.sum("cnt").over(earlier), F.lit(0)))
        began = state.where("endpoint is null").agg(F.min("batch_ms")).scalar()
        surge = (F.col("cnt") >= least) & (F.col("cnt") * minutes > F.col("before") * factor) & (F.col("batch_ms") >= began + span)
        found = judged.where(surge & (F.col("batch_ms") >= ticks.first)).orderBy("batch_ms", "endpoint")
        write_epoch(found.select("endpoint", F.col("batch_ms").alias("minute_ms"), F.col("cnt").alias("lines"), "before"), f"{folder}/surges", ticks.epoch)
        return known.where(F.col("endpoint").isNull() | (F.col("batch_ms") > ticks.last - span))

    return act


def feed_counts(lines: DataFrame) -> DataFrame:
    """``endpoint, batch_ms, cnt`` of lines that carry their tick."""
    return lines.where("endpoint is not null").groupBy("endpoint", "batch_ms").agg(F.count(F.lit(1)).alias("cnt"))


def feed_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``endpoint, minute_ms, lines, before``: minutes in which a feed sent far more than in the ten minutes before.

    Each minute is judged once, when it is over.  The first ten minutes of the stream are never surges.
    """
    folder = shared_folder(spark, "feed-surges")
    lines = socket_lines(spark, data_dir).select("endpoint", "arrival")
    replay_ticks(lines, "arrival", MINUTE_MS, feed_counts, find_surges(folder), folder)
    return read_stored(spark, f"{folder}/surges", f"{SURGES}, {EPOCH_COL} int").drop(EPOCH_COL)


FEED_SURGES_SQL = """
WITH c AS (SELECT endpoint, ((epoch_us(arrival) // 1000) // 60000 + 1) * 60000 AS m, count(*) AS n FROM socket_lines GROUP BY ALL),
b AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY endpoint ORDER BY m RANGE BETWEEN 600000 PRECEDING AND 60000 PRECEDING), 0) AS before FROM c)
SELECT endpoint, m AS minute_ms, n AS lines, before::BIGINT AS before FROM b
WHERE n >= 10 AND n * 10 > 3 * before AND m >= (SELECT min(m) FROM c) + 600000
"""
