"""Tick reports, per-batch text output and the changed-key feed of the socket feeds.

These are the outputs of the counting jobs as they appear to a reader: a
line per tick in the log ``streamtally.reports``, a folder of ``(word,n)``
lines per batch, and Kafka messages.  Each query computes every tick of the whole history in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.time import batch_end
from streamtally.operators.heads import head_spans
from streamtally.operators.totals import changed_keys, fill_forward
from streamtally.plans.common import SOCKET_BATCH_MS, socket_delta, tokens_sql
from streamtally.plans.socket_stats import tick_range
from streamtally.sinks.kafka import kafka_messages
from streamtally.sinks.reports import MAX_ITEMS, changes_report, count_report, follow_reports
from streamtally.sinks.text import batch_folder_lines, read_batch_folders, write_batch_folders
from streamtally.sources.tables import socket_lines
from streamtally.storage import Staging, shared_folder

CHANGES_TOPIC = "tally.changes"


def _socket_ticks(lines: DataFrame) -> DataFrame:
    labelled = lines.select(batch_end("arrival", SOCKET_BATCH_MS).alias("batch_ms"))
    return tick_range(labelled, SOCKET_BATCH_MS)


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, report``: each tick's word counts as ``count time:<ms> ms,List((w,n), ...)``."""
    lines = socket_lines(spark, data_dir).select("arrival", "line")
    delta = socket_delta(lines)
    reports = count_report(_socket_ticks(lines), delta)
    follow_reports(lambda: reports)
    return reports


_DELTA_SQL = f"""
WITH tokens AS (SELECT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms, {tokens_sql("line")} AS word
                FROM socket_lines),
delta AS (SELECT batch_ms, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY ALL),
ticks AS (SELECT unnest(generate_series(min(b), max(b), 5000)) AS t
          FROM (SELECT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS b FROM socket_lines))
"""

BATCH_REPORT_SQL = _DELTA_SQL + """,
r AS (SELECT batch_ms, word, cnt, row_number() OVER (PARTITION BY batch_ms ORDER BY word) AS rn,
             count(*) OVER (PARTITION BY batch_ms) AS n FROM delta),
l AS (SELECT batch_ms, string_agg('(' || word || ',' || cnt || ')', ', ' ORDER BY word) AS s, max(n) AS n
      FROM r WHERE rn <= 100 GROUP BY batch_ms)
SELECT t AS batch_ms,
       'count time:' || t || ' ms,List(' || coalesce(s, '') || CASE WHEN n > 100 THEN ', ...' ELSE '' END || ')' AS report
FROM ticks LEFT JOIN l ON l.batch_ms = t
"""


def write_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, word, line``: the ``(word,n)`` lines that each batch's folder holds, read back."""
    lines = batch_folder_lines(socket_delta(socket_lines(spark, data_dir).select("arrival", "line")))
    prefix = f"{shared_folder(spark, 'batches')}/counts"
    return read_batch_folders(spark, prefix) if write_batch_folders(lines, prefix) else lines


WRITE_BATCHES_SQL = _DELTA_SQL + "SELECT batch_ms, word, '(' || word || ',' || cnt || ')' AS line FROM delta"


def totals_at(delta: DataFrame, wanted: DataFrame) -> DataFrame:
    """``batch_ms, word, total, is_updated`` for each wanted (batch_ms, word) pair.

    The pairs and the per-batch counts are put in one frame and summed per
    word in tick order, counts before the pair of the same tick, so each
    pair gets the total up to its tick without a join of pairs with counts.
    A word's window holds at most two rows per tick.
    """
    words = wanted.select("word").distinct()
    counts = delta.join(words, "word", "left_semi")
    rows = wanted.select(
        "batch_ms", "word", F.lit(None).cast("bigint").alias("cnt"), F.lit(True).alias("_wanted")
    ).unionByName(counts.select("batch_ms", "word", "cnt", F.lit(False).alias("_wanted")))
    w = Window.partitionBy("word").orderBy("batch_ms", "_wanted").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    updated = F.when(F.col("cnt").isNotNull(), F.col("batch_ms"))
    out = rows.select(
        "batch_ms",
        "word",
        "_wanted",
        F.sum("cnt").over(w).cast("bigint").alias("total"),
        F.last(updated, ignorenulls=True).over(w).alias("_updated_ms"),
    )
    return out.where("_wanted").select(
        "batch_ms", "word", "total", F.coalesce(F.col("_updated_ms") == F.col("batch_ms"), F.lit(False)).alias("is_updated")
    )


def snapshot_and_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, report``: every word's running total and flag, then the words touched.

    Both lists come from one set of per-batch counts.  The snapshot list
    shows the first ``MAX_ITEMS`` words by key, so only the words in that
    head at some tick are totalled, found from each word's first tick
    (:func:`head_spans`); its size follows the report cap, not words times
    ticks.  The counts and the head spans are stored, as several parts of the
    plan read each of them.
    """
    lines = socket_lines(spark, data_dir).select("arrival", "line")
    stage = Staging(spark, "snapshots")
    delta = stage.save(socket_delta(lines), "counts")
    ticks = _socket_ticks(lines)
    origin = ticks.agg(F.min("batch_ms")).scalar()
    end = ticks.agg(F.max("batch_ms")).scalar()
    firsts = delta.groupBy("word").agg(F.min("batch_ms").alias("first_ms"))
    spans = stage.save(head_spans(firsts, "word", "first_ms", MAX_ITEMS + 1, SOCKET_BATCH_MS, origin, end), "spans")
    shown = fill_forward(spans, "_from", "_until", SOCKET_BATCH_MS, "batch_ms").select("batch_ms", "word")
    snap = totals_at(delta, shown)
    reports = changes_report(ticks, snap, changed_keys(delta))
    follow_reports(lambda: reports)
    return reports


SNAPSHOT_AND_CHANGES_SQL = _DELTA_SQL + """,
firsts AS (SELECT word, min(batch_ms) AS f FROM delta GROUP BY word),
cum AS (SELECT batch_ms, word, sum(cnt) OVER (PARTITION BY word ORDER BY batch_ms) AS total FROM delta),
grid AS (SELECT t, word FROM ticks JOIN firsts ON t >= f),
snap AS (SELECT g.t, g.word, c.total, c.batch_ms = g.t AS upd
         FROM grid g ASOF JOIN cum c ON c.word = g.word AND g.t >= c.batch_ms),
ra AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY word) AS rn, count(*) OVER (PARTITION BY t) AS n FROM snap),
la AS (SELECT t, string_agg('(' || word || ',' || total || ',' || CASE WHEN upd THEN 'true' ELSE 'false' END || ')', ', '
                            ORDER BY word) AS s, max(n) AS n FROM ra WHERE rn <= 100 GROUP BY t),
rn_ AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY word) AS rn, count(*) OVER (PARTITION BY t) AS n
        FROM snap WHERE upd),
ln AS (SELECT t, string_agg('(' || word || ',' || total || ',true)', ', ' ORDER BY word) AS s, max(n) AS n
       FROM rn_ WHERE rn <= 100 GROUP BY t)
SELECT ticks.t AS batch_ms,
       'count time:' || ticks.t || ' ms,all:List(' || coalesce(la.s, '') || CASE WHEN la.n > 100 THEN ', ...' ELSE '' END
       || '),now:List(' || coalesce(ln.s, '') || CASE WHEN ln.n > 100 THEN ', ...' ELSE '' END || ')' AS report
FROM ticks LEFT JOIN la ON la.t = ticks.t LEFT JOIN ln ON ln.t = ticks.t
"""


def changed_totals_to_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, key, value``: the changed-key feed as messages keyed by word, value ``(word,total,true)``."""
    delta = socket_delta(socket_lines(spark, data_dir).select("arrival", "line"))
    changed = changed_keys(delta)
    value = F.format_string("(%s,%d,true)", F.col("word"), F.col("total"))
    return kafka_messages(changed, CHANGES_TOPIC, value, key=F.encode("word", "UTF-8"))


CHANGED_TOTALS_TO_KAFKA_SQL = _DELTA_SQL + """
SELECT 'tally.changes' AS topic, encode(word) AS key,
       '(' || word || ',' || sum(cnt) OVER (PARTITION BY word ORDER BY batch_ms) || ',true)' AS value
FROM delta
"""
