"""Queries over the alarm feeds, where one word or one alarm can come in storms."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtally.operators.tokenize import split_words
from streamtally.plans.common import SOCKET_BATCH_MS, tokens_sql
from streamtally.sources.tables import read_table
from streamtally.storage import read_stored, shared_folder
from streamtally.streaming.folds import fold_records
from streamtally.streaming.jobs import EPOCH_COL
from streamtally.streaming.replay import replay, replay_ticks
from streamtally.streaming.throttle import hold_repeats

ALARM_LINES = "alarm_lines"
RECEIPT_ORDER = ("arrival", "seq", "line_id")
HOLD_S = 60
COUNTED = "seen long, total long, last_line_id long"


def count_records(key: tuple, records: Iterator[tuple], state: tuple | None) -> tuple:
    """Records of this tick, of all ticks so far, and the id of the last one."""
    _, total, last = state or (0, 0, None)
    seen = 0
    for (last,) in records:
        seen += 1
    return seen, total + seen, last


def hot_key_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, word, seen, total, last_line_id``: a fold over every single token of the alarm feeds."""
    folder = shared_folder(spark, "hot-key-fold")
    lines = read_table(spark, data_dir, ALARM_LINES).select(*RECEIPT_ORDER, "line")

    def tokens(rows: DataFrame) -> DataFrame:
        return split_words(rows, keep=("batch_ms", *RECEIPT_ORDER))

    act = fold_records(count_records, ["word"], ["line_id"], RECEIPT_ORDER, StructType.fromDDL(COUNTED), f"{folder}/folded")
    replay_ticks(lines, "arrival", SOCKET_BATCH_MS, tokens, act, folder)
    folded = read_stored(spark, f"{folder}/folded", f"word string, batch_ms long, {COUNTED}, {EPOCH_COL} int")
    return folded.select("batch_ms", "word", "seen", "total", "last_line_id")


HOT_KEY_FOLD_SQL = f"""
WITH tok AS (SELECT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS t, {tokens_sql("line")} AS word, arrival, seq, line_id
             FROM alarm_lines),
d AS (SELECT t, word, count(*) AS seen, arg_max(line_id, (arrival, seq, line_id)) AS last FROM tok GROUP BY ALL),
c AS (SELECT *, sum(seen) OVER (PARTITION BY word ORDER BY t) AS total FROM d),
ticks AS (SELECT unnest(generate_series(min(b), max(b), 5000)) AS t
          FROM (SELECT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS b FROM alarm_lines)),
g AS (SELECT ticks.t, word FROM ticks JOIN (SELECT word, min(t) AS f FROM d GROUP BY word) ON ticks.t >= f)
SELECT g.t AS batch_ms, g.word, CASE WHEN c.t = g.t THEN c.seen ELSE 0 END::BIGINT AS seen, c.total::BIGINT AS total, c.last AS last_line_id
FROM g ASOF JOIN c ON c.word = g.word AND g.t >= c.t
"""


def alarm_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, endpoint, arrival, line, held_back``: the alarms sent out, and how many repeats each held back.

    An alarm is a text from one feed.  Its repeats within a minute of the line sent
    last are held back.  The stored lines are replayed ten minutes at a time.
    """
    folder = shared_folder(spark, "alarm-notifications")
    lines = read_table(spark, data_dir, ALARM_LINES).select("endpoint", "line", "arrival", "seq", "line_id")
    ten_minutes = F.floor(F.unix_seconds("arrival") / 600)
    replay(lines, ten_minutes, folder, lambda rows: hold_repeats(rows, ["endpoint", "line"], "arrival", ["seq", "line_id"], HOLD_S, folder))
    sent = read_stored(spark, f"{folder}/sent", "endpoint string, line string, arrival timestamp, line_id long, held_back long")
    return sent.groupBy("line_id", "endpoint", "arrival", "line").agg(F.sum("held_back").alias("held_back"))


ALARM_NOTIFICATIONS_SQL = """
WITH RECURSIVE s AS (
  SELECT endpoint, line, min({'t': arrival, 's': seq, 'i': line_id}) AS x FROM alarm_lines GROUP BY ALL
  UNION ALL
  SELECT l.endpoint, l.line, min({'t': l.arrival, 's': l.seq, 'i': l.line_id}) FROM s
  JOIN alarm_lines AS l ON l.endpoint = s.endpoint AND l.line = s.line AND l.arrival >= s.x.t + INTERVAL 60 SECOND GROUP BY ALL),
sent AS (SELECT endpoint, line, x.t AS t, x.i AS i FROM s)
SELECT sent.i AS line_id, sent.endpoint, sent.t AS arrival, sent.line, count(*) - 1 AS held_back
FROM alarm_lines AS l ASOF JOIN sent ON l.endpoint = sent.endpoint AND l.line = sent.line AND l.arrival >= sent.t
GROUP BY ALL
"""
