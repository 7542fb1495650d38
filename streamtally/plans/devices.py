"""Queries over the devices that send keyed Kafka records: when they were active, and what led to their alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators.asof import join_latest
from streamtally.operators.sessions import key_sessions
from streamtally.plans.common import DECODED_VALUE_SQL, distinct_records
from streamtally.sources.tables import kafka_records

ALERTS_TOPIC = "tally.alerts"
PAUSE_S = 900


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, session_start, session_end, records, topics``: each device's times of activity on all topics.

    A session ends when the device sends nothing for more than 15 minutes.
    Late records count at their own time and may join two sessions.
    """
    records = kafka_records(spark, data_dir).where("key is not null").select("key", "topic", "partition", "offset", "timestamp")
    found = key_sessions(distinct_records(records), "key", "timestamp", PAUSE_S, "topic")
    return found.withColumn("topics", F.size("kinds").cast("long")).drop("kinds")


DEVICE_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT key, topic, "partition", "offset", "timestamp" AS t FROM kafka_records WHERE key IS NOT NULL),
s AS (SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER w) > 900000000, true)::INT AS fresh FROM r WINDOW w AS (PARTITION BY key ORDER BY t)),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY key ORDER BY t) AS session FROM s)
SELECT key, min(t) AS session_start, max(t) AS session_end, count(*) AS records, count(DISTINCT topic) AS topics FROM n GROUP BY key, session
"""


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device alert with the message that the same device last sent on any other topic before it.

    Columns ``partition, offset, key, timestamp`` name the alert, and
    ``last_topic, last_partition, last_offset, last_timestamp, last_line`` the
    message; they are null if the device had sent none.
    """
    records = kafka_records(spark, data_dir).where("key is not null and value is not null")
    alerts = distinct_records(records.where(F.col("topic") == ALERTS_TOPIC).select("topic", "partition", "offset", "key", "timestamp"))
    message = F.struct("timestamp", "topic", "partition", "offset", "value")
    found = join_latest(alerts.drop("topic"), records.where(F.col("topic") != ALERTS_TOPIC), "key", "timestamp", message, "_last")
    last = [F.col(f"_last.{name}").alias(f"last_{name}") for name in ("topic", "partition", "offset", "timestamp")]
    return found.select("partition", "offset", "key", "timestamp", *last, decode_utf8("_last.value").alias("last_line"))


ALERT_CONTEXT_SQL = f"""
WITH r AS (SELECT DISTINCT key, topic, "partition", "offset", "timestamp", {DECODED_VALUE_SQL} AS line FROM kafka_records
           WHERE key IS NOT NULL AND value IS NOT NULL),
a AS (SELECT * FROM r WHERE topic = 'tally.alerts')
SELECT a."partition", a."offset", a.key, a."timestamp", m.topic AS last_topic, m."partition" AS last_partition,
       m."offset" AS last_offset, m."timestamp" AS last_timestamp, m.line AS last_line
FROM a LEFT JOIN r AS m ON m.key = a.key AND m.topic <> 'tally.alerts' AND m."timestamp" <= a."timestamp"
QUALIFY row_number() OVER (PARTITION BY a."partition", a."offset"
                           ORDER BY m."timestamp" DESC NULLS LAST, m.topic DESC, m."partition" DESC, m."offset" DESC) = 1
"""
