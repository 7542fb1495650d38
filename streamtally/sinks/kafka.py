"""Kafka output: rows shaped as ``topic, key, value`` messages and written to brokers.

The Kafka connector is a separate Spark package; these functions only set its
options, so they run wherever the package is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kafka_messages(df: DataFrame, topic: str, value: Column, key: Column | None = None) -> DataFrame:
    """``topic, key, value``: one message per row; a null key when ``key`` is None."""
    k = F.lit(None).cast("binary") if key is None else key.cast("binary")
    return df.select(F.lit(topic).alias("topic"), k.alias("key"), value.cast("string").alias("value"))


def publish(messages: DataFrame, servers: str) -> None:
    """Write a table of messages to the brokers at ``servers`` (comma-separated host:port)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def publish_stream(messages: DataFrame, servers: str, checkpoint: str, **trigger):
    """Start a stream of messages into Kafka; the checkpoint makes restarts resume in place."""
    writer = (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
