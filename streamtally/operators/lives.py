"""Running totals of keys that are forgotten when they have been idle for too long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_lives(rows: DataFrame, keys: Sequence[str], idle_ms: int) -> DataFrame:
    """``*keys, first_batch_ms, last_batch_ms, total``: the lives of each key.

    ``rows`` has the same columns: spans of ticks with the key's total in each.  A
    life ends if the next span begins more than ``idle_ms`` after it.
    """
    order = Window.partitionBy(*keys).orderBy("first_batch_ms")
    fresh = F.coalesce(F.col("first_batch_ms") > F.lag("last_batch_ms").over(order) + idle_ms, F.lit(True))
    numbered = rows.withColumn("_fresh", fresh.cast("long"))
    numbered = numbered.withColumn("_life", F.sum("_fresh").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_life").agg(
        F.min("first_batch_ms").alias("first_batch_ms"), F.max("last_batch_ms").alias("last_batch_ms"), F.sum("total").alias("total")
    ).drop("_life")
