"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.storage import Staging


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` contiguous key ranges of nearly equal bytes.

    Rows are ordered by key.  A row weighs its UTF-8 bytes plus one; a null
    text weighs one.  Each block of the range partitioning is summed, the sums
    of earlier blocks give each block its global start, and a row goes to the
    shard whose equal share of all bytes holds the row's middle byte.  So a
    shard is off its share by at most half a row at either end.

    Returns ``key, size, text_crc32, shard, slot``; ``slot`` counts a shard's
    rows from 0 without gaps.  Null keys come first, repeated rows each get a
    slot, and an empty table gives an empty result.
    """
    stage = Staging(docs.sparkSession, "shards")
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(value) + F.lit(1)).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("crc"),
        F.monotonically_increasing_id().alias("tie"),
    )
    # The tie spreads copies of one key over several blocks.
    blocks = rows.repartitionByRange("key", "crc", "tie").withColumn("block", F.spark_partition_id())
    blocks = stage.save(blocks, "blocks")

    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("block").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    totals = totals.select(
        "block",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("block").orderBy("key", "crc", "tie")
    placed = blocks.join(totals, "block").select(
        "key",
        "size",
        "crc",
        "all_bytes",
        (F.col("bytes_before") + F.sum("size").over(within) - F.col("size")).alias("start"),
        (F.col("rows_before") + F.row_number().over(within)).alias("row"),
    )
    placed = placed.withColumn("shard", F.expr(f"cast((2 * start + size) * {int(shards)} div (2 * all_bytes) as int)"))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("key").alias(key),
        "size",
        F.col("crc").alias("text_crc32"),
        "shard",
        (F.col("row") - F.col("first_row")).alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return balanced_shards(docs, 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
