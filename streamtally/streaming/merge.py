"""Tables that hold one row per key, kept current by merging each micro-batch into them.

Rows lie in buckets by a hash of their key.  A micro-batch reads and rewrites
only the buckets that it has keys for, under its own id, and then writes a
list that says which id holds the present rows of each bucket.  Until that
list is there, readers see the table as it was.  A retried micro-batch starts
from the list before it and so changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamtally.storage import file_system
from streamtally.streaming.jobs import EPOCH_COL, write_epoch

BUCKET_COL = "bucket"


class MergedTable:
    """A table at ``folder`` with one row per ``keys``.

    ``combine`` makes one row per key of old and new rows, which have the same
    columns.  ``buckets`` counts only for a new table; by default there are as
    many as shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame], buckets: int | None = None):
        self.spark, self.folder, self.keys, self.combine = spark, folder, list(keys), combine
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _held(self, epoch: int) -> dict[int, int]:
        """For each bucket the micro-batch that holds its rows, as of ``epoch``; -1 if the bucket is empty."""
        path = f"{self.folder}/lists/{EPOCH_COL}={epoch}"
        files, found = file_system(self.spark, path)
        if not files.exists(found):
            return dict.fromkeys(range(self.buckets), -1)
        return {r.bucket: r.held for r in self.spark.read.parquet(path).collect()}

    def _read(self, held: dict[int, int], schema: StructType) -> DataFrame:
        paths = [f"{self.folder}/rows/{EPOCH_COL}={epoch}/{BUCKET_COL}={bucket}" for bucket, epoch in held.items() if epoch >= 0]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, fresh: DataFrame, epoch: int) -> None:
        """Merge the rows of micro-batch ``epoch`` into the table."""
        held = self._held(epoch - 1)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(held))).cast("int")
        fresh = self.combine(fresh).persist()
        try:
            touched = [r[0] for r in fresh.select(bucket).distinct().collect()]
            old = self._read({b: held[b] for b in touched}, fresh.schema)
            merged = self.combine(old.unionByName(fresh)).withColumn(BUCKET_COL, bucket)
            rows = merged.repartition(max(1, len(touched)), BUCKET_COL)
            rows.write.mode("overwrite").partitionBy(BUCKET_COL).parquet(f"{self.folder}/rows/{EPOCH_COL}={epoch}")
        finally:
            fresh.unpersist()
        now = sorted((held | dict.fromkeys(touched, epoch)).items())
        write_epoch(self.spark.createDataFrame(now, f"{BUCKET_COL} int, held long").coalesce(1), f"{self.folder}/lists", epoch)

    def rows(self, schema: StructType) -> DataFrame:
        """The present rows of the table."""
        files, path = file_system(self.spark, f"{self.folder}/lists")
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        epochs = [int(n.partition("=")[2]) for n in names if n.startswith(f"{EPOCH_COL}=")]
        return self._read(self._held(max(epochs, default=-1)), schema)


def merge_stream(rows: DataFrame, table: MergedTable, checkpoint: str) -> StreamingQuery:
    """Merge a stream into ``table`` until its present input ends."""
    writer = rows.writeStream.foreachBatch(table.merge).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
