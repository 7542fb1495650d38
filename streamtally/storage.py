"""Working tables in the folder that the driver and all executors share.

Jobs that need an intermediate result more than once, or that loop, write it
as Parquet under ``spark.checkpoint.dir`` and read it back.  That cuts the
lineage, so a lost executor costs only the stage that was running.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one job under the session's shared folder.

    The shared folder is ``spark.checkpoint.dir``.  Where that is unset, a
    local session gets a temporary folder of its own; a session on a cluster
    gets an error, since its machines share no local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="streamtally-")
    return f"{base.rstrip('/')}/streamtally/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as that takes it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def read_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or one without rows if nothing was ever written there."""
    files, found = file_system(spark, path)
    return spark.read.schema(schema).parquet(path) if files.exists(found) else spark.createDataFrame([], schema)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session has this setting for what runs in here, and its own one again afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Spark removes the shuffle files of a query that runs in here as soon as the query ends.

    Otherwise they stay until the driver happens to collect its garbage.
    """
    return setting(spark, CLEANUP, "true")


class Staging:
    """Named working tables of one job run, in a shared folder made for it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = shared_folder(spark, name)
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str, large_values: bool = False) -> DataFrame:
        """Write ``df`` as the table ``name`` and return the stored table.

        Spark removes the shuffle files of the write as soon as it ends: the
        stored table replaces them.  With ``large_values``, for rows of
        megabytes, Parquet looks at its buffers after every row instead of
        every hundred, and uses Zstandard, which compresses them as a stream.
        """
        writer = df.write
        if large_values:
            writer = writer.options(compression="zstd", **{"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"})
        with shuffles_removed(self.spark):
            writer.parquet(self.path(name))
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables that this object has saved and that nothing reads any more."""
        for name in names:
            if name in self._made:
                files, path = file_system(self.spark, self.path(name))
                files.delete(path, True)
                self._made.discard(name)

    def keep(self, *names: str) -> None:
        """Delete all tables that this object has saved but these."""
        self.drop(*self._made.difference(names))
