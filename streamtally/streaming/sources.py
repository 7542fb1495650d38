"""Live sources as streaming DataFrames, and stored tables replayed as streams.

The socket and Kafka readers only set the options of Spark's own sources;
they need a reachable server (and, for Kafka, the connector package).  A
stored table can be replayed as a file stream, which is how the jobs are run
over history and tested.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import content_lines, decode_utf8
from streamtally.storage import file_system

# Bytes of a stored table that one micro-batch reads, so that a failure repeats no more than that.
TRIGGER_BYTES = 256 << 30
# The file source leaves out files much older than the newest one, unless their age may be this.
ANY_AGE = "36500d"
# The fixed schema of Spark's reader of whole files.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``line, arrival``: lines read from a TCP server, stamped with their arrival time."""
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("arrival"))


def directory_stream(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    since: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``line, file_name, modified``: lines of the files that land in ``folder``, each file once.

    Only files that lie directly in the folder are read, whose names end in
    ``suffix`` and start with neither '_' nor '.', and that were not modified
    before ``since``.  A file that lands later counts by the same rules, however old it is
    next to the others.  Files are read whole, so that a byte-order mark and
    lone carriage returns come out as they are.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", f"*{suffix}").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(folder).withColumn("file_name", F.regexp_extract("_metadata.file_path", "[^/]*$", 0))
    files = files.select(F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"), F.col("modificationTime").alias("modified"), "content")
    chosen = ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith(".")
    if since is not None:
        chosen &= F.col("modified") >= F.lit(since)
    return files.where(chosen).select(F.explode(content_lines(decode_utf8("content"))).alias("line"), "file_name", "modified")


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Kafka records of a comma-separated topic list, in the Kafka source's schema.

    ``max_offsets_per_trigger`` caps how many offsets one micro-batch reads,
    split across topic partitions in proportion to their backlog.
    """
    names = ",".join(t.strip() for t in topics.split(",") if t.strip())
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", names)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the stored table ``<folder>/<name>.parquet`` (a file or a folder of files) as a stream.

    A micro-batch reads ``max_files_per_trigger`` files, or else about ``TRIGGER_BYTES``.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", TRIGGER_BYTES)
    files, found = file_system(spark, path)
    if files.getFileStatus(found).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def folder_stream(spark: SparkSession, folder: str, like: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay every Parquet file that lands in ``folder`` as a stream with ``like``'s schema."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
