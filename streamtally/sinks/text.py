"""Per-batch text output: one ``(key,n)`` line per key, one folder ``<prefix>-<batch_ms>`` per batch.

A batch that is written again replaces its own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.storage import file_system, setting, shuffles_removed

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
# Files that a task may have open; if it meets more batches, Spark sorts the rest of its lines.
OPEN_FILES = 256
# How text is packed on request: the fastest level already makes lines of words and numbers several times smaller.
PACKED = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def batch_folder_lines(
    counts: DataFrame, key_col: str = "word", value_col: str = "cnt", batch_col: str = "batch_ms"
) -> DataFrame:
    """``batch_ms, key, line``: the text line ``(key,n)`` of each counted row."""
    key, value = (F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in (key_col, value_col))
    line = F.concat(F.lit("("), key, F.lit(","), value, F.lit(")"))
    return counts.select(batch_col, key_col, line.alias("line"))


def write_batch_folders(
    lines: DataFrame, prefix: str, batch_col: str = "batch_ms", line_col: str = "line", by_batch: bool = False, packed: bool = False
) -> int:
    """Write every batch's lines to its folder ``<prefix>-<batch_ms>``, one Spark job for all.

    The batches are written side by side under a new folder and then moved to
    their names.  Spark splits a batch that is much larger than the others
    over several tasks.  Folders that a batch replaces are moved to
    ``<prefix>.replaced.<id>`` and stay there.  Returns the number of batches.

    Lines that lie together ``by_batch`` already are written as they come, into
    up to ``OPEN_FILES`` files at a time, without being shuffled or sorted.
    ``packed`` files are gzipped text, which Spark reads like any other.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex[:12]
    staged, replaced = f"{prefix}.{run}", f"{prefix}.replaced.{run}"
    rows = lines.select(batch_col, line_col)
    rows = rows if by_batch else rows.hint("rebalance", batch_col)
    with shuffles_removed(spark), setting(spark, WRITERS, str(OPEN_FILES if by_batch else 0)):
        rows.write.partitionBy(batch_col).options(**(PACKED if packed else {})).text(staged)
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    files, folder = file_system(spark, staged)
    written = 0
    for found in files.listStatus(folder):
        name = found.getPath().getName()
        if not name.startswith(f"{batch_col}="):
            continue
        written += 1
        batch_ms = name.partition("=")[2]
        target = new_path(f"{prefix}-{batch_ms}")
        if files.exists(target):
            files.mkdirs(new_path(replaced))
            files.rename(target, new_path(f"{replaced}/{batch_ms}"))
        files.rename(found.getPath(), target)
    files.delete(folder, True)
    return written


def read_batch_folders(spark: SparkSession, prefix: str) -> DataFrame:
    """``batch_ms, word, line``: the lines of all folders ``<prefix>-<batch_ms>``, none if there is no such folder."""
    files, path = file_system(spark, f"{prefix}-*")
    if not files.globStatus(path):
        return spark.createDataFrame([], "batch_ms long, word string, line string")
    saved = spark.read.text(f"{prefix}-*", lineSep="\n")
    return saved.select(
        F.regexp_extract("_metadata.file_path", r"-(\d+)/[^/]*$", 1).cast("bigint").alias("batch_ms"),
        F.regexp_extract("value", r"(?s)^\((.*),\d+\)$", 1).alias("word"),
        F.col("value").alias("line"),
    )
