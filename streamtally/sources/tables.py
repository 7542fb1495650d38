"""Readers for the stored tables of the counting jobs.

Each reader selects only the columns a caller asks for, so Catalyst prunes the
Parquet scan, and filters written after it are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOCKET_LINES = "socket_lines"
KAFKA_RECORDS = "kafka_records"
LANDED_FILES = "landed_files"
STREAM_JOBS = "stream_jobs"
JOB_RUNS = "job_runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def socket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, endpoint, arrival, line``: one row per line received from a socket feed."""
    return read_table(spark, data_dir, SOCKET_LINES)


def kafka_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kafka records in the Kafka source's own schema."""
    return read_table(spark, data_dir, KAFKA_RECORDS)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file listed in the watched folder tree, with its bytes."""
    return read_table(spark, data_dir, LANDED_FILES)


def stream_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration of the counting jobs."""
    return read_table(spark, data_dir, STREAM_JOBS)


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run of a job: started, stopped (null while running), stop_reason."""
    return read_table(spark, data_dir, JOB_RUNS)
