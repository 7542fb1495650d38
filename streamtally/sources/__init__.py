"""Sources: stored tables of the feeds, and live socket, directory and Kafka streams."""

from streamtally.sources.tables import (
    job_runs,
    kafka_records,
    landed_files,
    read_table,
    socket_lines,
    stream_jobs,
)

__all__ = [
    "job_runs",
    "kafka_records",
    "landed_files",
    "read_table",
    "socket_lines",
    "stream_jobs",
]
