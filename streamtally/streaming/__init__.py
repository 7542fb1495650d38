"""Structured Streaming: live sources and the checkpointed jobs that count them."""

from streamtally.streaming.jobs import (
    land_lines,
    latest_per_key,
    run_to_end,
    totals_stream,
    watermarked_window_counts,
)
from streamtally.streaming.sources import (
    directory_stream,
    folder_stream,
    kafka_stream,
    socket_stream,
    table_stream,
)

__all__ = [
    "directory_stream",
    "folder_stream",
    "kafka_stream",
    "land_lines",
    "latest_per_key",
    "run_to_end",
    "socket_stream",
    "table_stream",
    "totals_stream",
    "watermarked_window_counts",
]
