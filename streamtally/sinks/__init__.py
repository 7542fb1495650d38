"""Sinks: printed tick reports, per-batch text folders and Kafka messages."""

from streamtally.sinks.kafka import kafka_messages, publish, publish_stream
from streamtally.sinks.reports import follow_reports, follow_ticks, item_list, print_reports, tick_report
from streamtally.sinks.text import batch_folder_lines, read_batch_folders, write_batch_folders

__all__ = [
    "batch_folder_lines",
    "follow_reports",
    "follow_ticks",
    "item_list",
    "kafka_messages",
    "print_reports",
    "publish",
    "publish_stream",
    "read_batch_folders",
    "tick_report",
    "write_batch_folders",
]
