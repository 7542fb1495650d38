"""Column expressions shared by the operators: splitting, batch labels, decoding."""

from streamtally.functions.text import (
    content_lines,
    decode_utf8,
    java_split,
)
from streamtally.functions.time import batch_end, epoch_ms, first_tick_at_or_after

__all__ = [
    "batch_end",
    "content_lines",
    "decode_utf8",
    "epoch_ms",
    "first_tick_at_or_after",
    "java_split",
]
