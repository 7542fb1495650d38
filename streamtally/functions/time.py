"""Processing-time batch arithmetic on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, microseconds truncated."""
    return F.unix_millis(_col(ts))


def batch_end(ts: Column | str, interval_ms: int) -> Column:
    """End label of the tumbling batch holding ``ts``: ``(floor(ms / B) + 1) * B``.

    A time exactly on a mark belongs to the batch that starts there.  ``pmod``
    keeps the arithmetic integral and correct before the epoch as well.
    """
    ms = epoch_ms(ts)
    b = F.lit(int(interval_ms))
    return ms - F.pmod(ms, b) + b


def first_tick_at_or_after(ms: Column | str, origin_ms: Column | int, step_ms: int) -> Column:
    """Smallest ``origin + n * step`` that is >= ``ms`` (any integer n)."""
    ms = _col(ms)
    origin = F.lit(origin_ms) if isinstance(origin_ms, int) else origin_ms
    return ms + F.pmod(origin - ms, F.lit(int(step_ms)))
