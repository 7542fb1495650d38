"""Keyed stream state with timers, for keys that must act without input.

Spark first counts rows per key and tick.  A tick is complete when the
watermark reaches its end, so each key gets one row per tick, however many
records it had.  The state of each key lives in Spark's state store with a timer on
the same watermark, which rises with the rows of any key.  The state store must be
RocksDB, and all machines need the ``protobuf`` and ``pandas`` packages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def complete_ticks(rows: DataFrame, keys: tuple[str, ...], time_col: str, step_ms: int) -> DataFrame:
    """``*keys, batch_ms, cnt, tick_time``: rows per key and tick, once the tick is over.

    Rows must arrive in order of ``time_col``, at least from tick to tick.
    """
    tick = F.window(time_col, f"{int(step_ms)} milliseconds").alias("tick")
    counts = rows.withWatermark(time_col, "0 seconds").groupBy(*keys, tick).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(*keys, F.unix_millis("tick.end").alias("batch_ms"), "cnt", F.window_time("tick").alias("tick_time"))


class _Silence(StatefulProcessor):
    """Keeps each key's last tick, and a timer for the tick at which it has been silent for too long."""

    def __init__(self, key: str, after_ms: int):
        self._key, self._after = key, after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._last = handle.getValueState("last", "batch_ms long")

    def _alert(self, key: tuple, last: int, back: int | None) -> pd.DataFrame:
        return pd.DataFrame({self._key: [key[0]], "last_batch_ms": [last], "alert_ms": [last + self._after], "back_ms": pd.array([back], "Int64")})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last = None
        if self._last.exists():
            last = self._last.get()[0]
            self._handle.deleteTimer(last + self._after)
        for tick in sorted(int(t) for part in rows for t in part["batch_ms"]):
            if last is not None and tick > last + self._after:
                yield self._alert(key, last, tick)
            last = tick
        self._last.update((last,))
        self._handle.registerTimer(last + self._after)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._alert(key, self._last.get()[0], None)

    def close(self) -> None:
        pass


def silence_alerts(rows: DataFrame, key: str, time_col: str, step_ms: int, after_ms: int) -> DataFrame:
    """``key, last_batch_ms, alert_ms, back_ms``: a stream of alerts for keys without rows for ``after_ms``.

    A key's timer raises the alert while it is still silent, with a null
    ``back_ms``.  When the key is back, a second row tells the tick.  Both come at
    once if the stream was down or behind meanwhile.
    """
    ticks = complete_ticks(rows, (key,), time_col, step_ms)
    schema = f"{key} string, last_batch_ms long, alert_ms long, back_ms long"
    return ticks.groupBy(key).transformWithStateInPandas(_Silence(key, after_ms), schema, "Append", "EventTime")
