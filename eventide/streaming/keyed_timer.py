"""Top-N per window with keyed list state and event-time timers.

Rows (window_end ms, item_id, view_count) are grouped by window_end. Each
key's rows are buffered in list state, and a timer is registered at
window_end + 1 ms of event time; when the watermark passes it, the buffered
rows are ranked (view_count descending, item_id ascending), the first N are
emitted with ranks from 1, and the key's state is cleared. State lives in the
RocksDB state store and is recovered from the checkpoint after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)

from eventide.sinks.files import write_batch
from eventide.streaming._run import start

RANKED_SCHEMA = "window_end long, rank int, item_id long, view_count long"


class TopNOnTimer(StatefulProcessor):
    def __init__(self, n: int = 4):
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.items = handle.getListState("items", "item_id long, view_count long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        (window_end,) = key
        for pdf in rows:
            self.items.appendList(list(zip(pdf["item_id"].astype("int64"), pdf["view_count"].astype("int64"))))
        fire_at = int(window_end) + 1
        if fire_at not in set(self.handle.listTimers()):
            self.handle.registerTimer(fire_at)
        return iter([])

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        (window_end,) = key
        buffered = sorted(self.items.get(), key=lambda r: (-r[1], r[0]))[: self.n]
        self.items.clear()
        yield pd.DataFrame([(int(window_end), rank, int(item), int(cnt))
                            for rank, (item, cnt) in enumerate(buffered, start=1)],
                           columns=["window_end", "rank", "item_id", "view_count"])

    def close(self) -> None:
        pass


def top_n_on_timer(counts: DataFrame, n: int = 4, delay: str = "0 seconds") -> DataFrame:
    """Streaming top-N per window_end from a stream of (window_end, item_id, view_count)."""
    timed = counts.withColumn("event_time", F.timestamp_millis(F.col("window_end") - F.lit(1)))
    timed = timed.withWatermark("event_time", delay)
    return timed.groupBy("window_end").transformWithStateInPandas(
        statefulProcessor=TopNOnTimer(n), outputStructType=RANKED_SCHEMA, outputMode="Append",
        timeMode="EventTime")


def start_top_n_on_timer(spark: SparkSession, counts: DataFrame, target: str, checkpoint: str, n: int = 4,
                         trigger_seconds: float | None = None, available_now: bool = False):
    ranked = top_n_on_timer(counts, n)
    return start(ranked.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: write_batch(df, target, bid)), checkpoint, trigger_seconds, available_now)
