"""Sliding access-log window counts with allowed lateness and a late-row side output.

Spark's windowed aggregation has a single threshold and drops late rows
silently. Here each parsed row is instead tagged, inside a grouped stateful
function that sees the current watermark (largest event time of earlier
micro-batches minus the out-of-order bound), with the number of its windows
that have not expired. Rows spread over hash buckets of line_id, so tagging
runs in parallel. Tagged rows are landed under their batch id; window counts
(re-fired whenever a late row updates a window) and the late rows (those with
no live window) are then read from the landed rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.parsing import parse_access_log
from eventide.operators.lateness import counted_window_counts, is_late
from eventide.operators.windows import as_timestamps
from eventide.sinks.files import read_batches, write_batch
from eventide.streaming._run import start

BUCKETS = 64
TAGGED_SCHEMA = ("line_id long, ip string, event_time long, type string, url string, watermark long")


def _tagger(size_ms: int, slide_ms: int, lateness_ms: int):
    def tag(_key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        for pdf in batches:
            out = pdf[["line_id", "ip", "event_time", "type", "url"]].copy()
            out["watermark"] = np.int64(wm)
            yield out
    return tag


def start_log_windows(spark: SparkSession, lines: DataFrame, landed: str, checkpoint: str,
                      delay_ms: int = 3_000, size_ms: int = 10_000, slide_ms: int = 5_000,
                      lateness_ms: int = 10_000, trigger_seconds: float | None = None,
                      available_now: bool = False):
    """Parse a stream of (line_id, received_at, value) lines and land them tagged with their watermark."""
    events = parse_access_log(lines).where("_ok").select("line_id", "ip", "event_time", "type", "url")
    events = events.withColumn("_et", F.timestamp_millis("event_time")).withWatermark("_et", f"{delay_ms} milliseconds")
    events = events.withColumn("_bucket", F.pmod(F.xxhash64("line_id"), F.lit(BUCKETS)))
    tagged = events.groupBy("_bucket").applyInPandasWithState(
        _tagger(size_ms, slide_ms, lateness_ms), TAGGED_SCHEMA, "seen long", "append", GroupStateTimeout.NoTimeout)
    return start(tagged.writeStream.outputMode("append").foreachBatch(lambda df, bid: write_batch(df, landed, bid)),
                 checkpoint, trigger_seconds, available_now)


def _tagged(spark: SparkSession, landed: str) -> DataFrame:
    # A watermark of 0 means none had been set yet: no window can have expired.
    return read_batches(spark, landed).withColumn(
        "watermark", F.when(F.col("watermark") > 0, F.col("watermark")))


def landed_window_counts(spark: SparkSession, landed: str, size_ms: int = 10_000, slide_ms: int = 5_000,
                         lateness_ms: int = 10_000) -> DataFrame:
    """(window_start, window_end, event_count) over the windows each landed row counted in."""
    counts = counted_window_counts(_tagged(spark, landed), [], "event_time", "watermark", size_ms, slide_ms,
                                   lateness_ms, count_col="event_count")
    return as_timestamps(counts, "window_start", "window_end")


def landed_late_rows(spark: SparkSession, landed: str, size_ms: int = 10_000, slide_ms: int = 5_000,
                     lateness_ms: int = 10_000) -> DataFrame:
    """The side output: landed rows too late for every window they belong to."""
    tagged = _tagged(spark, landed)
    return (tagged.where(is_late(F.col("event_time"), F.col("watermark"), size_ms, slide_ms, lateness_ms))
                  .select("line_id", "ip", "event_time", "type", "url", "watermark"))
