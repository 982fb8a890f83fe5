"""Hot items as a continuous job over the message stream.

Event time is assumed ascending: the watermark is the largest event time seen
(of any behaviour) less a delay of one window, so that rows up to that late
still count; a longer delay admits later rows and ranks each window later. Per-window item counts live in the
aggregation's state store (recoverable from the checkpoint); in append mode
each window is emitted exactly once, when it closes, and that micro-batch
ranks its closed windows as a batch (top-N with a partial limit before the
shuffle) and writes them under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.behavior_json import decode_behavior
from eventide.operators.dedup import POSITION
from eventide.operators.ranking import top_n_per_group
from eventide.sinks.files import write_batch
from eventide.streaming._run import start


def closed_window_counts(messages: DataFrame, delay: str = "60 minutes", size: str = "60 minutes",
                         slide: str = "5 minutes") -> DataFrame:
    """Streaming (window_end ms, item_id, view_count) of pv messages, emitted when each window closes."""
    decoded = decode_behavior(messages).where("_ok").select(
        *POSITION, "item_id", "behavior", F.timestamp_seconds("ts").alias("event_time"))
    views = decoded.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(POSITION).where(F.col("behavior") == "pv")
    counts = views.groupBy(F.window("event_time", size, slide), "item_id").agg(F.count(F.lit(1)).alias("view_count"))
    return counts.select(F.unix_millis("window.end").alias("window_end"), "item_id", "view_count")


def start_hot_items_stream(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str, n: int = 4,
                           trigger_seconds: float | None = None, available_now: bool = False):
    """Write the top ``n`` items of every closed window to ``target`` (window_end, rank, item_id, view_count)."""
    counts = closed_window_counts(messages)

    def rank(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_group(batch, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], n)
        write_batch(ranked.select("window_end", "rank", "item_id", "view_count"), target, batch_id)

    return start(counts.writeStream.outputMode("append").foreachBatch(rank), checkpoint, trigger_seconds,
                 available_now)
