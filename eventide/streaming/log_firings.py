"""Sliding access-log windows that fire from the stream, and fire again for late rows.

The watermark moves once for each span of arrival time. A window fires when the
watermark has passed its end, and again in every later span that still adds rows
to it. It expires once the watermark is past its end and the allowed lateness;
rows too late for all their windows go to a side output.

After each micro-batch the open windows' counts and the largest event time are
saved under its batch id, and the next one starts from them. So the state stays
as small as the open windows, a restart loses nothing, and a replayed
micro-batch writes what it wrote before. A micro-batch may hold many spans, but
a span must not be split over two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.functions.parsing import LOG_EVENT_COLUMNS, parse_access_log
from eventide.operators.lateness import counted_window_counts, is_late
from eventide.operators.windows import as_timestamps
from eventide.sinks.files import batch_before, read_batches, write_batch
from eventide.streaming._run import start

SPAN_MS = 6 * 3_600_000
STATE = "window_start long, held long"


def land_firings(events: DataFrame, batch_id: int, target: str, span_ms: int = SPAN_MS, size_ms: int = 10_000,
                 slide_ms: int = 5_000, delay_ms: int = 3_000, lateness_ms: int = 10_000) -> None:
    """Write one micro-batch's firings, late rows and open windows under ``target``.

    ``events`` are parsed log events with ``received_at``.
    """
    spark = events.sparkSession
    events = events.withColumn("span", (F.floor(F.unix_millis("received_at") / F.lit(span_ms)) * F.lit(span_ms)).cast("long")).persist()
    state = batch_before(spark, f"{target}/open", batch_id)
    state = spark.createDataFrame([], STATE) if state is None else state
    # The row without a window holds the largest event time so far.
    seen = next((row["held"] for row in state.where("window_start IS NULL").collect()), None)
    state = state.where("window_start IS NOT NULL")
    marks = []
    for row in events.groupBy("span").agg(F.max("event_time").alias("latest")).orderBy("span").collect():
        before = None if seen is None else seen - delay_ms
        seen = row["latest"] if seen is None else max(seen, row["latest"])
        marks.append((row["span"], before, seen - delay_ms))
    marks = F.broadcast(spark.createDataFrame(marks, "span long, before long, after long"))

    marked = events.join(marks, "span")
    added = counted_window_counts(marked, ["span"], "event_time", "before", size_ms, slide_ms, lateness_ms, count_col="held")
    counts = added.select("window_start", "span", "held").unionByName(state.withColumn("span", F.lit(None).cast("long"))).persist()
    last = F.col("window_start") + F.lit(size_ms - 1)
    # The span after which the watermark first passes a window's end fires it even without new rows.
    closing = (counts.select("window_start").distinct()
               .join(marks, (F.coalesce(last > F.col("before"), F.lit(True))) & (last <= F.col("after")))
               .select("window_start", "span", F.lit(0).cast("long").alias("held")))
    so_far = Window.partitionBy("window_start").orderBy(F.col("span").asc_nulls_first())
    totals = counts.unionByName(closing).groupBy("window_start", "span").agg(F.sum("held").alias("held"))
    fired = (totals.withColumn("event_count", F.sum("held").over(so_far)).join(marks, "span")
             .where((last <= F.col("after")) & (F.col("event_count") > 0))
             .select(F.col("span").alias("batch_start"), "window_start", (last + 1).alias("window_end"), "event_count"))
    late = marked.where(is_late(F.col("event_time"), F.col("before"), size_ms, slide_ms, lateness_ms))
    kept = counts.groupBy("window_start").agg(F.sum("held").alias("held"))
    if seen is not None:
        kept = kept.where(last + F.lit(lateness_ms) > F.lit(seen - delay_ms)).unionByName(spark.createDataFrame([(None, seen)], STATE))
    write_batch(as_timestamps(fired, "batch_start", "window_start", "window_end"), f"{target}/fired", batch_id)
    write_batch(late.select(*LOG_EVENT_COLUMNS), f"{target}/late", batch_id)
    write_batch(kept, f"{target}/open", batch_id)
    counts.unpersist()
    events.unpersist()


def start_log_firings(spark: SparkSession, lines: DataFrame, target: str, checkpoint: str, span_ms: int = SPAN_MS,
                      trigger_seconds: float | None = None, available_now: bool = False):
    """Fire log windows from a stream of (line_id, received_at, value) lines into ``target``."""
    events = parse_access_log(lines).where("_ok").select(*LOG_EVENT_COLUMNS, "received_at")
    return start(events.writeStream.foreachBatch(lambda df, batch_id: land_firings(df, batch_id, target, span_ms)),
                 checkpoint, trigger_seconds, available_now)


def landed_firings(spark: SparkSession, target: str) -> DataFrame:
    """All firings so far: ``batch_start, window_start, window_end, event_count``."""
    return read_batches(spark, f"{target}/fired").select("batch_start", "window_start", "window_end", "event_count")
