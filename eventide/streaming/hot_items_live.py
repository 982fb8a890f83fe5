"""Hot items fed in micro-batches: rankings of closed windows, and of open ones as they stand.

A window closes between micro-batches, once its end is at or before the largest
event time so far. The counts of open windows are saved with each micro-batch
and the next one adds to them; when a window closes, its ranking is written for
good. So the state holds open windows only, and a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.behavior_json import decode_behavior
from eventide.operators.dedup import POSITION
from eventide.operators.lateness import counted_window_counts
from eventide.operators.ranking import top_n_per_group
from eventide.sinks.files import batch_before, read_batches, write_batch
from eventide.streaming._run import start
from eventide.streaming.positions import first_deliveries

RANKED = ["window_end", "rank", "item_id", "view_count"]


def _rank(counts: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], n).select(*RANKED)


def land_rankings(messages: DataFrame, batch_id: int, target: str, n: int = 4, size_ms: int = 3_600_000, slide_ms: int = 300_000) -> None:
    """Count one micro-batch of decoded messages and write the rankings of the windows that close after it."""
    spark = messages.sparkSession
    # Decoded once, for the clock, the positions and the counts.
    rows = messages.select(*POSITION, "item_id", (F.col("behavior") == "pv").alias("viewed"), F.try_multiply("ts", F.lit(1000)).alias("t")).persist()
    open_before, clock = batch_before(spark, f"{target}/open", batch_id), batch_before(spark, f"{target}/clock", batch_id)
    before = None if clock is None else clock.first()["latest"]
    latest = max((t for t in (rows.agg(F.max("t")).first()[0], before) if t is not None), default=None)
    views = first_deliveries(rows, batch_id, f"{target}/positions").where("viewed").withColumn("closed", F.lit(before).cast("long"))
    counts = counted_window_counts(views, ["item_id"], "t", "closed", size_ms, slide_ms, 1, count_col="view_count").drop("window_start")
    if open_before is not None:
        counts = (counts.unionByName(open_before.select("window_end", "item_id", "view_count"))
                  .groupBy("window_end", "item_id").agg(F.sum("view_count").alias("view_count")))
    closes = F.coalesce(F.col("window_end") <= F.lit(latest), F.lit(False))
    counts = counts.persist()
    write_batch(_rank(counts.where(closes), n), f"{target}/closed", batch_id)
    write_batch(counts.where(~closes), f"{target}/open", batch_id)
    write_batch(spark.createDataFrame([(latest, batch_id)], "latest long, last_batch long"), f"{target}/clock", batch_id)
    counts.unpersist()
    rows.unpersist()


def start_live_hot_items(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str, n: int = 4,
                         trigger_seconds: float | None = None, available_now: bool = False):
    """Rank the items of every sliding hour from a stream of behaviour messages into ``target``."""
    decoded = decode_behavior(messages).where("_ok").select(*POSITION, "item_id", "behavior", "ts")
    return start(decoded.writeStream.foreachBatch(lambda df, batch_id: land_rankings(df, batch_id, target, n)),
                 checkpoint, trigger_seconds, available_now)


def rankings(spark: SparkSession, target: str, n: int = 4) -> DataFrame:
    """Every window's ranking: final for closed windows, as it stands for open ones."""
    last = read_batches(spark, f"{target}/clock").agg(F.max("last_batch")).first()[0]
    return read_batches(spark, f"{target}/closed").select(*RANKED).unionByName(_rank(batch_before(spark, f"{target}/open", last + 1), n))
