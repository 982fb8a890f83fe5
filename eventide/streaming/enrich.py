"""Continuous enrichment through a slow lookup, with a running count per returned key.

The lookup runs per task with bounded concurrency (``operators.enrich``); the
running count is a streaming aggregation whose updated totals are written
under the micro-batch id, so a restart resumes from the checkpoint without
counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators.enrich import async_enrich, sample_key_lookup
from eventide.sinks.files import read_batches, write_batch
from eventide.streaming._run import start


def start_enrich_key_counts(spark: SparkSession, behavior: DataFrame, target: str, checkpoint: str,
                            lookup=sample_key_lookup, capacity: int = 20, timeout_s: float = 10.0,
                            ordered: bool = True, trigger_seconds: float | None = None,
                            available_now: bool = False):
    keyed = async_enrich(behavior, lookup, ["user_id"], "key string", capacity, timeout_s, ordered)
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))
    return start(counts.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, target, bid)), checkpoint, trigger_seconds, available_now)


def latest_key_counts(spark: SparkSession, target: str) -> DataFrame:
    """The last running count written for each key."""
    return read_batches(spark, target).groupBy("key").agg(F.max("cnt").alias("cnt"))
