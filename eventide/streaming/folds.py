"""Continuous running folds over decoded behaviour messages.

Per behaviour value, the exact sum of user ids (DECIMAL(38,0), no overflow) and
the message count, kept in the aggregation's state and written with every
micro-batch that changes them; the last written total per behaviour is the
fold's current value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.behavior_json import decode_behavior
from eventide.operators.dedup import POSITION
from eventide.sinks.files import read_batches, write_batch
from eventide.streaming._run import start


def start_user_sum_by_type(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str,
                           trigger_seconds: float | None = None,
                           available_now: bool = False):
    decoded = decode_behavior(messages).where("_ok").dropDuplicates(POSITION)
    totals = decoded.groupBy("behavior").agg(
        F.sum(F.col("user_id").cast("decimal(38,0)")).cast("decimal(38,0)").alias("user_id_sum"),
        F.count(F.lit(1)).alias("messages"))
    return start(totals.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, target, bid)), checkpoint, trigger_seconds, available_now)


def latest_totals(spark: SparkSession, target: str) -> DataFrame:
    """The last total written per behaviour (totals only grow in message count)."""
    rows = read_batches(spark, target)
    return rows.groupBy("behavior").agg(F.max_by(F.struct("user_id_sum", "messages"), "messages").alias("t")) \
               .select("behavior", "t.user_id_sum", "t.messages")
