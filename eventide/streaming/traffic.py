"""Continuous hourly page views and exact unique visitors, upserted into the traffic table.

Each micro-batch of messages is decoded (undecodable messages skipped), landed
under its batch id partitioned by hour, and then only the hours it touched are
recomputed from everything landed for them: repeated message positions count
once and late messages update their hour. The recomputed hours replace their
rows in the traffic table; every other hour is left as it was. Replaying a
batch lands the same rows and recomputes the same hours, so the table does not
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.behavior_json import decode_behavior
from eventide.functions.timefmt import hour_label_of_seconds
from eventide.operators.dedup import POSITION
from eventide.sinks.files import upsert_partitions
from eventide.streaming._run import start


def start_hourly_traffic_upsert(spark: SparkSession, messages: DataFrame, landed: str, traffic: str,
                                checkpoint: str, trigger_seconds: float | None = None,
                                available_now: bool = False):
    """Keep ``traffic`` (dt, pv, uv; partitioned by dt) current from the message stream."""
    decoded = decode_behavior(messages).where("_ok").select(
        *POSITION, "user_id", hour_label_of_seconds("ts").alias("dt"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # A message's hour follows from its content, so deduplicating on (dt,
        # position) after partitioning by dt needs one shuffle, and each hour of
        # the micro-batch lands as one file.
        rows = batch.repartition("dt").dropDuplicates(["dt", *POSITION])
        batch_path = f"{landed.rstrip('/')}/batch_id={batch_id}"
        rows.write.mode("overwrite").partitionBy("dt").parquet(batch_path)
        # The hours this batch touched, read back from what it landed (no second decode).
        touched = spark.read.parquet(batch_path).select("dt").distinct()
        history = spark.read.parquet(landed).join(touched, "dt", "left_semi")
        hours = (history.dropDuplicates(POSITION).groupBy("dt")
                        .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv")))
        upsert_partitions(hours, traffic, "dt")

    return start(decoded.writeStream.foreachBatch(upsert), checkpoint, trigger_seconds, available_now)


def read_traffic(spark: SparkSession, traffic: str) -> DataFrame:
    return spark.read.parquet(traffic).select("dt", "pv", "uv")


