"""Publish record frames (topic, key, value[, partition]) to Kafka.

Spark's Kafka sink is at-least-once; records carry their source position so
that a consumer can keep one record per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _with_position_headers(records: DataFrame) -> DataFrame:
    if {"source_partition", "source_offset"} <= set(records.columns):
        headers = F.array(
            F.struct(F.lit("source_partition").alias("key"), F.col("source_partition").cast("string").cast("binary").alias("value")),
            F.struct(F.lit("source_offset").alias("key"), F.col("source_offset").cast("string").cast("binary").alias("value")))
        if "timestamp" in records.columns:
            headers = F.array_union(headers, F.array(F.struct(
                F.lit("source_timestamp").alias("key"),
                F.unix_millis("timestamp").cast("string").cast("binary").alias("value"))))
        return records.withColumn("headers", headers)
    return records


def _frame(records: DataFrame) -> DataFrame:
    cols = [c for c in ("topic", "key", "value", "partition", "headers") if c in records.columns]
    return records.select(*cols)


def kafka_frame(records: DataFrame) -> DataFrame:
    """The columns Spark's Kafka sink writes, with the source position and time as headers."""
    return _frame(_with_position_headers(records))


def publish(records: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Write a bounded frame of records; the topic comes from the ``topic`` column."""
    writer = kafka_frame(records).write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers).option("includeHeaders", "true")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(records: DataFrame, bootstrap_servers: str, checkpoint: str, options: dict | None = None):
    """Continuously publish a streaming frame of records; returns the running query."""
    writer = (kafka_frame(records).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("includeHeaders", "true")
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
