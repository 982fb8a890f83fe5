"""Kafka topics as message frames (topic, partition, offset, timestamp, key, value).

Reading and writing go through Spark's Kafka connector, which must be on the
classpath of the cluster. All decoding and routing logic works on the frame
shape and is independent of where the frames come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FRAME_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Stream a topic from the earliest offset (when the checkpoint holds none) as message frames.

    Positions are committed with the query's checkpoint, so a restart resumes
    after the last committed micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*FRAME_COLUMNS)


def read_topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                     options: dict | None = None) -> DataFrame:
    """Read a topic's current contents, earliest to latest, as a bounded frame."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest").option("endingOffsets", "latest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*FRAME_COLUMNS)
