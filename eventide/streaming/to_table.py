"""Continuous append of decoded behaviour messages into a table, once per message position.

Repeated deliveries of a position are dropped by ranges of the offsets seen (see
``streaming.positions``), so that no message is lost however late its partition
is. Each micro-batch is written under its batch id (or, for a
database table, through a caller-supplied writer that is idempotent on the
batch id), so a replayed batch or a restart never writes a position twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.behavior_json import BEHAVIOR_FIELDS, decode_behavior
from eventide.operators.dedup import POSITION
from eventide.sinks.files import write_batch
from eventide.streaming._run import start
from eventide.streaming.positions import first_deliveries

TARGET_COLUMNS = ["source_partition", "source_offset", *BEHAVIOR_FIELDS]


def decoded_positions(messages: DataFrame) -> DataFrame:
    """Accepted messages with their position."""
    return decode_behavior(messages).where("_ok").select(*POSITION, *BEHAVIOR_FIELDS)


def _to_target(decoded: DataFrame) -> DataFrame:
    return decoded.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), *BEHAVIOR_FIELDS)


def start_messages_to_table(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str,
                            write: Callable[[DataFrame, str, int], None] = write_batch,
                            trigger_seconds: float | None = None,
                            available_now: bool = False):
    """Append decoded messages to ``target`` by column name, idempotently per micro-batch."""
    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write(_to_target(first_deliveries(batch, batch_id, f"{checkpoint}/positions")), target, batch_id)
        batch.unpersist()

    return start(decoded_positions(messages).writeStream.foreachBatch(land), checkpoint, trigger_seconds, available_now)


def start_raw_strings(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str,
                      trigger_seconds: float | None = None,
                      available_now: bool = False):
    """Consume the topic as text (invalid UTF-8 replaced), one row per position.

    With the Kafka source, a new checkpoint starts from the earliest offset and
    positions are committed with every micro-batch.
    """
    text = messages.select("topic", "partition", "offset", "timestamp",
                           F.make_valid_utf8(F.col("value").cast("string")).alias("value"))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(first_deliveries(batch, batch_id, f"{checkpoint}/positions"), target, batch_id)
        batch.unpersist()

    return start(text.writeStream.foreachBatch(land), checkpoint, trigger_seconds, available_now)
