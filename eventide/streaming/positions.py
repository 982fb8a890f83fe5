"""Drops messages delivered more than once, remembering ranges of offsets instead of each message.

Offsets rise within a partition, so what was seen of an ordered stream is one
range for each partition, or a few where offsets are missing. A partition that
falls far behind loses nothing, since no time limit is set. Each micro-batch
saves its ranges under its batch id and the next one starts from them, so a
replayed micro-batch finds the same messages new.

Offsets are handled in blocks, so that a source with few partitions still keeps
many tasks busy, and a message is compared with the ranges of its block only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.operators.dedup import POSITION
from eventide.sinks.files import batch_before, write_batch

SOURCE = ["topic", "partition"]
BLOCK_OFFSETS = 4096


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / F.lit(BLOCK_OFFSETS))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """``topic, partition, first, last`` of each unbroken run of offsets within a block."""
    order = Window.partitionBy(*SOURCE, "block").orderBy("offset")
    return (messages.select(*POSITION, _block("offset").alias("block")).repartition(*SOURCE, "block").distinct()
            .withColumn("run", F.col("offset") - F.row_number().over(order))
            .groupBy(*SOURCE, "block", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("block", "run"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    order = Window.partitionBy(*SOURCE).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("first") > reached + 1), F.col("first"))
    return (ranges.withColumn("begin", begins).withColumn("begin", F.max("begin").over(order))
            .groupBy(*SOURCE, F.col("begin").alias("first")).agg(F.max("last").alias("last")))


def _known_blocks(earlier: DataFrame, ranges: DataFrame) -> DataFrame:
    """The earlier ranges, once for each block they reach into, as far as they lie among the offsets of ``ranges``."""
    reach = ranges.groupBy(*SOURCE).agg(F.min("first").alias("low"), F.max("last").alias("high"))
    known = earlier.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "first", "last")
    known = known.join(reach, F.col("topic").eqNullSafe(F.col("_topic")) & (F.col("partition") == F.col("_partition"))
                       & (F.col("first") <= F.col("high")) & (F.col("last") >= F.col("low")))
    known = known.withColumns({"first": F.greatest("first", "low"), "last": F.least("last", "high")})
    return known.select("_topic", "_partition", "first", "last", F.explode(F.sequence(_block("first"), _block("last"))).alias("_block"))


def first_deliveries(messages: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """One row for each position of a micro-batch that no earlier one had; ``seen`` is the folder of the saved ranges.

    ``messages`` is read more than once: persist it if it is costly to compute.
    """
    earlier = batch_before(messages.sparkSession, seen, batch_id)
    new, ranges = messages.dropDuplicates(POSITION), offset_ranges(messages)
    if earlier is not None:
        known = _known_blocks(earlier, ranges)
        new = new.join(known, F.col("topic").eqNullSafe(F.col("_topic")) & (F.col("partition") == F.col("_partition"))
                       & (_block("offset") == F.col("_block")) & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")
        ranges = ranges.unionByName(earlier.select(*SOURCE, "first", "last"))
    write_batch(merge_ranges(ranges), seen, batch_id)
    return new
