"""Relational tables over JDBC: ranged parallel scans and periodic full-table polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F



def quoted(url: str, name: str) -> str:
    """A column name as the database at ``url`` quotes it; MySQL reads double quotes as text."""
    mark = "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    return f"{mark}{name}{mark}"


def behavior_query(url: str, table: str) -> str:
    """The behaviour table, which stores ts under ``timestamp``."""
    return f"SELECT user_id, item_id, category_id, behavior, {quoted(url, 'timestamp')} FROM {table}"


def jdbc_scan(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 1) -> DataFrame:
    """Run ``query`` once and return its rows, split into ``num_partitions`` ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def poll_snapshots(spark: SparkSession, read_snapshot, on_snapshot, interval_s: int = 10,
                   checkpoint: str | None = None):
    """Call ``read_snapshot()`` every ``interval_s`` seconds and hand each snapshot to ``on_snapshot``.

    A one-row-per-tick rate source drives the polls; each micro-batch reads the
    source once and calls ``on_snapshot(snapshot_df, poll_id)`` with the
    snapshot tagged by ``poll_id``, consecutive from 0 across restarts of the
    same checkpoint. A failed read raises and stops the query.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def poll(_tick: DataFrame, batch_id: int) -> None:
        snapshot = read_snapshot()
        on_snapshot(snapshot.withColumn("poll_id", F.lit(batch_id).cast("long")), batch_id)

    writer = ticks.writeStream.foreachBatch(poll).trigger(processingTime=f"{interval_s} seconds")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def jdbc_poll(spark: SparkSession, url: str, query: str, on_snapshot, interval_s: int = 10,
              properties: dict | None = None, checkpoint: str | None = None):
    """Re-read ``query`` in full every ``interval_s`` seconds (see ``poll_snapshots``)."""
    return poll_snapshots(spark, lambda: jdbc_scan(spark, url, query, properties), on_snapshot, interval_s,
                          checkpoint)
