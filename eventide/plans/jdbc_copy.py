"""Table-to-table copies between relational databases over JDBC.

``copy_table`` reads the source table by query in parallel ranges of a
numeric column (bounds taken from the table itself) and appends the rows to
the target in batched inserts, matching columns by name. ``start_poll_copy``
re-reads the whole source table on a fixed tick and appends each snapshot,
labelled with consecutive poll ids from 0; a failed read stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sinks.jdbc import DEFAULT_BATCH_SIZE, jdbc_append
from eventide.sources.jdbc import behavior_query, jdbc_poll, jdbc_scan

POLL_SECONDS = 10


def copy_table(spark: SparkSession, source_url: str, target_url: str, target_table: str,
               query: str, partition_column: str, num_partitions: int,
               source_properties: dict | None = None, target_properties: dict | None = None,
               batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Copy the rows of ``query`` into ``target_table``; returns the rows read."""
    low, high = jdbc_scan(spark, source_url,
                       f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({query}) b",
                       source_properties).first()
    rows = jdbc_scan(spark, source_url, query, source_properties, partition_column,
                     low or 0, (high or 0) + 1, num_partitions)
    jdbc_append(rows, target_url, target_table, target_properties, batch_size)
    return rows


def copy_behavior_table(spark: SparkSession, source_url: str, source_table: str, target_url: str,
                        target_table: str, num_partitions: int = 8, source_properties: dict | None = None,
                        target_properties: dict | None = None) -> DataFrame:
    """Copy the behaviour table (ts stored as ``timestamp``) split into ranges of user_id."""
    return copy_table(spark, source_url, target_url, target_table, behavior_query(source_url, source_table),
                      "user_id", num_partitions, source_properties, target_properties)


def start_poll_copy(spark: SparkSession, source_url: str, source_table: str, target_url: str, target_table: str,
                    checkpoint: str, interval_s: int = POLL_SECONDS, source_properties: dict | None = None,
                    target_properties: dict | None = None):
    """Every ``interval_s`` seconds, append the whole source table, tagged with its poll_id, to the target."""

    def append(snapshot: DataFrame, _poll_id: int) -> None:
        cols = ["poll_id", "user_id", "item_id", "category_id", "behavior", "timestamp"]
        jdbc_append(snapshot.select(*cols), target_url, target_table, target_properties)

    return jdbc_poll(spark, source_url, behavior_query(source_url, source_table), append, interval_s,
                     source_properties, checkpoint)


