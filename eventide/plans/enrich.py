"""Enrich behaviour rows through a slow lookup, then count rows per returned key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators.enrich import async_enrich, sample_key_lookup
from eventide.sources.tables import read_table

# Lookup limits: 20 calls in flight per task, 10 s per call.
CAPACITY = 20
TIMEOUT_S = 10.0


def enrich_key_counts(behavior: DataFrame, lookup=sample_key_lookup, capacity: int = CAPACITY,
                      timeout_s: float = TIMEOUT_S, ordered: bool = True) -> DataFrame:
    """(key, cnt): rows per key returned by the lookup, every input row included."""
    keyed = async_enrich(behavior, lookup, ["user_id"], "key string", capacity, timeout_s, ordered)
    return keyed.groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))


def async_enrich_key_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_key_counts(read_table(spark, base_dir, "user_behavior"))


# Reference SQL (DuckDB dialect) over views named after the raw tables.
ASYNC_ENRICH_KEY_COUNTS_SQL = """
SELECT 'key-' || CAST(user_id % 10 AS VARCHAR) AS key, count(*) AS cnt FROM user_behavior GROUP BY 1
"""
