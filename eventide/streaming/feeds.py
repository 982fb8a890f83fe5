"""Continuous window join of the grade and salary feeds.

Both feeds carry a watermark on their timestamp; rows join on name and the
tumbling window they fall in, so a pair is emitted as soon as both rows have
arrived and the join state of a window is dropped once the watermark passes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.sinks.files import write_batch
from eventide.streaming._run import start


def start_grade_salary_join(spark: SparkSession, grades: DataFrame, salaries: DataFrame, target: str,
                            checkpoint: str, size: str = "2 seconds", delay: str = "2 seconds",
                            trigger_seconds: float | None = None, available_now: bool = False):
    g = grades.withWatermark("ts", delay).select("name", "grade", F.window("ts", size).alias("w"))
    s = salaries.withWatermark("ts", delay).select(F.col("name").alias("s_name"), "salary",
                                                   F.window("ts", size).alias("s_w"))
    joined = g.join(s, (g["name"] == s["s_name"]) & (g["w"] == s["s_w"])).select("name", "grade", "salary")
    return start(joined.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: write_batch(df, target, bid)), checkpoint, trigger_seconds, available_now)
