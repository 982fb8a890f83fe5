"""Window join of the grade and salary feeds on name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators.windows import tumbling_start
from eventide.sources.tables import read_table

JOIN_WINDOW_MS = 2_000


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size_ms: int,
                left_cols, right_cols) -> DataFrame:
    """Pairs of rows with equal ``key`` in the same tumbling window of their timestamps.

    The window id joins the key, so even a key holding a large share of the
    rows splits into one small group per window.
    """
    lw = left.select(key, *left_cols, tumbling_start(F.unix_millis(left_ts), size_ms).alias("_w"))
    rw = right.select(key, *right_cols, tumbling_start(F.unix_millis(right_ts), size_ms).alias("_w"))
    return lw.join(rw, [key, "_w"]).select(key, *left_cols, *right_cols)


def grade_salary_window_join(grades: DataFrame, salaries: DataFrame, size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """(name, grade, salary) for every grade and salary of one name in one window; names compare exactly."""
    return window_join(grades, salaries, "name", "ts", "ts", size_ms, ["grade"], ["salary"])


def grade_salary_window_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return grade_salary_window_join(read_table(spark, base_dir, "grade_feed"),
                                    read_table(spark, base_dir, "salary_feed"))


# Reference SQL (DuckDB dialect) over views named after the raw tables.
GRADE_SALARY_WINDOW_JOIN_SQL = """
SELECT g.name, g.grade, s.salary FROM grade_feed g JOIN salary_feed s
ON g.name = s.name AND epoch_us(g.ts) // 2000000 = epoch_us(s.ts) // 2000000
"""
