"""Top-N per group and ranking reports.

``top_n_per_group`` is written as ``row_number() <= n`` over a window, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle: each map task
forwards at most ``n`` rows per group, so a group with millions of candidates
never travels whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` with ranks from 1.

    ``order`` must be a total order within a group (add a tie-breaker column).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast(rank_type)))


def render_ranking(ranked: DataFrame, group: str, header: Column, line: Column, rank_col: str = "rank",
                   report_col: str = "report") -> DataFrame:
    """One text block per group: ``header`` then one ``line`` per rank, ascending, joined by line feeds.

    Each group holds at most N ranked rows, so collecting them is bounded.
    """
    lines = ranked.groupBy(group).agg(
        F.first(header).alias("_header"),
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("_lines"))
    body = F.transform(F.col("_lines"), lambda x: x["l"])
    return lines.select(group, F.array_join(F.concat(F.array(F.col("_header")), body), "\n").alias(report_col))
