"""Frequent items from small, mergeable Misra-Gries summaries.

Each task folds its rows into a summary of at most ``k`` counters: counts are
added, and whenever the summary grows past ``k`` the (k+1)-th largest count is
subtracted from every counter and the non-positive ones are dropped. Merging
two summaries is the same step applied to their sum (Agarwal et al.,
"Mergeable Summaries", PODS 2012), so the per-task summaries are combined by a
grouped sum followed by one more reduction. Every estimate undercounts its
true count by at most N / (k + 1), where N is the number of items, whatever
the row order or split between tasks.

Only the summaries (``k`` rows per task) are shuffled; no task ever holds more
than ``2k`` counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

_TOTAL = "__total__"


def _reduce(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {w: c - cut for w, c in counts.items() if c > cut}


def _summaries(k: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for pdf in batches:
            items = pdf["item"].dropna()
            total += len(items)
            for item, c in items.value_counts().items():
                counts[item] = counts.get(item, 0) + int(c)
            if len(counts) > 2 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        yield pd.DataFrame({"item": list(counts) + [None], "cnt": list(counts.values()) + [total],
                            "is_total": [False] * len(counts) + [True]})
    return fold


def _attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a broadcast equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def misra_gries(items: DataFrame, item_col: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Merged summary (item, est) with undercount at most N/(k+1), and the one-row total N."""
    src = items.select(F.col(item_col).cast("string").alias("item"))
    parts = src.mapInPandas(_summaries(k), "item string, cnt long, is_total boolean")
    total = parts.where("is_total").agg(F.sum("cnt").alias("n"))
    merged = parts.where(~F.col("is_total")).groupBy("item").agg(F.sum("cnt").alias("cnt"))
    # The (k+1)-th largest merged count, subtracted once more to bound the summary at k counters.
    cut = (merged.orderBy(F.col("cnt").desc()).limit(k + 1)
                 .agg(F.when(F.count(F.lit(1)) > k, F.min("cnt")).otherwise(F.lit(0)).alias("cut")))
    est = (_attach_scalar(merged, cut)
                 .select("item", (F.col("cnt") - F.col("cut")).alias("est"))
                 .where(F.col("est") > 0))
    return est, total


def frequent_items(items: DataFrame, item_col: str, support: float, error: float,
                   out_item: str = "item", out_est: str = "est_cnt") -> DataFrame:
    """Items whose count may reach ``support`` * N, with estimates within ``error`` * N.

    Lists every item of true count >= support*N and none below (support - error)*N.
    Requires error <= support / 2.
    """
    if not 0 < error <= support / 2:
        raise ValueError("error must be positive and at most half the support")
    k = int(1 / (error / 2))  # undercount bound N/(k+1) <= error/2 * N
    est, total = misra_gries(items, item_col, k)
    threshold = F.col("n") * F.lit(support - error / 2)
    return (_attach_scalar(est, total)
               .where(F.col("est") >= threshold)
               .select(F.col("item").alias(out_item), F.col("est").cast("long").alias(out_est)))
