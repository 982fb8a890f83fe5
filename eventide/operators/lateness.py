"""Sliding windows with a watermark, allowed lateness and late rows.

A row arriving with watermark ``W`` (the largest earlier event time minus the
out-of-order bound) counts in each of its windows that has not expired. A
window [s, e) expires once ``e - 1 + lateness <= W``; a row whose every window
has expired is late and goes to the side output instead.

Because expiry is monotone in the window end, the windows a row still counts
in are always the latest ``n`` of its ``size / slide`` windows. Rows are
therefore reduced to (key, slide bucket, n) and counted before any expansion
into windows, exactly as in ``windows.sliding_counts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.timefmt import floor_to
from eventide.operators.windows import fanout_partitions


def live_window_count(t_ms: Column, wm: Column, size_ms: int, slide_ms: int, lateness_ms: int) -> Column:
    """How many of the row's windows (latest first) have not expired under watermark ``wm``."""
    per_row = size_ms // slide_ms
    bucket = floor_to(t_ms, slide_ms)
    # window k (k = 0 is the latest) is live while bucket - k*slide + size - 1 + lateness > wm
    bound = F.ceil((bucket + F.lit(size_ms - 1 + lateness_ms) - wm) / F.lit(slide_ms))
    n = F.least(F.greatest(bound, F.lit(0)), F.lit(per_row))
    return F.when(wm.isNull(), F.lit(per_row)).otherwise(n).cast("int")


def counted_window_counts(df: DataFrame, keys: Sequence[str], t_ms: str, wm: str, size_ms: int,
                          slide_ms: int, lateness_ms: int, count_col: str = "cnt") -> DataFrame:
    """(window_start, window_end, *keys, count) over the windows each row still counts in."""
    keys = list(keys)
    n = live_window_count(F.col(t_ms), F.col(wm), size_ms, slide_ms, lateness_ms)
    reduced = (df.select(*keys, floor_to(F.col(t_ms), slide_ms).alias("_bucket"), n.alias("_live"))
                 .where(F.col("_live") > 0)
                 .groupBy(*keys, "_bucket", "_live").agg(F.count(F.lit(1)).alias("_n")))
    if keys:
        # As in windows.sliding_counts: fan out after gathering by key, in an explicit partition count.
        reduced = reduced.repartition(fanout_partitions(df), *keys)
    starts = F.sequence(F.col("_bucket") - (F.col("_live") - 1) * F.lit(slide_ms), F.col("_bucket"),
                        F.lit(slide_ms))
    out = (reduced.select(*keys, "_n", F.explode(starts).alias("window_start"))
                  .groupBy("window_start", *keys).agg(F.sum("_n").cast("long").alias(count_col)))
    return out.select("window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), *keys,
                      count_col)


def is_late(t_ms: Column, wm: Column, size_ms: int, slide_ms: int, lateness_ms: int) -> Column:
    """True when every window of the row has expired under ``wm``."""
    last_end = floor_to(t_ms, slide_ms) + F.lit(size_ms)
    return F.coalesce(last_end - F.lit(1) + F.lit(lateness_ms) <= wm, F.lit(False))
