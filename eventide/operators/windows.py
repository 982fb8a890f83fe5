"""Event-time windows over epoch-millisecond columns.

Windows are aligned to the epoch and half-open, [start, start + size). A
sliding window of ``size`` starting every ``slide`` holds each instant in
``size / slide`` windows.

Counting in sliding windows starts from counts per (key, slide bucket), which
collapse repeats and hot keys before any fan-out. A key's count changes only
when one of its buckets enters or leaves the window, so it is worked out once
for each run of windows between two such changes. The runs are then expanded
into windows: each row appears once, with its final count, and needs neither a
second aggregation nor a shuffle, as each key's buckets were gathered first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.functions.timefmt import floor_to


# Window sizes in a span of windows that one task ranks for a group: shorter spans deal
# a large group to more tasks, longer ones copy fewer bucket counts into two spans.
SPAN_SIZES = 4


def fanout_partitions(df: DataFrame) -> int:
    """Partitions for a stage whose output is much larger than its input: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def window_starts(t_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window containing ``t_ms``."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = floor_to(t_ms, slide_ms)
    return F.sequence(last - F.lit(size_ms - slide_ms), last, F.lit(slide_ms))


def _count_runs(partial: DataFrame, keys: Sequence[str], size_ms: int) -> DataFrame:
    """Rows (*keys, _from, _to, _n): ``_n`` rows lie in each window that starts in [_from, _to).

    ``partial`` has one row per key and bucket: its count ``_n``, and ``_first``, the
    first window start that holds it. It leaves the windows ``size_ms`` later.
    """
    changes = partial.select(*keys, F.inline(F.array(
        F.struct(F.col("_first").alias("_from"), F.col("_n").alias("_change")),
        F.struct((F.col("_first") + F.lit(size_ms)).alias("_from"), (-F.col("_n")).alias("_change")))))
    # Changes at the same moment are peers: each sees their full sum, and all but the last have no length.
    by_time = Window.partitionBy(*keys).orderBy("_from")
    return (changes.select(*keys, "_from", F.lead("_from").over(by_time).alias("_to"),
                           F.sum("_change").over(by_time).alias("_n"))
                   .where((F.col("_to") > F.col("_from")) & (F.col("_n") > 0)))


def sliding_counts(df: DataFrame, keys: Sequence[str], t_ms: str, size_ms: int, slide_ms: int,
                   count_col: str = "cnt", weight: str | None = None, near: Sequence[str] = ()) -> DataFrame:
    """Rows (window_start, window_end, *keys, count) for every window with rows.

    ``weight`` names a column of row multiplicities (default: each row counts once).

    ``near`` names some of the keys, for a ranking of the counts that agree on them:
    these meet in one task for each span of windows. The rows then also have that
    ``span``, and grouping them by (*near, window, span) takes no further shuffle.
    """
    if near and weight is not None:
        raise ValueError("near keys need counts without weights")
    keys, span_ms = list(keys), SPAN_SIZES * size_ms
    bucketed = df.select(*keys, floor_to(F.col(t_ms), slide_ms).alias("_bucket"),
                         (F.col(weight) if weight else F.lit(1)).alias("_w"))
    partial = (bucketed.where(F.col("_bucket").isNotNull())
                       .groupBy(*keys, "_bucket").agg(F.sum("_w").alias("_n"))
                       .withColumn("_first", F.col("_bucket") - F.lit(size_ms - slide_ms)))
    gathered_by, partitions = keys, fanout_partitions(df)
    if near:
        # A bucket counts in the windows of one span, or of two where they meet.
        spans = F.sequence(floor_to("_first", span_ms), floor_to("_bucket", span_ms), F.lit(span_ms))
        partial = partial.select("*", F.explode(spans).alias("span"))
        gathered_by, keys = ["span", *near], ["span", *keys]
        partitions *= 2  # these tasks also sort what they expand, to rank it
    if keys:
        # Gather each key's buckets in one task, where they fan out with no second
        # shuffle. The partition count is explicit so that adaptive execution, seeing
        # only the small pre-fan-out input, does not coalesce the fan-out into a few tasks.
        partial = partial.repartition(partitions, *gathered_by)
    if keys and weight is None:
        runs = _count_runs(partial, keys, size_ms)
        if near:
            runs = (runs.withColumn("_from", F.greatest("_from", "span"))
                        .withColumn("_to", F.least("_to", F.col("span") + F.lit(span_ms)))
                        .where(F.col("_from") < F.col("_to")))
        starts = F.sequence(F.col("_from"), F.col("_to") - F.lit(slide_ms), F.lit(slide_ms))
        out = runs.select(*keys, F.explode(starts).alias("window_start"), F.col("_n").alias(count_col))
    else:
        # Without keys there are few buckets. Weights may be null or cancel out, so each window sums its own.
        starts = F.sequence(F.col("_first"), F.col("_bucket"), F.lit(slide_ms))
        expanded = partial.select(*keys, "_n", F.explode(starts).alias("window_start"))
        out = expanded.groupBy("window_start", *keys).agg(F.sum("_n").cast("long").alias(count_col))
    return out.select("window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), *keys, count_col)


def tumbling_start(t_ms: Column, size_ms: int) -> Column:
    return floor_to(t_ms, size_ms)


def tumbling_counts(df: DataFrame, keys: Sequence[str], t_ms: str, size_ms: int,
                    count_col: str = "cnt", count_of: str | None = None) -> DataFrame:
    """Rows (window_start, window_end, *keys, count) of tumbling windows with rows.

    ``count_of`` counts non-null values of that column instead of rows.
    """
    keys = list(keys)
    agg = F.count(F.col(count_of)) if count_of else F.count(F.lit(1))
    out = (df.withColumn("window_start", tumbling_start(F.col(t_ms), size_ms))
             .groupBy("window_start", *keys).agg(agg.alias(count_col)))
    return out.select("window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), *keys, count_col)


def as_timestamps(df: DataFrame, *cols: str) -> DataFrame:
    """Turn epoch-millisecond columns into TIMESTAMP columns of the same names."""
    for c in cols:
        df = df.withColumn(c, F.timestamp_millis(F.col(c)))
    return df
