"""Arrival-order state computed over a whole table without a global sort.

Running aggregates in arrival order (the watermark before each row, a running
count per word, a running total) would be one window over the whole arrival
order, sending every row of a key, or of the table, to one task. Instead the
arrival order is cut into blocks:

1. within each (key, block), a running aggregate over the rows up to r;
2. per (key, block), its total; per (key, block), the total over all earlier
   blocks of the key (for an unkeyed aggregate this step runs again in two
   levels, blocks within super-blocks, then super-blocks);
3. the result for r combines (1) and (2).

Blocks are ranges of an arrival key, so a block of a unique integer key holds
at most ``block_size`` rows, and the only single-task step runs over one row
per super-block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

SUPER_BLOCK = 4096
_AGG = {"max": F.max, "sum": F.sum, "min": F.min}
_COMBINE = {
    "max": lambda a, b: F.greatest(a, b),
    "min": lambda a, b: F.least(a, b),
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
}


def _prior_blocks(blocks: DataFrame, keys: list[str], block: str, value: str, out: str, how: str,
                  super_block: int = SUPER_BLOCK) -> DataFrame:
    """For each (keys, block) row, the aggregate of ``value`` over the key's earlier blocks (null for none)."""
    agg = _AGG[how]
    if keys:
        w = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
        return blocks.select(*keys, block, agg(value).over(w).alias(out))
    sb = blocks.withColumn("_sb", F.floor(F.col(block) / F.lit(super_block)))
    within = Window.partitionBy("_sb").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sb = sb.withColumn("_in_sb", agg(value).over(within))
    supers = sb.groupBy("_sb").agg(agg(value).alias("_sb_tot"))
    before = Window.orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    supers = supers.select("_sb", agg("_sb_tot").over(before).alias("_before_sb"))
    combined = sb.join(supers, "_sb").select(
        block, F.col("_in_sb"), F.col("_before_sb"))
    both_null = F.col("_in_sb").isNull() & F.col("_before_sb").isNull()
    return combined.select(block, F.when(both_null, None).otherwise(
        _COMBINE[how](F.col("_in_sb"), F.col("_before_sb"))).alias(out))


def save_for_reuse(df: DataFrame) -> DataFrame:
    """Save ``df`` under the session's checkpoint folder and read it back, cutting its lineage.

    The scan needs its input twice (per row, then per block); saving the
    narrow rows once avoids scanning and parsing the raw input twice more.
    Without a checkpoint folder the input is recomputed instead.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)


def running_aggregate(df: DataFrame, value: str, out: str, block: Column, order: Sequence[str],
                      keys: Sequence[str] = (), how: str = "max", inclusive: bool = False,
                      materialize: bool = False, super_block: int = SUPER_BLOCK) -> DataFrame:
    """Add ``out``: ``how`` ('max', 'min' or 'sum') of ``value`` over the key's rows up to each row.

    Rows are ordered by ``block`` (a non-decreasing function of the arrival
    order), then by ``order``, which must make the order total within a key;
    key values must be non-null. ``inclusive`` counts the row itself; otherwise only rows strictly before it
    (null when there are none). ``materialize`` saves the input once (see
    ``save_for_reuse``) when it is expensive to recompute.
    """
    keys = list(keys)
    agg = _AGG[how]
    df = df.withColumn("_blk", block)
    if materialize:
        df = save_for_reuse(df)
    end = 0 if inclusive else -1
    w = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    # Block totals are combined before their shuffle. With ``materialize`` they and the
    # rows both read the saved input rather than scanning and parsing the source again.
    blocks = df.groupBy(*keys, "_blk").agg(agg(value).alias("_blk_tot"))
    df = df.withColumn("_in_blk", agg(value).over(w))
    prior = _prior_blocks(blocks, keys, "_blk", "_blk_tot", "_before_blk", how, super_block)
    both_null = F.col("_in_blk").isNull() & F.col("_before_blk").isNull()
    result = F.when(both_null, None).otherwise(_COMBINE[how](F.col("_in_blk"), F.col("_before_blk")))
    return (df.join(prior, [*keys, "_blk"])
              .withColumn(out, result)
              .drop("_blk", "_in_blk", "_before_blk"))


def max_before(df: DataFrame, value: str, out: str, block: Column, order: Sequence[str],
               materialize: bool = True, super_block: int = SUPER_BLOCK) -> DataFrame:
    """The largest ``value`` over all rows strictly before each row, in arrival order."""
    return running_aggregate(df, value, out, block, order, how="max", inclusive=False, materialize=materialize,
                             super_block=super_block)
