"""Deduplication: exact repeats, repeated message positions, latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

POSITION = ["topic", "partition", "offset"]



def one_per_position(df: DataFrame, position: Sequence[str] = POSITION) -> DataFrame:
    """Keep one row per message position.

    Copies delivered at one position are identical rows, so a plain
    ``distinct`` keeps exactly one per position. It plans as a hash aggregate
    with map-side combine even when rows carry binary payloads, where keeping
    the first row per position would need a sort-based aggregate.
    """
    return df.distinct()


def latest_per_key(df: DataFrame, key: Sequence[str], seq: str) -> DataFrame:
    """Keep the row with the largest ``seq`` per key (the last to arrive).

    Written as an aggregate of ``max_by`` rather than a window, so it combines
    map-side: each task forwards one candidate per key before the shuffle, and
    a key re-sent millions of times never gathers in one place.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(seq)).alias("_last")
    return df.groupBy(*key).agg(packed).select(*key, "_last.*")
