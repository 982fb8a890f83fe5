"""Continuous word counts: updating totals, their changelog, and windowed counts.

An updating count is never written to an append-only sink: every micro-batch's
updated totals are written under the batch id, so the sink records every new
count and a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.text import explode_tokens, whitespace_tokens
from eventide.sinks.files import read_batches, write_batch
from eventide.streaming._run import start


def start_continuous_word_count(spark: SparkSession, lines: DataFrame, target: str, checkpoint: str,
                                output_mode: str = "update", trigger_seconds: float | None = None,
                                available_now: bool = False):
    """Keep a count per white-space token (case kept) and write every updated count with its batch id."""
    if output_mode not in ("update", "complete"):
        raise ValueError("a continuously updated count cannot be written to an append-only sink")
    words = explode_tokens(lines, whitespace_tokens("value", lower=False))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return start(counts.writeStream.outputMode(output_mode).foreachBatch(write), checkpoint, trigger_seconds,
                 available_now)


def latest_counts(spark: SparkSession, target: str) -> DataFrame:
    """The last count written for every word (counts never decrease)."""
    return read_batches(spark, target).groupBy("word").agg(F.max("cnt").alias("cnt"))


CHANGELOG_SCHEMA = "is_add boolean, word string, cnt long, step int"


def _changes(word_key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (word,) = word_key
    old = state.get[0] if state.exists else 0
    k = sum(len(pdf) for pdf in batches)
    new = old + k
    state.update((new,))
    rows = [(False, word, old, 0)] if old > 0 else []
    rows.append((True, word, new, 1))
    yield pd.DataFrame(rows, columns=["is_add", "word", "cnt", "step"])


def start_word_count_changelog(spark: SparkSession, lines: DataFrame, target: str, checkpoint: str,
                               trigger_seconds: float | None = None, available_now: bool = False,
                               write=write_batch):
    """Write (is_add, word, cnt) changes: a retraction of the old count before each new count.

    Changes are grouped per micro-batch; within a batch a word's retraction
    (step 0) precedes its addition (step 1). ``write(df, target, batch_id)``
    writes a micro-batch; ``sinks.files.write_additions`` keeps only additions.
    """
    words = explode_tokens(lines, whitespace_tokens("value", lower=False))
    changes = words.groupBy("word").applyInPandasWithState(
        _changes, CHANGELOG_SCHEMA, "cnt long", "append", GroupStateTimeout.NoTimeout)
    return start(changes.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: write(df, target, bid)), checkpoint, trigger_seconds, available_now)


def start_windowed_word_count(spark: SparkSession, lines: DataFrame, target: str, checkpoint: str,
                              size: str = "5 seconds", trigger_seconds: float | None = None,
                              available_now: bool = False):
    """Counts per lower-cased white-space token in tumbling windows of arrival time, written as windows close."""
    words = explode_tokens(lines.withWatermark("received_at", "0 seconds"), whitespace_tokens("value"),
                           keep=["received_at"])
    counts = words.groupBy(F.window("received_at", size), "word").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        "word", "cnt")
    return start(out.writeStream.outputMode("append").foreachBatch(lambda df, bid: write_batch(df, target, bid)),
                 checkpoint, trigger_seconds, available_now)
