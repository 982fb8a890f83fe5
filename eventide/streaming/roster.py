"""Continuous student and score jobs: unbounded and windowed stream-stream joins, and the
latest-version score total as a retract stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.parsing import parse_roster
from eventide.sinks.files import path_exists, read_batches, write_batch
from eventide.streaming._run import start


def split_pairs(pairs: DataFrame, student: str = "student", score: str = "score") -> tuple[DataFrame, DataFrame]:
    """Split a stream of (student, score) struct pairs into a student stream and a score stream."""
    return pairs.select(f"{student}.*"), pairs.select(f"{score}.*")


def parsed_streams(student_lines: DataFrame, score_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = parse_roster(student_lines, score_lines).where("_ok")
    students = valid.where(F.col("kind") == "student").select("seq", "arrived_at", "id", "name")
    scores = valid.where(F.col("kind") == "score").select(
        F.col("seq").alias("score_seq"), F.col("arrived_at").alias("score_arrived_at"), "eid", "sid", "score")
    return students, scores


def start_student_score_join(spark: SparkSession, student_lines: DataFrame, score_lines: DataFrame, target: str,
                             checkpoint: str, trigger_seconds: float | None = None, available_now: bool = False):
    """Unbounded inner join of both streams on id = sid, kept in state for both sides (append mode)."""
    students, scores = parsed_streams(student_lines, score_lines)
    joined = students.join(scores, students["id"] == scores["sid"]).select("id", "name", "eid", "score")
    return start(joined.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: write_batch(df, target, bid)), checkpoint, trigger_seconds, available_now)


def start_student_score_window_join(spark: SparkSession, student_lines: DataFrame, score_lines: DataFrame,
                                    target: str, checkpoint: str, size: str = "10 seconds",
                                    trigger_seconds: float | None = None, available_now: bool = False):
    """Join rows of both streams that arrive in the same tumbling window; state expires with the window."""
    students, scores = parsed_streams(student_lines, score_lines)
    st = students.withWatermark("arrived_at", size).withColumn("w", F.window("arrived_at", size))
    sc = scores.withWatermark("score_arrived_at", size).withColumn("w2", F.window("score_arrived_at", size))
    joined = st.join(sc, (st["id"] == sc["sid"]) & (st["w"] == sc["w2"])).select("id", "name", "eid", "score")
    return start(joined.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: write_batch(df, target, bid)), checkpoint, trigger_seconds, available_now)


CONTRIB_SCHEMA = "delta long, n long"


def _contributions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per student id: scores count once the student exists; earlier scores wait in state."""
    has_student, pending, pending_n = state.get if state.exists else (False, 0, 0)
    frames = [pdf for pdf in batches]
    rows = pd.concat(frames).sort_values("seq") if frames else pd.DataFrame(columns=["seq", "is_student", "score"])
    delta, n = 0, 0
    for is_student, score in zip(rows["is_student"], rows["score"]):
        if is_student:
            if not has_student:
                has_student = True
                delta, n = delta + pending, n + pending_n
                pending, pending_n = 0, 0
        elif has_student:
            delta, n = delta + int(score), n + 1
        else:
            pending, pending_n = pending + int(score), pending_n + 1
    state.update((has_student, pending, pending_n))
    if n:
        yield pd.DataFrame({"delta": [delta], "n": [n]})


def start_score_total_changelog(spark: SparkSession, student_lines: DataFrame, score_lines: DataFrame,
                                target: str, checkpoint: str, trigger_seconds: float | None = None,
                                available_now: bool = False):
    """Write the latest-version total as (is_add, cnt) changes, one partition per micro-batch.

    Contributions are computed per student id in keyed state; each micro-batch
    folds them into the running total, which it reads back from the last
    addition it wrote, and writes (false, old) then (true, new) when the total
    changed. Replaying a batch rewrites the same partition.
    """
    valid = parse_roster(student_lines, score_lines).where("_ok")
    keyed = valid.select("seq", F.coalesce("id", "sid").alias("key"), (F.col("kind") == "student").alias("is_student"),
                         F.coalesce(F.col("score").cast("long"), F.lit(0)).alias("score"))
    contrib = keyed.groupBy("key").applyInPandasWithState(
        _contributions, CONTRIB_SCHEMA, "has_student boolean, pending long, pending_n long", "append",
        GroupStateTimeout.NoTimeout)

    def fold(batch: DataFrame, batch_id: int) -> None:
        totals = batch.agg(F.sum("delta").alias("delta"), F.sum("n").alias("n")).first()
        if not totals or not totals["n"]:
            return
        previous = None
        if path_exists(spark, target):
            earlier = read_batches(spark, target).where(F.col("batch_id") < batch_id)
            last = earlier.where("is_add").orderBy(F.col("batch_id").desc()).select("cnt").first()
            previous = last["cnt"] if last else None
        new = (previous or 0) + totals["delta"]
        if previous is not None and new == previous:
            return
        rows = ([(False, previous)] if previous is not None else []) + [(True, new)]
        write_batch(spark.createDataFrame(rows, "is_add boolean, cnt long"), target, batch_id)

    return start(contrib.writeStream.outputMode("append").foreachBatch(fold), checkpoint, trigger_seconds,
                 available_now)
