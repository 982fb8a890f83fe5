"""Continuous ingestion of line files into parsed tables, with quarantine.

New immutable files in a folder are picked up once each; every micro-batch is
parsed once and written to the target and quarantine tables under its batch
id. A restart resumes from the checkpoint: a batch that was planned but not
committed is replayed and rewrites its own partition, so no line is lost or
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.parsing import LOG_EVENT_COLUMNS, parse_access_log, parse_behavior_words
from eventide.schemas import LINE
from eventide.sinks.files import write_batch
from eventide.sources.files import stream_files, stream_text_lines
from eventide.streaming._run import start

CHECKPOINT_SECONDS = 30
BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def start_log_ingest(spark: SparkSession, source_dir: str, target: str, quarantine: str, checkpoint: str,
                     fmt: str = "parquet", trigger_seconds: float = CHECKPOINT_SECONDS,
                     available_now: bool = False, max_files_per_trigger: int | None = None):
    """Ingest access-log line files (line_id, received_at, value) into parsed events.

    Accepted lines go to ``target`` with line_id and the parsed fields; rejected
    lines go to ``quarantine`` with line_id and value.
    """
    lines = stream_files(spark, source_dir, LINE, fmt, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_log(batch).persist()
        write_batch(parsed.where("_ok").select(*LOG_EVENT_COLUMNS), target, batch_id)
        write_batch(parsed.where(~F.col("_ok")).select("line_id", "value"), quarantine, batch_id)
        parsed.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, trigger_seconds, available_now)


def start_behavior_file_parse(spark: SparkSession, source_dir: str, target: str, quarantine: str,
                              checkpoint: str, trigger_seconds: float | None = None, available_now: bool = False,
                              max_files_per_trigger: int | None = None):
    """Parse each new line of behaviour text files, splitting on non-word characters.

    Lines of at most one token are skipped; lines with 2 to 4 tokens or bad
    numbers go to ``quarantine`` with their text.
    """
    lines = stream_text_lines(spark, source_dir, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_behavior_words(batch).persist()
        write_batch(parsed.where("_ok").select(*BEHAVIOR_COLUMNS), target, batch_id)
        write_batch(parsed.where(~F.col("_ok") & ~F.col("_skip")).select("value"), quarantine, batch_id)
        parsed.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, trigger_seconds, available_now)
