"""Declare a source and a sink by options and run one continuous SQL query between them.

Source options: ``format``, ``path`` (optional), ``schema`` (StructType or DDL,
required for file sources: nothing is inferred), ``options`` (dict), ``view``
(the name the SQL reads) and ``decode`` (optional: 'behavior_json' exposes the
accepted rows of a behaviour message frame, one per message position, with
repeated positions dropped).

Sink options: ``format`` ('parquet', 'json', 'csv', 'memory', 'kafka', ...),
``path``, ``mode`` ('append', 'update' or 'complete'), ``key`` (for updating
results written to files: the column the table is upserted on) and
``options``. Updating results never go to an append-only file sink: they are
upserted by key, or the query is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions.behavior_json import BEHAVIOR_FIELDS, decode_behavior
from eventide.sinks.files import upsert_partitions
from eventide.streaming._run import start

FILE_FORMATS = {"parquet", "json", "csv", "orc", "text"}


def declare_source(spark: SparkSession, source: dict) -> DataFrame:
    reader = spark.readStream.format(source["format"])
    if source.get("schema") is not None:
        reader = reader.schema(source["schema"])
    for k, v in (source.get("options") or {}).items():
        reader = reader.option(k, v)
    df = reader.load(source["path"]) if source.get("path") else reader.load()
    if source.get("decode") == "behavior_json":
        df = decode_behavior(df).where("_ok").select("topic", "partition", "offset", "timestamp", *BEHAVIOR_FIELDS)
        df = df.dropDuplicates(["topic", "partition", "offset"])
    df.createOrReplaceTempView(source["view"])
    return df


def run_sql_pipeline(spark: SparkSession, source: dict, sink: dict, sql: str, checkpoint: str,
                     trigger_seconds: float | None = None, available_now: bool = False):
    """Start the continuous query ``sql`` from the declared source into the declared sink."""
    declare_source(spark, source)
    result = spark.sql(sql)
    mode = sink.get("mode", "append")
    fmt = sink["format"]
    if fmt in FILE_FORMATS and mode != "append":
        key = sink.get("key")
        if not key:
            raise ValueError("an updating result needs a key to be upserted into a file table")

        def upsert(batch: DataFrame, _batch_id: int) -> None:
            upsert_partitions(batch, sink["path"], key)

        writer = result.writeStream.outputMode("update").foreachBatch(upsert)
    else:
        writer = result.writeStream.format(fmt).outputMode(mode)
        for k, v in (sink.get("options") or {}).items():
            writer = writer.option(k, v)
        if sink.get("path"):
            writer = writer.option("path", sink["path"])
        if fmt == "memory":
            writer = writer.queryName(sink["name"])
    return start(writer, checkpoint, trigger_seconds, available_now)
