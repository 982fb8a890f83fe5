"""File sinks: delimited export, micro-batch tables and keyed upserts.

Micro-batch writers are idempotent on the batch id: a replayed batch rewrites
its own partition instead of adding rows, so a restart after a failure never
duplicates output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_WRITE_OPTIONS = {
    "header": "false", "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with headerless comma-separated text.

    Nulls are empty fields, empty strings are written as "", values are quoted
    (inner quotes doubled) only when they hold a comma, quote or line break,
    and spaces and case are kept. ``single_file`` funnels the write through one
    task and is meant for small outputs only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path``/batch_id=<id>, replacing any earlier attempt of it."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All micro-batches written by ``write_batch``, with their ``batch_id``."""
    return spark.read.format(fmt).load(path)


def batch_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What ``write_batch`` saved for the micro-batch before this one, or None if there was none."""
    earlier = f"{path.rstrip('/')}/batch_id={batch_id - 1}"
    return spark.read.parquet(earlier) if path_exists(spark, earlier) else None


def partition_values(spark: SparkSession, path: str, key: str) -> list[int]:
    """Values of the integer ``key`` that a table partitioned by it holds, from one listing of its folder."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    names = [status.getPath().getName() for status in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
    return [int(name.removeprefix(f"{key}=")) for name in names if name.startswith(f"{key}=")]


def upsert_partitions(updates: DataFrame, path: str, key: str) -> None:
    """Replace the rows of ``path`` whose ``key`` appears in ``updates``; keep all others.

    The table is partitioned by ``key`` and written with dynamic partition
    overwrite, so only the partitions of updated keys are rewritten and a
    replayed write leaves the table unchanged.
    """
    # Keyed upserts carry one row per key: gather each key's rows into one task
    # so that every replaced partition is written as a single file.
    (updates.repartition(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(key).parquet(path))



def seed_table(df: DataFrame, path: str, key: str) -> None:
    """Create a new keyed table from existing rows (partitioned by ``key``); an existing path is an error."""
    df.write.mode("errorifexists").partitionBy(key).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_additions(changes: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Consume one micro-batch of a changelog: keep the additions, ignore the retractions."""
    write_batch(changes.where("is_add").drop("is_add"), path, batch_id, fmt)
