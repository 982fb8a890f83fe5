"""File sources: headerless CSV with a declared schema, text lines, monitored folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventide.schemas import BEHAVIOR
from eventide.session import checkpoint_root

CORRUPT = "_corrupt_record"
# A marker no field holds: only an unquoted empty field reads as null, while a
# quoted empty field ("") reads as the empty string.
_NULL_MARKER = "\u0001"

CSV_READ_OPTIONS = {
    "header": "false", "sep": ",", "quote": '"', "escape": '"', "nullValue": _NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # Quoted fields may hold line breaks; parallelism then comes from the number of files.
    "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
}


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def read_csv_with_status(spark: SparkSession, path: str, schema: T.StructType = BEHAVIOR) -> DataFrame:
    """Headerless CSV by position into ``schema``; ``_corrupt_record`` holds lines that do not fit."""
    return spark.read.schema(_with_corrupt(schema)).options(**CSV_READ_OPTIONS).csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType = BEHAVIOR) -> tuple[DataFrame, DataFrame]:
    """(rows that fit ``schema``, quarantined raw lines) from one declared-schema read."""
    # Parse once and save the parsed rows under the checkpoint folder; both outputs
    # read the saved rows (Spark does not fill the raw-line column of a scan that
    # reads nothing else).
    checkpoint_root(spark)  # a clear error when no shared checkpoint folder is named
    df = read_csv_with_status(spark, path, schema).checkpoint(eager=True)
    names = [f.name for f in schema.fields]
    good = df.where(F.col(CORRUPT).isNull()).select(*names)
    bad = df.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    return good, bad


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of the lines of new files appearing in ``folder``.

    Files must be immutable once visible: a file already seen is never re-read.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of the rows of new ``fmt`` files in ``folder``, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
