"""Helpers for costly column expressions and for steps saved along the way."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def compute_once(column: Column) -> Column:
    """The same values, in a form that filters on them can't be pushed through.

    The optimizer moves a filter below the projection that computes its column
    by copying the expression, and all that it is made of, once for each use.
    It leaves expressions that aren't deterministic where they are.
    """
    return F.when(F.spark_partition_id() >= 0, column)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query inside as soon as it ends.

    For steps that are saved with ``checkpoint()``: what was shuffled to make
    them isn't read again, and would fill the disks until the job ends.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
