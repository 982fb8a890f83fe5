"""Column expressions: parsing, JSON codecs, time labels and tokenizers."""

from pyspark.sql import Column, DataFrame, functions as F


def bind_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated once per row.

    An expensive value (a parsed JSON document, a token array) used by several
    fields and by a filter would otherwise be substituted into every use when
    the optimizer pushes the filter down. Producing it through a one-element
    generator keeps it a single column that filters cannot be pushed past.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
