"""User aggregates with a mergeable accumulator, per key and per window.

A user aggregate defines ``create() -> acc``, ``add(acc, rows) -> acc`` (rows is
a pandas DataFrame of the input columns for one key), ``merge(a, b) -> acc`` and
``result(acc) -> tuple``. Built-in aggregates come first; this is for folds
they cannot express.

Each task folds its rows into one accumulator per key (``mapInPandas``); only
those partial accumulators are shuffled by key, sorted within each partition,
and merged run by run in one pass per partition (``mapInPandas``, constant
memory). A key's merge run holds one small partial per map task, never the
key's rows, so a hot key costs no more than any other.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from eventide.operators.windows import window_starts


class UserAggregate(Protocol):
    def create(self): ...
    def add(self, acc, rows: pd.DataFrame): ...
    def merge(self, a, b): ...
    def result(self, acc) -> tuple: ...


def _key_of(values) -> tuple:
    return tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in values)


def mergeable_aggregate(df: DataFrame, keys: Sequence[str], inputs: Sequence[str], agg: UserAggregate,
                        result_schema: str) -> DataFrame:
    """(keys..., result fields) per key, from partial accumulators merged across tasks."""
    keys, inputs = list(keys), list(inputs)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_acc", T.BinaryType(), False)])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for key, rows in pdf.groupby(keys, dropna=False, sort=False):
                key = _key_of(key if isinstance(key, tuple) else (key,))
                acc = accs[key] if key in accs else agg.create()
                accs[key] = agg.add(acc, rows[inputs])
        out = [(*k, pickle.dumps(a)) for k, a in accs.items()]
        yield pd.DataFrame(out, columns=[*keys, "_acc"])

    result_struct = T._parse_datatype_string(result_schema)
    out_schema = T.StructType([*key_fields, *result_struct.fields])

    def merge_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Partials arrive sorted by key: merge a run of equal keys, emit, move on.
        current, acc, out = None, None, []
        for pdf in batches:
            for row in pdf.itertuples(index=False, name=None):
                key, blob = _key_of(row[:-1]), row[-1]
                part = pickle.loads(blob)
                if key == current:
                    acc = agg.merge(acc, part)
                else:
                    if current is not None:
                        out.append((*current, *agg.result(acc)))
                    current, acc = key, part
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=out_schema.fieldNames())
                out = []
        if current is not None:
            out.append((*current, *agg.result(acc)))
        if out:
            yield pd.DataFrame(out, columns=out_schema.fieldNames())

    parts = df.select(*keys, *inputs).mapInPandas(partials, partial_schema)
    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merge_sorted, out_schema)


def window_aggregate(df: DataFrame, t_ms: str, size_ms: int, slide_ms: int, keys: Sequence[str],
                     inputs: Sequence[str], agg: UserAggregate, result_schema: str) -> DataFrame:
    """Apply a user aggregate to all rows of each sliding window (and key), with the window bounds.

    Output: window_start, window_end (epoch ms), keys..., result fields.
    """
    assigned = df.select(*keys, *inputs, F.explode(window_starts(F.col(t_ms), size_ms, slide_ms)).alias("window_start"))
    out = mergeable_aggregate(assigned, ["window_start", *keys], inputs, agg, result_schema)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size_ms)).select(
        "window_start", "window_end", *keys, *[f.name for f in T._parse_datatype_string(result_schema).fields])


class CountAggregate:
    """Sample user aggregate: counts rows (accumulator is an integer)."""

    def create(self):
        return 0

    def add(self, acc, rows):
        return acc + len(rows)

    def merge(self, a, b):
        return a + b

    def result(self, acc):
        return (acc,)
