"""Enrichment through a slow external lookup, with bounded concurrency per task.

``async_enrich`` runs inside ``mapInPandas``: every task keeps at most
``capacity`` lookups in flight on a thread pool, fails when any lookup runs
longer than ``timeout_s``, and yields each batch's results in input order
(``ordered=True``) or as they complete. A lookup that raises or times out fails the task, so Spark retries it
and, when retries run out, fails the job; a partial result is never written.

A lookup takes the row's input values as a tuple and returns a list of output
tuples (zero, one or many rows per input row).
"""

from __future__ import annotations

import concurrent.futures as cf
import itertools
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

Lookup = Callable[[tuple], list]


class LookupTimeout(RuntimeError):
    pass


def _run(rows: list[tuple], lookup: Lookup, capacity: int, timeout_s: float, ordered: bool) -> list:
    """Results of one batch of rows, with at most ``capacity`` lookups in flight.

    Threads take the next row as soon as they are free. Each call is timed in
    its own thread, and watched from here in case it never returns.
    """
    numbers = itertools.count()
    found: list[tuple[int, list]] = []
    running: dict[int, float] = {}

    def work() -> None:
        while (number := next(numbers)) < len(rows):
            running[number] = began = time.monotonic()
            result = lookup(rows[number])
            if time.monotonic() - began > timeout_s:
                raise LookupTimeout(f"lookup exceeded {timeout_s} s")
            del running[number]
            found.append((number, result))

    pool = cf.ThreadPoolExecutor(max_workers=capacity)
    try:
        waiting = {pool.submit(work) for _ in range(min(capacity, len(rows)))}
        while waiting:
            done, waiting = cf.wait(waiting, timeout=min(0.2, timeout_s), return_when=cf.FIRST_COMPLETED)
            for future in done:
                future.result()
            if any(time.monotonic() - began > timeout_s for began in list(running.values())):
                raise LookupTimeout(f"lookup exceeded {timeout_s} s")
    finally:
        # After a failure, nobody waits for hung calls, and no thread takes another row.
        numbers = itertools.repeat(len(rows))
        pool.shutdown(wait=False, cancel_futures=True)
    if ordered:
        found.sort(key=lambda pair: pair[0])
    return [row for _, result in found for row in result]


def async_enrich(df: DataFrame, lookup: Lookup, input_cols: Sequence[str], output_schema: str,
                 capacity: int = 20, timeout_s: float = 10.0, ordered: bool = True) -> DataFrame:
    """Apply ``lookup`` to every row of ``input_cols`` with at most ``capacity`` calls in flight per task."""
    input_cols = list(input_cols)
    out_names = [f.strip().split(" ")[0] for f in output_schema.split(",")]

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = list(batch[input_cols].itertuples(index=False, name=None))
            yield pd.DataFrame.from_records(_run(rows, lookup, capacity, timeout_s, ordered), columns=out_names)

    return df.select(*input_cols).mapInPandas(per_partition, output_schema)


def sample_key_lookup(row: tuple) -> list:
    """Sample remote answer: 'key-' followed by the first input value modulo 10."""
    (user_id,) = row[:1]
    return [(f"key-{int(user_id) % 10}",)]
