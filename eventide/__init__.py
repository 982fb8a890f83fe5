"""eventide: behaviour-event, access-log, word-count and roster jobs on Spark.

The package is a set of plain functions from DataFrame to DataFrame, grouped by
role:

- ``sources`` and ``sinks``: declared-schema readers and writers for files,
  Kafka-shaped message frames and JDBC tables.
- ``functions``: column expressions (parsing, JSON codecs, time labels, tokens).
- ``operators``: reusable relational building blocks (sliding windows, top-N,
  arrival-order watermarks, deduplication, joins, changelogs, sketches,
  concurrent enrichment).
- ``plans``: the batch jobs built from them.
- ``streaming``: the continuous forms of the jobs (Structured Streaming).

Every job is written against the DataFrame API so that Catalyst plans it and
whole-stage code generation runs it; Python runs on executors only where a job
needs per-partition logic (concurrent lookups, mergeable frequency summaries,
custom streaming state).
"""

__version__ = "0.1.0"
