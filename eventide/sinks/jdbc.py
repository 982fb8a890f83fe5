"""JDBC sinks: batched appends, idempotent micro-batch appends and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventide.sources.jdbc import quoted

DEFAULT_BATCH_SIZE = 10_000


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Insert ``df`` into ``table`` by column name, ``batch_size`` rows per round trip."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def upsert_statement(url: str, table: str, staging: str, key: str, columns: Sequence[str]) -> str:
    """One statement that upserts the staging table's rows: MERGE, or MySQL's own form.

    MySQL finds existing rows by the table's unique index on ``key``.
    """
    q = {c: quoted(url, c) for c in columns}
    names = ", ".join(q.values())
    others = [q[c] for c in columns if c != key]
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        sets = ", ".join(f"{c} = s.{c}" for c in others)
        return f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} s ON DUPLICATE KEY UPDATE {sets}"
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    values = ", ".join(f"s.{c}" for c in q.values())
    return (f"MERGE INTO {table} t USING {staging} s ON t.{q[key]} = s.{q[key]} "
            f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def jdbc_upsert_via_staging(df: DataFrame, url: str, table: str, staging: str, key: str, columns,
                            run_statement, properties: dict | None = None) -> None:
    """Upsert ``df`` into ``table`` keyed by ``key``: write a staging table, then one statement.

    ``run_statement(sql)`` executes a statement on the target database (the
    caller owns the connection). Re-running with the same rows leaves the table
    unchanged.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", staging).option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
    run_statement(upsert_statement(url, table, staging, key, columns))
