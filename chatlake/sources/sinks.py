"""Sinks: whole-snapshot writes and appends.

Parquet has no UPDATE or DELETE, so jobs that change a table write a new snapshot to a
new path (``write_snapshot``, rerun overwrites) or add files (``append_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of ``path``; a rerun replaces it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet table, with a schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store_rows(spark: SparkSession, rows: DataFrame, target: str, schema, stage: str, now=None,
               hidden: tuple[str, ...] = ("password",)) -> DataFrame:
    """Insert ``rows`` into the table at ``target`` as the database would, and return what
    was stored, like ``INSERT ... RETURNING`` without the hidden columns.

    Omitted columns get their defaults (random ids, the run time, false flags). The rows
    are staged once under ``stage`` so generated values are drawn once: the appended rows
    and the returned rows are the same.
    """
    from chatlake.operators.defaults import apply_defaults

    apply_defaults(rows, schema, now).write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(schema).parquet(stage)
    append_rows(staged, target)
    return staged.select(*[f.name for f in schema.fields if f.name not in hidden])
