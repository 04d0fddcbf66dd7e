"""Typed scans of the chat tables.

A table is read with its declared schema. The file's own schema is checked first (a
footer read, no data scan): a missing column or a column of another type fails the job
instead of being silently read as NULL. Extra columns in the file are not selected, so
column pruning still reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chatlake.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif _strip_nullability(have[f.name]) != _strip_nullability(f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def load_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` as a table of the declared ``schema``, after checking the stored schema."""
    found = spark.read.format(fmt).load(path).schema
    check_schema(found, schema, path)
    return spark.read.format(fmt).schema(schema).load(path).select(*[f.name for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` is stored inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Load several declared tables from one folder, keyed by table name."""
    return {n: load_table(spark, table_path(data_dir, n), SCHEMAS[n]) for n in names}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of tables, read with its declared schema."""
    return load_table(spark, table_path(data_dir, name), SCHEMAS[name])
