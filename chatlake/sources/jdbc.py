"""Reading a table straight from the service's PostgreSQL database over JDBC.

The read is split into parallel partitions by ranges of the UUID primary key, one
``WHERE`` predicate per partition, so every executor pulls a disjoint slice and no
partition needs a numeric column. The result is checked against the declared schema
like a Parquet read. A JDBC driver for the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chatlake.sources.tables import check_schema


def _uuid_at(fraction_num: int, parts: int) -> str:
    """The UUID text at ``fraction_num / parts`` of the 128-bit space."""
    value = (fraction_num << 128) // parts
    h = f"{value:032x}"
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def uuid_range_predicates(column: str, parts: int) -> list[str]:
    """``parts`` predicates that split ``column`` into disjoint, covering UUID ranges.

    The first range also takes NULL keys, the last everything above its lower bound.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    if parts == 1:
        return ["1 = 1"]
    bounds = [_uuid_at(i, parts) for i in range(1, parts)]
    preds = [f"({column} < '{bounds[0]}' OR {column} IS NULL)"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"({column} >= '{lo}' AND {column} < '{hi}')")
    preds.append(f"({column} >= '{bounds[-1]}')")
    return preds


# Database columns whose names differ from the declared ones.
DATABASE_NAMES = {"conversationId": "conversation_id", "senderId": "sender_id"}


def with_declared_names(rows: DataFrame) -> DataFrame:
    """Rename database columns to the names that the declared schemas use."""
    return rows.withColumnsRenamed(DATABASE_NAMES)


def load_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType, key: str = "id",
                    parts: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``parts`` parallel UUID ranges of ``key`` and check its schema."""
    df = with_declared_names(
        spark.read.jdbc(url, table, predicates=uuid_range_predicates(key, parts), properties=properties or {}))
    check_schema(df.schema, schema, table)
    return df.select(*[f.name for f in schema.fields])
