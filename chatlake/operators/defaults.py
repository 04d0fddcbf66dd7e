"""Column defaults the database filled in on insert, applied to rows before they are stored.

An omitted column gets its default: a random UUID for ``id``, the run time for both
timestamps, false for the message flags, NULL otherwise. A column that is present keeps
its values, an explicit NULL included. Random ids are drawn per row; stage the result
before using it twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults of the current schema's columns, by column name.
FALSE_DEFAULTS = ("is_edited", "is_deleted")
TIME_DEFAULTS = ("created_at", "updated_at")


def default_for(name: str, dtype: T.DataType, stamp: Column) -> Column:
    """The insert default of one column."""
    if name == "id":
        return F.expr("uuid()")
    if name in TIME_DEFAULTS:
        return stamp
    if name in FALSE_DEFAULTS:
        return F.lit(False)
    return F.lit(None).cast(dtype)


def apply_defaults(rows: DataFrame, schema: T.StructType, now: datetime | Column | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` shaped as ``schema``: present columns cast to their declared type, omitted
    columns filled with their defaults. Columns named in ``keep`` are carried along first."""
    stamp = now if isinstance(now, Column) else (F.lit(now).cast("timestamp") if now is not None
                                                  else F.current_timestamp())
    cols = [F.col(c) for c in keep]
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(default_for(f.name, f.dataType, stamp).alias(f.name))
    return rows.select(*cols)
