"""Removing replayed deliveries and exact repeats.

Both are hash aggregations, so Spark combines map-side before the shuffle; a key that
repeats very often collapses in each task before anything is sent over the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def one_row_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables where rows sharing the key are copies."""
    return df.dropDuplicates(list(keys))


def _canonical(df: DataFrame, name: str, exact_json: bool = False):
    """A comparable form of a column; with ``exact_json``, one whose JSON text loses nothing
    (timestamps become epoch microseconds, as JSON timestamps keep only milliseconds)."""
    dt = df.schema[name].dataType
    if isinstance(dt, T.MapType):
        return F.array_sort(F.map_entries(name))
    if exact_json and isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name)


def row_digest(df: DataFrame, columns: Sequence[str] | None = None):
    """SHA-256 of the canonical JSON of ``columns`` (all by default): equal exactly when
    the rows are equal in those columns, whatever a map's stored entry order."""
    cols = list(columns) if columns is not None else df.columns
    return F.sha2(F.to_json(F.struct(*[_canonical(df, c, True).alias(c) for c in cols])), 256)


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows identical in all columns count once.

    Map columns cannot be compared, so each is compared by its entries sorted by key
    (two maps with the same entries are equal whatever their stored order) and rebuilt
    afterwards.

    When ``keep`` is given, only those columns are returned, and the other columns take
    part in the comparison through one SHA-256 digest of their canonical JSON. That keeps
    wide columns (message text, query maps) out of the shuffle when the caller does not
    need them.
    """
    map_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if keep is not None:
        rest = [c for c in df.columns if c not in keep]
        cols = [_canonical(df, c).alias(c) for c in keep]
        if rest:
            cols.append(row_digest(df, rest).alias("_rest_digest"))
        deduped = df.select(*cols).distinct()
        return deduped.select(*[F.map_from_entries(c).alias(c) if c in map_cols else F.col(c) for c in keep])
    if not map_cols:
        return df.distinct()
    cols = [_canonical(df, c).alias(c) for c in df.columns]
    deduped = df.select(*cols).distinct()
    return deduped.select(*[F.map_from_entries(c).alias(c) if c in map_cols else F.col(c) for c in df.columns])
