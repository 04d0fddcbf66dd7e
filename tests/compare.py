"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, naive_is_local=False):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None or naive_is_local:
            # Spark hands timestamps to Python as naive local times; DuckDB's zoned ones carry their zone
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, naive_is_local)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, naive_is_local) for x in v)
    return v


def normalized_rows(rows, columns, naive_is_local=False) -> Counter:
    return Counter(tuple(_norm(r[c], naive_is_local) for c in columns) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Compare as multisets of rows over the Spark result's columns."""
    cols = spark_df.columns
    got = normalized_rows([r.asDict() for r in spark_df.collect()], cols, naive_is_local=True)
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"statement lacks columns {missing}"
    want = normalized_rows([dict(zip(names, r)) for r in rel.fetchall()], cols)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    only_got = list((got - want).elements())[:5]
    only_want = list((want - got).elements())[:5]
    return False, (f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
                   f"only in spark: {only_got}; only in duckdb: {only_want}")
