"""Builders of small input tables for tests. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from chatlake.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def table(spark, name, rows):
    """A DataFrame of table ``name`` from dicts; missing fields are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"
