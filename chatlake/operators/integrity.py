"""Integrity checks the database used to enforce: column rules, unique keys, foreign keys.

* ``column_violations`` evaluates every rule of a table in one projection and explodes
  the failures, so each table is scanned once.
* ``duplicate_keys`` is a grouped count per unique key (partial aggregation first, so a
  repeated key collapses map-side).
* ``orphans`` is a left anti join of each child key against the parent ids; AQE turns
  it into a broadcast join at run time only when the parent side proves small.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import code_point_length
from chatlake.schemas import MAX_VARCHAR, ForeignKey, TableSpec, UniqueKey

# UUID text form, anchored at the very end of input.
UUID_FORM = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def violation_array(spec: TableSpec) -> Column:
    """``array<struct<column_name, rule>>`` of every rule the row breaks (empty if none)."""
    checks = []

    def hit(cond: Column, column: str, rule: str) -> Column:
        return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))

    for c in spec.not_null:
        checks.append(hit(F.col(c).isNull(), c, "not_null"))
    for c in spec.max_length:
        checks.append(hit(F.coalesce(code_point_length(F.col(c)) > MAX_VARCHAR, F.lit(False)), c, "too_long"))
    for c, allowed in spec.enums.items():
        checks.append(hit(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), c, "bad_enum"))
    for c in spec.uuid_columns:
        checks.append(hit(F.col(c).isNotNull() & ~F.col(c).rlike(UUID_FORM), c, "bad_uuid"))
    return F.array_compact(F.array(*checks))


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name, row_id, column_name, rule``: one row per distinct violation."""
    exploded = df.select(F.col("id").alias("row_id"), F.explode(violation_array(spec)).alias("v"))
    return exploded.select(F.lit(spec.name).alias("table_name"), "row_id", "v.column_name", "v.rule").distinct()


def check_columns(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Column violations of several tables, one spec per table."""
    parts = [column_violations(tables[name], spec) for name, spec in specs.items()]
    return _union(parts)


def duplicate_keys(df: DataFrame, key: UniqueKey) -> DataFrame:
    """``constraint_name, key_value, n`` for each key value held by two or more rows."""
    cols = [F.col(c) for c in key.columns]
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & c.isNotNull()
    counted = df.where(not_null).groupBy(*cols).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    return counted.select(F.lit(key.name).alias("constraint_name"),
                          F.concat_ws(",", *cols).alias("key_value"), "n")


def find_duplicate_keys(tables: Mapping[str, DataFrame], keys: Iterable[UniqueKey]) -> DataFrame:
    """Duplicate key values under each of ``keys``."""
    return _union([duplicate_keys(tables[k.table], k) for k in keys])


def orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey, child_id: str = "id") -> DataFrame:
    """``constraint_name, child_id, missing_key`` for child rows whose key has no parent."""
    rows = child.select(F.col(child_id).alias("child_id"), F.col(fk.column).alias("missing_key"))
    keys = rows.select("missing_key").where(F.col("missing_key").isNotNull()).distinct()
    parents = parent.select(F.col(fk.parent_column).alias("missing_key")).where(F.col("missing_key").isNotNull())
    # only distinct keys meet the parents; the few missing ones lead back to their rows
    missing = rows.join(keys.join(parents, "missing_key", "left_anti"), "missing_key")
    return missing.select(F.lit(fk.name).alias("constraint_name"), "child_id", "missing_key").distinct()


def find_orphans(tables: Mapping[str, DataFrame], fks: Iterable[ForeignKey]) -> DataFrame:
    """Orphaned child rows under each of ``fks``."""
    return _union([orphans(tables[fk.child], tables[fk.parent], fk) for fk in fks])


def integrity_summary(columns: DataFrame, duplicates: DataFrame, orphan_rows: DataFrame) -> DataFrame:
    """``check_name, rule_name, findings`` over the three detailed reports."""
    col_sum = columns.groupBy(F.concat_ws(".", "table_name", "column_name", "rule").alias("rule_name")) \
        .agg(F.count("*").alias("findings")).select(F.lit("columns").alias("check_name"), "rule_name", "findings")
    dup_sum = duplicates.groupBy(F.col("constraint_name").alias("rule_name")).agg(F.count("*").alias("findings")) \
        .select(F.lit("duplicates").alias("check_name"), "rule_name", "findings")
    orph_sum = orphan_rows.groupBy(F.col("constraint_name").alias("rule_name")).agg(F.count("*").alias("findings")) \
        .select(F.lit("orphans").alias("check_name"), "rule_name", "findings")
    return col_sum.unionByName(dup_sum).unionByName(orph_sum)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
