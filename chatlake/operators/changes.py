"""Merging account change sets into the users table.

Parquet cannot update rows, so the merge produces a new snapshot. For each user and
each settable column, the last change (by ``changed_at``, then ``change_id``) that
lists the column decides its value, NULL included. That is a ``max_by`` per user,
which Spark aggregates partially on each task, so a user with very many changes does
not gather them in one place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.operators.dedupe import one_row_per

# Columns a change set may set.
SETTABLE_COLUMNS = ("name", "email", "image_url")


def latest_updates(changes: DataFrame) -> DataFrame:
    """Per ``user_id``: for each settable column, whether any update sets it and the last value set."""
    updates = one_row_per(changes, ["change_id"]).where(F.col("op") == "update")
    order = F.struct("changed_at", "change_id")
    aggs = []
    for c in SETTABLE_COLUMNS:
        listed = F.coalesce(F.array_contains("set_columns", F.lit(c)), F.lit(False))
        aggs.append(F.max(listed).alias(f"_set_{c}"))
        aggs.append(F.max_by(F.col(c), F.when(listed, order)).alias(f"_new_{c}"))
    return updates.groupBy("user_id").agg(*aggs)


def apply_updates(users: DataFrame, changes: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """The users snapshot with every update applied; one row per distinct users row."""
    stamp = now if isinstance(now, Column) else (F.lit(now).cast("timestamp") if now is not None
                                                  else F.current_timestamp())
    latest = latest_updates(changes)
    distinct_users = users.distinct()
    joined = distinct_users.join(latest, distinct_users["id"] == latest["user_id"], "left")
    matched = F.col("user_id").isNotNull()
    cols = []
    for f in users.columns:
        if f in SETTABLE_COLUMNS:
            cols.append(F.when(F.coalesce(F.col(f"_set_{f}"), F.lit(False)), F.col(f"_new_{f}"))
                        .otherwise(F.col(f)).alias(f))
        elif f == "updated_at":
            cols.append(F.when(matched, stamp).otherwise(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
    return joined.select(*cols)


def changes_for_absent_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows (one per change_id) naming a user id that is not in users."""
    return one_row_per(changes, ["change_id"]).join(users.select(F.col("id").alias("user_id")), "user_id",
                                                    "left_anti")
