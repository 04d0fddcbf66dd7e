"""The content of an account store that change sets keep current.

For each column that a change may set, an account remembers its last change: when, by which change,
and the value. The later of two changes is then a plain maximum, so changes may arrive in any order
and a late one never undoes a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators.changes import SETTABLE_COLUMNS

_LAST = "struct<changed_at: timestamp, change_id: bigint, value: string>"
ACCOUNTS_SCHEMA = ("id string, name string, email string, image_url string, created_at timestamp, changes bigint, "
                   + ", ".join(f"last_{c} {_LAST}" for c in SETTABLE_COLUMNS))
EMAILS_SCHEMA = "email string, id string"


def first_accounts(users: DataFrame) -> DataFrame:
    """The store's first content: one row per distinct users row, without its password."""
    return users.distinct().select("id", *SETTABLE_COLUMNS, "created_at", F.lit(0).cast("long").alias("changes"),
                                   *[F.lit(None).cast(_LAST).alias(f"last_{c}") for c in SETTABLE_COLUMNS])


def change_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """``accounts`` after the updates among ``changes``, which hold each change once."""
    news = []
    for c in SETTABLE_COLUMNS:
        listed = F.array_contains("set_columns", F.lit(c))
        news.append(F.max(F.when(listed, F.struct("changed_at", "change_id", F.col(c).alias("value")))).alias(f"_{c}"))
    latest = changes.where(F.col("op") == "update").groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("_changes"), *news)
    return accounts.join(latest, "id", "left").select(
        "id", *SETTABLE_COLUMNS, "created_at", (F.col("changes") + F.coalesce("_changes", F.lit(0))).alias("changes"),
        *[F.greatest(f"last_{c}", f"_{c}").alias(f"last_{c}") for c in SETTABLE_COLUMNS])


def current_accounts(accounts: DataFrame) -> DataFrame:
    """``id, name, email, image_url, created_at, changes`` with the values that hold now."""
    values = [F.when(F.col(f"last_{c}").isNotNull(), F.col(f"last_{c}.value")).otherwise(F.col(c)).alias(c) for c in SETTABLE_COLUMNS]
    return accounts.select("id", *values, "created_at", "changes")
