"""Version history of accounts: what name, email and image an account had at any time.

Each instant at which an account was updated makes one version. A column that an instant does not
set keeps the value of the version before, which the change sets alone do not tell; so each column
is carried forward on its own. A value set to NULL is carried like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.operators.changes import SETTABLE_COLUMNS
from chatlake.operators.dedupe import one_row_per


def update_versions(changes: DataFrame) -> DataFrame:
    """``user_id, version, valid_from, valid_to`` and, per settable column, the last value set so far.

    Version 1 is the account before its first update. The values are structs, so that a value set to
    NULL differs from one that no update has set yet.
    """
    updates = one_row_per(changes, ["change_id"]).where((F.col("op") == "update") & F.col("user_id").isNotNull())
    values = []
    for c in SETTABLE_COLUMNS:
        listed = F.coalesce(F.array_contains("set_columns", F.lit(c)), F.lit(False))
        values.append(F.max_by(F.when(listed, F.struct(F.col(c).alias("value"))), F.when(listed, F.col("change_id"))).alias(c))
    # all updates of an account at one instant, however many, are combined map-side
    instants = updates.groupBy("user_id", F.col("changed_at").alias("valid_from")).agg(*values).withColumn("_first", F.lit(False))
    stored = instants.select("user_id").distinct().withColumn("_first", F.lit(True))
    steps = instants.unionByName(stored, allowMissingColumns=True)
    order = Window.partitionBy("user_id").orderBy(F.col("_first").desc(), "valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select("user_id", F.row_number().over(order).alias("version"), "valid_from",
                        F.lead("valid_from").over(order).alias("valid_to"),
                        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in SETTABLE_COLUMNS])


def account_history(users: DataFrame, changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``user_id, version, name, email, image_url, valid_from, valid_to`` for each distinct users row.

    Version 1 holds the stored values; ``valid_from`` is NULL for it and ``valid_to`` for the last one.
    ``keep`` names further columns of ``users`` to repeat in every version.
    """
    versions = update_versions(changes).select("user_id", "version", "valid_from", "valid_to",
                                               *[F.col(c).alias(f"_new_{c}") for c in SETTABLE_COLUMNS])
    joined = users.distinct().join(versions, F.col("id") == F.col("user_id"), "left")
    return joined.select(
        F.col("id").alias("user_id"), F.coalesce("version", F.lit(1)).alias("version"),
        *[F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.value")).otherwise(F.col(c)).alias(c) for c in SETTABLE_COLUMNS],
        "valid_from", "valid_to", *keep)
