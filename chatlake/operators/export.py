"""Everything that is stored about an account, as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators.joins import likely_matches

# Type of record, the column that names the account, and the one that names the record.
PERSONAL_TABLES = {"users": ("account", "id", "id"), "chat_members": ("membership", "user_id", "id"),
                   "messages": ("message", "sender_id", "id"), "user_changes": ("change", "user_id", "change_id")}
NEVER_EXPORTED = ("password",)
_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}


def personal_records(tables: dict[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """``user_id, record_type, record_id, record`` for each distinct row of an account in ``accounts`` (``user_id``).

    ``record`` is a JSON object of the row's columns, without the password hash.
    """
    stored = tables["users"].select(F.col("id").alias("user_id"))
    asked = accounts.join(likely_matches(stored, "user_id", accounts), "user_id", "left_semi").distinct()
    parts = None
    for name, (kind, owner, key) in PERSONAL_TABLES.items():
        # rows are told apart by all columns, also by those that stay inside
        rows = likely_matches(tables[name].withColumn("_owner", F.col(owner)), "_owner", accounts).distinct() \
            .join(asked.withColumnRenamed("user_id", "_owner"), "_owner", "left_semi")
        columns = [c for c in tables[name].columns if c not in NEVER_EXPORTED]
        own = rows.select(F.col("_owner").alias("user_id"), F.lit(kind).alias("record_type"),
                          F.col(key).cast("string").alias("record_id"), F.to_json(F.struct(*columns), _JSON).alias("record"))
        parts = own if parts is None else parts.unionByName(own)
    return parts
