"""Repair of exported chat tables, so that the current schema's constraints accept them.

Every distinct row gets one fate: ``invalid`` (its values break a column rule), ``orphan`` (what it
refers to isn't kept), ``duplicate`` (a newer row has its key), ``merged`` (an account whose email an
earlier one has) or ``kept``. The tables depend on each other, so users and conversations come first,
then messages, then memberships. References to a merged account follow it to the earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.operators.integrity import violation_array
from chatlake.operators.joins import left_join_nullable
from chatlake.schemas import V4_SPECS

FATES = KEPT, INVALID, ORPHAN, DUPLICATE, MERGED = "kept", "invalid", "orphan", "duplicate", "merged"


def _split_valid(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Distinct rows that keep all column rules, and the others with their fate.

    The verdict is an aggregate, so both parts come from one scan and shuffle of the table; a filter on
    a plain column would be pushed down and give each part a scan of its own.
    """
    checked = rows.groupBy(*rows.columns).agg(F.bool_and(F.size(violation_array(V4_SPECS[table])) == 0).alias("_valid"))
    return checked.where("_valid").drop("_valid"), checked.where(~F.col("_valid")).drop("_valid").withColumn("fate", F.lit(INVALID))


def _is_newest(rows: DataFrame, table: str, keys: Sequence[str], among: str) -> Column:
    """True for the latest-updated row of each key among the rows with the same ``among``.

    Ties go to the greater values in the order of the columns, with NULL as the lowest.
    """
    columns = [f.name for f in V4_SPECS[table].schema.fields]
    newest = [F.col(c).desc_nulls_last() for c in ("updated_at", *columns)]
    return F.row_number().over(Window.partitionBy(*keys, among).orderBy(*newest)) == 1


def repair_users(users: DataFrame) -> DataFrame:
    """Distinct users rows with ``fate`` and ``keeper``, the id of the earliest account with the row's email."""
    valid, invalid = _split_valid(users, "users")
    valid = valid.withColumn("_all", F.lit(True))
    valid = valid.withColumn("_newest", _is_newest(valid, "users", ["id"], "_all"))
    same_email = Window.partitionBy("email", "_newest").orderBy("created_at", "id")
    valid = valid.withColumn("keeper", F.when(F.col("_newest"), F.first("id").over(same_email)))
    fate = F.when(~F.col("_newest"), DUPLICATE).when(F.col("keeper") != F.col("id"), MERGED).otherwise(KEPT)
    return valid.withColumn("fate", fate).drop("_all", "_newest").unionByName(invalid, allowMissingColumns=True)


def repair_chats(chats: DataFrame) -> DataFrame:
    """Distinct chats rows with ``fate``."""
    valid, invalid = _split_valid(chats, "chats")
    valid = valid.withColumn("_all", F.lit(True))
    fate = F.when(_is_newest(valid, "chats", ["id"], "_all"), KEPT).otherwise(DUPLICATE)
    return valid.withColumn("fate", fate).drop("_all").unionByName(invalid)


def _follow(rows: DataFrame, user: str, users: DataFrame, chats: DataFrame) -> DataFrame:
    """``rows`` with ``user`` naming the account that is kept, its stored value in ``stored_user``, and ``_orphan``.

    An account or chat has one row here; adaptive execution splits the rows of a busy one.
    """
    accounts = users.where(F.col("keeper").isNotNull()).select(F.col("id").alias(user), "keeper")
    kept_chats = chats.where(F.col("fate") == KEPT).select(F.col("id").alias("conversation_id"), F.lit(True).alias("_chat"))
    found = rows.join(accounts, user, "left").join(kept_chats, "conversation_id", "left")
    return found.withColumn("_orphan", F.col("keeper").isNull() | F.col("_chat").isNull()) \
        .withColumn("stored_user", F.col(user)).withColumn(user, F.coalesce("keeper", user)).drop("keeper", "_chat")


def repair_messages(messages: DataFrame, users: DataFrame, chats: DataFrame) -> DataFrame:
    """Distinct messages rows with ``fate`` and ``stored_user``, given the repaired users and chats."""
    valid, invalid = _split_valid(messages, "messages")
    valid = _follow(valid, "sender_id", users, chats)
    fate = F.when(F.col("_orphan"), ORPHAN).when(_is_newest(valid, "messages", ["id"], "_orphan"), KEPT).otherwise(DUPLICATE)
    return valid.withColumn("fate", fate).drop("_orphan") \
        .unionByName(invalid.withColumn("stored_user", F.col("sender_id")))


def repair_members(members: DataFrame, users: DataFrame, chats: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct chat_members rows with ``fate``, ``stored_user`` and ``stored_pointer``.

    ``messages`` are the repaired ones. A read pointer to a message that isn't kept becomes NULL.
    """
    valid, invalid = _split_valid(members, "chat_members")
    valid = _follow(valid, "user_id", users, chats)
    valid = valid.withColumn("_out", F.col("_orphan") | ~_is_newest(valid, "chat_members", ["id"], "_orphan"))
    pair = _is_newest(valid, "chat_members", ["conversation_id", "user_id"], "_out")
    fate = F.when(F.col("_orphan"), ORPHAN).when(~F.col("_out") & pair, KEPT).otherwise(DUPLICATE)
    valid = valid.withColumn("fate", fate).drop("_orphan", "_out")
    read = messages.where(F.col("fate") == KEPT).select(F.col("id").alias("last_read_message_id"), F.lit(True).alias("_kept"))
    valid = left_join_nullable(valid, read, ["last_read_message_id"]).withColumn("stored_pointer", F.col("last_read_message_id")) \
        .withColumn("last_read_message_id", F.when(F.col("_kept"), F.col("last_read_message_id"))).drop("_kept")
    return valid.unionByName(invalid.withColumn("stored_user", F.col("user_id"))
                             .withColumn("stored_pointer", F.col("last_read_message_id")))
