"""Bulk account erasure under the current schema (restricted) and under schema v3 (cascading).

Under the current schema a user's messages cascade, but a membership of the user, or a
read pointer on one of the user's messages, forbids the delete (NO ACTION). Each key
is judged alone against the input snapshot. All checks are semi and anti joins on
single keys, never a pairing of rows within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.schemas import FK_MEMBER_LAST_READ, FK_MEMBER_USER


def delete_keys(changes: DataFrame) -> DataFrame:
    """Distinct ``user_id`` values requested for deletion."""
    return changes.where(F.col("op") == "delete").select("user_id").where(F.col("user_id").isNotNull()).distinct()


def blocked_deletes(keys: DataFrame, users: DataFrame, members: DataFrame, messages: DataFrame) -> DataFrame:
    """``user_id, constraint_name`` for each constraint that forbids deleting a present key."""
    present = keys.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    by_membership = present.join(members.select("user_id"), "user_id", "left_semi") \
        .select("user_id", F.lit(FK_MEMBER_USER).alias("constraint_name"))
    pointers = members.select(F.col("last_read_message_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    pointed_senders = messages.select("id", F.col("sender_id").alias("user_id")) \
        .join(pointers, "id", "left_semi").select("user_id")
    by_pointer = present.join(pointed_senders, "user_id", "left_semi") \
        .select("user_id", F.lit(FK_MEMBER_LAST_READ).alias("constraint_name"))
    return by_membership.unionByName(by_pointer)


def erase_outcomes(keys: DataFrame, users: DataFrame, members: DataFrame, messages: DataFrame) -> DataFrame:
    """``user_id, outcome, messages_removed`` per requested key."""
    present = users.select(F.col("id").alias("user_id")).join(keys, "user_id", "left_semi").distinct() \
        .withColumn("_present", F.lit(True))
    blocked = blocked_deletes(keys, users, members, messages).select("user_id").distinct() \
        .withColumn("_blocked", F.lit(True))
    sent = messages.select(F.col("sender_id").alias("user_id"), "id").join(keys, "user_id", "left_semi") \
        .groupBy("user_id").agg(F.count_distinct("id").alias("_sent"))
    j = keys.join(present, "user_id", "left").join(blocked, "user_id", "left").join(sent, "user_id", "left")
    outcome = F.when(F.col("_present").isNull(), "absent").when(F.col("_blocked").isNotNull(), "blocked") \
        .otherwise("deleted")
    return j.select("user_id", outcome.alias("outcome"),
                    F.when(outcome == "deleted", F.coalesce(F.col("_sent"), F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("messages_removed"))


def apply_erasure(outcomes: DataFrame, users: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The users and messages snapshots without the deleted accounts and their messages."""
    deleted = outcomes.where(F.col("outcome") == "deleted").select("user_id")
    users_left = users.join(deleted.select(F.col("user_id").alias("id")), "id", "left_anti")
    messages_left = messages.join(deleted.select(F.col("user_id").alias("sender_id")), "sender_id", "left_anti")
    return users_left.select(*users.columns), messages_left.select(*messages.columns)


def erase_outcomes_v3(keys: DataFrame, users: DataFrame, chats: DataFrame, messages: DataFrame) -> DataFrame:
    """``user_id, outcome, conversations_removed, messages_removed`` under cascading v3 keys."""
    present = users.select(F.col("id").alias("user_id")).join(keys, "user_id", "left_semi").distinct() \
        .withColumn("_present", F.lit(True))
    doomed = v3_doomed(keys, chats, messages)
    conv_counts = doomed["chats"].groupBy("user_id").agg(F.count("*").alias("_convs"))
    msg_counts = doomed["messages"].groupBy("user_id").agg(F.count_distinct("message_id").alias("_msgs"))
    j = keys.join(present, "user_id", "left").join(conv_counts, "user_id", "left").join(msg_counts, "user_id", "left")
    deleted = F.col("_present").isNotNull()
    return j.select("user_id", F.when(deleted, "deleted").otherwise("absent").alias("outcome"),
                    F.when(deleted, F.coalesce("_convs", F.lit(0))).otherwise(0).cast("long")
                    .alias("conversations_removed"),
                    F.when(deleted, F.coalesce("_msgs", F.lit(0))).otherwise(0).cast("long").alias("messages_removed"))


def v3_doomed(keys: DataFrame, chats: DataFrame, messages: DataFrame) -> dict[str, DataFrame]:
    """Per key: the v3 conversations holding it (``user_id, chat_id`` per chat row) and
    the messages removed with it (``user_id, message_id``): those in its conversations
    and those it sent."""
    k = keys.select("user_id")
    # a self pair names its user twice but is one conversation row
    pairs = chats.select(F.col("id").alias("chat_id"),
                         F.explode(F.array_distinct(F.array("user1_id", "user2_id"))).alias("user_id"))
    key_chats = pairs.join(k, "user_id", "left_semi")
    in_chats = messages.select(F.col("conversation_id").alias("chat_id"), F.col("id").alias("message_id")) \
        .join(key_chats.select("user_id", "chat_id").distinct(), "chat_id").select("user_id", "message_id")
    sent = messages.select(F.col("sender_id").alias("user_id"), F.col("id").alias("message_id")) \
        .join(k, "user_id", "left_semi")
    return {"chats": key_chats, "messages": in_chats.unionByName(sent)}


# --- deletes of any current-schema table -----------------------------------------------

FK_MEMBER_CONVERSATION_NAME = "conversation_member_conversation_id_conversations_id_fkey"


def blocked_deletes_of(table: str, keys: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``id, constraint_name`` for each key of ``table`` whose delete a NO ACTION key forbids,
    directly or through the cascade the delete would start.

    ``table`` is 'users', 'chats', 'messages' or 'chat_members'; ``keys`` has one column
    ``id``. Memberships are never blocked; a message is blocked by a read pointer on it; a
    conversation by a membership or by a read pointer on one of its messages; a user as
    in ``blocked_deletes``.
    """
    members, messages = tables["chat_members"], tables["messages"]
    k = keys.select("id").where(F.col("id").isNotNull()).distinct()
    present = k.join(tables[table].select("id"), "id", "left_semi")
    pointers = members.select(F.col("last_read_message_id").alias("_ptr")).where(F.col("_ptr").isNotNull()).distinct()
    if table == "chat_members":
        return present.select("id", F.lit(None).cast("string").alias("constraint_name")).where(F.lit(False))
    if table == "messages":
        return present.join(pointers.select(F.col("_ptr").alias("id")), "id", "left_semi") \
            .select("id", F.lit(FK_MEMBER_LAST_READ).alias("constraint_name"))
    if table == "chats":
        by_member = present.join(members.select(F.col("conversation_id").alias("id")), "id", "left_semi") \
            .select("id", F.lit(FK_MEMBER_CONVERSATION_NAME).alias("constraint_name"))
        pointed = messages.select(F.col("id").alias("_ptr"), F.col("conversation_id").alias("id")) \
            .join(pointers, "_ptr", "left_semi").select("id")
        by_pointer = present.join(pointed, "id", "left_semi") \
            .select("id", F.lit(FK_MEMBER_LAST_READ).alias("constraint_name"))
        return by_member.unionByName(by_pointer)
    if table == "users":
        return blocked_deletes(k.select(F.col("id").alias("user_id")), tables["users"], members, messages) \
            .select(F.col("user_id").alias("id"), "constraint_name")
    raise ValueError(f"no delete rules for table {table}")


def cascade_delete(table: str, keys: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four current tables after deleting every unblocked key of ``table``.

    Deleting a user or a conversation also removes the messages they cascade to; each
    key is judged alone against the input snapshot.
    """
    blocked = blocked_deletes_of(table, keys, tables).select("id").distinct()
    doomed = keys.select("id").where(F.col("id").isNotNull()).distinct().join(blocked, "id", "left_anti")
    out = dict(tables)
    out[table] = tables[table].join(doomed, "id", "left_anti")
    if table == "users":
        out["messages"] = tables["messages"].join(doomed.select(F.col("id").alias("sender_id")), "sender_id",
                                                  "left_anti")
    elif table == "chats":
        out["messages"] = tables["messages"].join(doomed.select(F.col("id").alias("conversation_id")),
                                                  "conversation_id", "left_anti")
    return {name: df.select(*tables[name].columns) for name, df in out.items()}
