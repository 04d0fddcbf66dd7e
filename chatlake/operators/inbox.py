"""Inboxes: every member's conversations in the order a chat client lists them.

A conversation's last message is a grouped maximum, combined in each task before the shuffle, so the
chat that everybody is in is never gathered. Its text joins the inbox rows only at the end, after
they have been put in order by time alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators.chat import unread_counts
from chatlake.operators.joins import left_join_nullable
from chatlake.operators.ordering import running_totals
from chatlake.session import shared_dir


def last_visible_messages(messages: DataFrame) -> DataFrame:
    """``conversation_id, last``: the last message that is not deleted, as (created_at, id, sender_id, content).

    Later fields break ties of the earlier ones, with NULL as the lowest. Repeated rows don't matter.
    """
    visible = messages.where(~F.coalesce("is_deleted", F.lit(False)) & F.col("conversation_id").isNotNull())
    return visible.groupBy("conversation_id").agg(F.max(F.struct("created_at", "id", "sender_id", "content")).alias("last"))


def build_inboxes(members: DataFrame, chats: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per membership: its place in the member's list, the conversation, its last visible message and ``unread``.

    Of several chats rows with one id, the latest-updated one gives type and name. The most common
    conversations join map-side, so a chat with very many members is spread over all tasks.
    """
    shared_dir(members.sparkSession)
    last = last_visible_messages(messages).checkpoint()
    times = last.select("conversation_id", F.col("last.created_at").alias("last_message_at"))
    rows = left_join_nullable(unread_counts(members, messages), times, ["conversation_id"]) \
        .withColumn("_member", F.coalesce(F.concat(F.lit("1"), "user_id"), F.lit("0")))
    newest_first = [F.col("last_message_at").desc_nulls_last(), F.col("conversation_id").asc()]
    placed = running_totals(rows, ["_member"], newest_first, {"position": F.lit(1)}).drop("_member", "last_message_at")
    named = chats.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("conversation_id")) \
        .agg(F.max_by(F.struct("type", "name"), F.struct("updated_at", "type", "name")).alias("chat"))
    details = last.join(named, "conversation_id", "full")
    return left_join_nullable(placed, details, ["conversation_id"], hot_keys=256).select(
        "user_id", F.col("position").cast("long").alias("position"), "conversation_id",
        F.col("chat.type").alias("conversation_type"), F.col("chat.name").alias("conversation_name"),
        F.col("last.id").alias("last_message_id"), F.col("last.sender_id").alias("last_sender_id"),
        F.col("last.content").alias("last_content"), F.col("last.created_at").alias("last_message_at"), "unread")
