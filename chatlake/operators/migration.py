"""Schema migration v3 -> v4 as a table rewrite.

v3 modelled a conversation as an ordered user pair and kept a read flag per message;
v4 has typed conversations, a membership table with a read pointer per member, and
edited/deleted flags on messages. The backfill rules:

* every v3 conversation becomes a 'direct' conversation with no name;
* each distinct user of a pair becomes a member (a self pair gives one member);
* a member's read pointer is the latest read message of the conversation sent by
  someone else, latest by (created_at, id).

The pointer never pairs members with messages: messages are first reduced to the
latest read message per (conversation, sender), a partial aggregation, and a member
then takes the latest among the other senders of its conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def migrate_conversations(chats_v3: DataFrame) -> DataFrame:
    """v3 conversations as unnamed 'direct' v4 conversations."""
    return chats_v3.select("id", F.lit("direct").alias("type"), F.lit(None).cast("string").alias("name"),
                           "created_at", "updated_at")


def migrate_messages(messages_v3: DataFrame) -> DataFrame:
    """v3 messages as v4 messages, read flag dropped, edit and delete flags false."""
    return messages_v3.select("id", "conversation_id", "sender_id", "content", F.lit(False).alias("is_edited"),
                              F.lit(False).alias("is_deleted"), "created_at", "updated_at")


def migrate_members(chats_v3: DataFrame, messages_v3: DataFrame) -> DataFrame:
    """One membership per v3 conversation row and distinct user of its pair."""
    members = chats_v3.select(
        F.expr("uuid()").alias("id"), F.col("id").alias("conversation_id"),
        F.explode(F.array_distinct(F.array("user1_id", "user2_id"))).alias("user_id"), "created_at", "updated_at")
    latest_by_sender = (messages_v3.where(F.col("is_read"))
                        .groupBy("conversation_id", "sender_id")
                        .agg(F.max(F.struct("created_at", "id")).alias("_latest")))
    pointers = (members.select("conversation_id", "user_id").distinct()
                .join(latest_by_sender, "conversation_id")
                .where(F.col("sender_id") != F.col("user_id"))
                .groupBy("conversation_id", "user_id")
                .agg(F.max("_latest").alias("_latest")))
    return members.join(pointers, ["conversation_id", "user_id"], "left").select(
        "id", "conversation_id", "user_id", F.col("_latest.id").alias("last_read_message_id"), "created_at",
        "updated_at")
