"""Chat analytics jobs over the current conversations, memberships and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.calendar import utc_date
from chatlake.operators import chat, inbox
from chatlake.operators.approx import approx_distinct
from chatlake.operators.graph import connected_components
from chatlake.sources import read_table, read_tables


def unread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per membership, visible messages from others after the member's read pointer."""
    t = read_tables(spark, data_dir, ["chat_members", "messages"])
    return chat.unread_counts(t["chat_members"], t["messages"])


def build_inboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's conversation list, newest first, with its last visible message and the unread count."""
    t = read_tables(spark, data_dir, ["chat_members", "chats", "messages"])
    return inbox.build_inboxes(t["chat_members"], t["chats"], t["messages"])


def conversation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible messages of each conversation in display order, with their position."""
    return chat.conversation_timeline(read_table(spark, data_dir, "messages"))


def chat_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily messages, distinct senders and deleted messages per conversation."""
    return chat.chat_activity_daily(read_table(spark, data_dir, "messages"))


def chat_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and distinct member count of every conversation."""
    t = read_tables(spark, data_dir, ["chats", "chat_members"])
    return chat.chat_member_counts(t["chats"], t["chat_members"])


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent, conversations joined and last message time per account."""
    t = read_tables(spark, data_dir, ["users", "chat_members", "messages"])
    return chat.user_activity_summary(t["users"], t["chat_members"], t["messages"])


def busiest_conversations_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty conversations with the most messages and their share."""
    return chat.busiest_conversations(read_table(spark, data_dir, "messages"), top=20)


def user_contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of users who share a conversation."""
    return connected_components(read_table(spark, data_dir, "chat_members"))


def approx_daily_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders per UTC day, from mergeable HLL sketches."""
    messages = read_table(spark, data_dir, "messages")
    return (messages.groupBy(utc_date(F.col("created_at")).alias("day"))
            .agg(approx_distinct(F.col("sender_id")).alias("active_senders")))


def message_moderation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edited and deleted messages per conversation and UTC day, with their shares."""
    return chat.message_moderation_daily(read_table(spark, data_dir, "messages"))


def stale_read_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pointers that name a message of another conversation or no message at all."""
    t = read_tables(spark, data_dir, ["chat_members", "messages"])
    return chat.stale_read_pointers(t["chat_members"], t["messages"])


def first_message_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per UTC creation day, how many have written, and how long they took to start."""
    t = read_tables(spark, data_dir, ["users", "messages"])
    return chat.first_message_delay_daily(t["users"], t["messages"])


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the accounts created in each week, how many send messages in each later week."""
    t = read_tables(spark, data_dir, ["users", "messages"])
    return chat.weekly_retention(t["users"], t["messages"])
