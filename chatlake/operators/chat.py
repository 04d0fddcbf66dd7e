"""Chat analytics over conversations, memberships and messages.

The "Everyone" group chat holds a large share of all messages, so nothing here sends
one conversation's messages to a single task: counts are partial aggregations, and
positions inside a conversation come from the hot-group-safe running totals in
``chatlake.operators.ordering``. Unread counts never pair members with messages:
they subtract the member's own messages from a per-conversation running count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.calendar import utc_date
from chatlake.operators.joins import left_join_nullable, lookup_join
from chatlake.operators.ordering import running_totals
from chatlake.operators.traffic import exact_percentiles

# Display order of messages within a conversation; trailing columns break ties between
# distinct rows that share an id (text compared by a 64-bit hash, which keeps long
# messages out of the range-partition sample), so the order is total.
MESSAGE_ORDER = ("created_at", "id", "sender_id", "_content_hash", "is_edited", "is_deleted", "updated_at")


def clean_messages(messages: DataFrame) -> DataFrame:
    """Messages with exact repeats removed and a NULL ``is_deleted`` read as false."""
    return messages.distinct().withColumn("is_deleted", F.coalesce(F.col("is_deleted"), F.lit(False)))


def _order_cols() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in MESSAGE_ORDER]


def _with_content_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("_content_hash", F.xxhash64("content"))


def conversation_timeline(messages: DataFrame) -> DataFrame:
    """Visible messages with their 1-based display position in the conversation."""
    visible = _with_content_hash(clean_messages(messages).where(~F.col("is_deleted")))
    ranked = running_totals(visible, ["conversation_id"], _order_cols(), {"position": F.lit(1)})
    return ranked.select("conversation_id", F.col("id").alias("message_id"), F.col("position").cast("long"),
                         "sender_id", "content", "created_at", "is_edited")


def current_memberships(members: DataFrame) -> DataFrame:
    """One row per (conversation_id, user_id): the read pointer of the latest-updated row."""
    return (members.groupBy("conversation_id", "user_id")
            .agg(F.max_by("last_read_message_id", F.struct("updated_at", "id")).alias("last_read_message_id")))


def unread_counts(members: DataFrame, messages: DataFrame) -> DataFrame:
    """Per membership: visible messages from others after the member's read pointer."""
    # the text only tells distinct rows apart here, so it is compared by digest
    narrow = messages.withColumn("content", F.sha2(F.col("content"), 256))
    msgs = _with_content_hash(clean_messages(narrow))
    visible = (~F.col("is_deleted")).cast("long")
    ordered = running_totals(msgs, ["conversation_id"], _order_cols(), {"vis_cum": visible},
                             group_totals={"vis_total": "vis_cum"})
    conv_totals = ordered.groupBy("conversation_id").agg(F.max("vis_total").alias("vis_total"))

    current = current_memberships(members)
    # of rows that share the pointer's id, the earliest time counts, with all of its rows read;
    # the pointer counts only when it names a message of the member's own conversation
    pointed = ordered.select(F.col("conversation_id"), F.col("id").alias("last_read_message_id"),
                             F.col("created_at").alias("_p_created"), F.col("vis_cum").alias("_p_cum"))
    pointed = pointed.groupBy("conversation_id", "last_read_message_id") \
        .agg(F.max_by(F.struct("_p_created", "_p_cum"),
                      F.struct(-F.unix_micros("_p_created"), "_p_cum")).alias("_p"))
    with_ptr = left_join_nullable(current, pointed, ["conversation_id", "last_read_message_id"]) \
        .select("conversation_id", "user_id", F.col("_p._p_created").alias("_p_created"),
                F.col("_p._p_cum").alias("_p_cum"), F.col("last_read_message_id").alias("_p_id"),
                F.col("_p").isNotNull().alias("_has_ptr"))

    own = ordered.where(~F.col("is_deleted")).select("conversation_id", F.col("sender_id").alias("user_id"),
                                                  "created_at", "id")
    after_ptr = ~F.col("_has_ptr") | (F.struct("created_at", "id") > F.struct("_p_created", "_p_id"))
    # one pointer row per membership; the busiest (conversation, sender) pairs join map-side
    own_after = lookup_join(own, with_ptr, ["conversation_id", "user_id"], "inner", hot_keys=256).where(after_ptr) \
        .groupBy("conversation_id", "user_id").agg(F.count("*").alias("_own_after"))

    joined = with_ptr.join(conv_totals, "conversation_id", "left").join(own_after, ["conversation_id", "user_id"],
                                                                        "left")
    total_after = F.coalesce(F.col("vis_total"), F.lit(0)) - F.when(F.col("_has_ptr"), F.col("_p_cum")).otherwise(0)
    unread = total_after - F.coalesce(F.col("_own_after"), F.lit(0))
    return joined.select("conversation_id", "user_id", unread.cast("long").alias("unread"))


def chat_activity_daily(messages: DataFrame) -> DataFrame:
    # distinct counts are unchanged by exact repeats, so no row-level de-duplication is needed
    """Per conversation and UTC day: distinct messages, distinct senders, deleted messages."""
    msgs = messages.withColumn("is_deleted", F.coalesce(F.col("is_deleted"), F.lit(False)))
    return (msgs.groupBy("conversation_id", utc_date(F.col("created_at")).alias("day"))
            .agg(F.count_distinct("id").alias("messages"), F.count_distinct("sender_id").alias("senders"),
                 F.count_distinct(F.when(F.col("is_deleted"), F.col("id"))).alias("deleted")))


def chat_member_counts(chats: DataFrame, members: DataFrame) -> DataFrame:
    """Every conversation with its type and number of distinct members (0 when none)."""
    counts = members.groupBy("conversation_id").agg(F.count_distinct("user_id").alias("members"))
    conv = chats.select(F.col("id").alias("conversation_id"), "type").distinct()
    return conv.join(counts, "conversation_id", "left") \
        .select("conversation_id", "type", F.coalesce("members", F.lit(0)).cast("long").alias("members"))


def user_activity_summary(users: DataFrame, members: DataFrame, messages: DataFrame) -> DataFrame:
    # a distinct count and a maximum are unchanged by exact repeats
    """Per account: messages sent, conversations joined, time of the last message."""
    sent = messages.groupBy(F.col("sender_id").alias("user_id")) \
        .agg(F.count_distinct("id").alias("messages_sent"), F.max("created_at").alias("last_message_at"))
    joined_chats = members.groupBy("user_id").agg(F.count_distinct("conversation_id").alias("chats_joined"))
    ids = users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    return ids.join(sent, "user_id", "left").join(joined_chats, "user_id", "left").select(
        "user_id", F.coalesce("messages_sent", F.lit(0)).cast("long").alias("messages_sent"),
        F.coalesce("chats_joined", F.lit(0)).cast("long").alias("chats_joined"), "last_message_at")


def busiest_conversations(messages: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` conversations by distinct message ids, with their share of all ids.

    The per-conversation counts are a partial aggregation; the top rows come from a
    per-task top-k (``TakeOrderedAndProject``), and the grand total is a scalar subquery.
    """
    ids = messages.select("conversation_id", "id").distinct()
    per_conv = ids.groupBy("conversation_id").agg(F.count("*").alias("messages"))
    total = messages.select(F.count_distinct("id")).scalar()
    order = [F.col("messages").desc(), F.col("conversation_id").asc()]
    best = per_conv.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "conversation_id",
                       "messages", (F.col("messages") / total).alias("share"))


def message_moderation_daily(messages: DataFrame) -> DataFrame:
    """Per conversation and UTC day: distinct messages, how many were edited or deleted, and the shares."""
    flags = messages.select("conversation_id", "id", utc_date(F.col("created_at")).alias("day"),
                            F.coalesce("is_edited", F.lit(False)).alias("edited"),
                            F.coalesce("is_deleted", F.lit(False)).alias("deleted"))
    daily = flags.groupBy("conversation_id", "day").agg(
        F.count_distinct("id").alias("messages"),
        F.count_distinct(F.when(F.col("edited"), F.col("id"))).alias("edited"),
        F.count_distinct(F.when(F.col("deleted"), F.col("id"))).alias("deleted"))
    return daily.withColumn("edited_share", F.col("edited") / F.col("messages")) \
        .withColumn("deleted_share", F.col("deleted") / F.col("messages"))


def stale_read_pointers(members: DataFrame, messages: DataFrame) -> DataFrame:
    """Memberships whose read pointer names a message of another conversation or no message.

    Both are legal in the schema but point at client bugs. ``problem`` is
    'other_conversation' or 'missing_message'.
    """
    pointers = members.select(F.col("id").alias("membership_id"), "conversation_id", "user_id",
                              "last_read_message_id").where(F.col("last_read_message_id").isNotNull())
    anywhere = messages.select(F.col("id").alias("last_read_message_id")).distinct() \
        .withColumn("_exists", F.lit(True))
    at_home = messages.select(F.col("id").alias("last_read_message_id"), "conversation_id").distinct() \
        .withColumn("_at_home", F.lit(True))
    joined = pointers.join(anywhere, "last_read_message_id", "left") \
        .join(at_home, ["last_read_message_id", "conversation_id"], "left")
    problem = F.when(F.col("_exists").isNull(), "missing_message") \
        .when(F.col("_at_home").isNull(), "other_conversation")
    return joined.select("membership_id", "conversation_id", "user_id", "last_read_message_id",
                         problem.alias("problem")).where(F.col("problem").isNotNull())


def first_message_delay_daily(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC day of account creation: accounts created, how many have sent a message,
    the exact nearest-rank median and 90th percentile of minutes from creation to the
    first message, and how many first messages predate their account (a data fault).

    Per account and per sender, the earliest times are partial aggregations; the
    percentiles come from a (day, minutes) histogram, never from a day's raw values.
    """
    accounts = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")) \
        .agg(F.min("created_at").alias("created_at"))
    firsts = messages.groupBy(F.col("sender_id").alias("user_id")).agg(F.min("created_at").alias("first_at"))
    joined = accounts.join(firsts, "user_id", "left") \
        .withColumn("day", utc_date(F.col("created_at"))) \
        .withColumn("delay_minutes",
                    F.floor((F.unix_micros("first_at") - F.unix_micros("created_at")) / F.lit(60_000_000)))
    counts = joined.groupBy("day").agg(
        F.count("*").alias("accounts"),
        F.count("first_at").alias("senders"),
        F.count_if(F.col("delay_minutes") < 0).alias("before_signup"))
    delays = joined.where(F.col("delay_minutes") >= 0).select("day", "delay_minutes")
    pct = exact_percentiles(delays, ["day"], "delay_minutes", {"p50_delay_minutes": 0.5, "p90_delay_minutes": 0.9}) \
        .select("day", "p50_delay_minutes", "p90_delay_minutes")
    return counts.join(pct, "day", "left").select("day", "accounts", "senders", "p50_delay_minutes",
                                                  "p90_delay_minutes", "before_signup")


def weekly_retention(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Per week in which accounts were created (weeks start on Monday, UTC) and week after it: how many of
    them sent a message then, up to the week of the latest message.

    Senders are reduced to one row per week before they meet the accounts, so a busy account costs
    no more than a quiet one.
    """
    cohorts = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")) \
        .agg(F.trunc(utc_date(F.min("created_at")), "week").alias("cohort_week"))
    weeks = messages.select(F.col("sender_id").alias("user_id"),
                            F.trunc(utc_date(F.col("created_at")), "week").alias("week")).distinct()
    active = cohorts.join(weeks, "user_id").where(F.col("week") >= F.col("cohort_week")) \
        .groupBy("cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after")) \
        .agg(F.count("*").alias("active"))
    last = weeks.select(F.max("week")).scalar()
    span = F.greatest(F.lit(0), F.coalesce((F.date_diff(last, "cohort_week") / 7).cast("int"), F.lit(0)))
    grid = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size")) \
        .select("cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), span)).alias("weeks_after"))
    counted = grid.join(active, ["cohort_week", "weeks_after"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return counted.select("cohort_week", "weeks_after", "cohort_size", "active",
                          (F.col("active") / F.col("cohort_size")).alias("retention"))
