"""Deletes of any current table follow the restrict and cascade rules, and leave no orphans."""

from pyspark.sql import functions as F

from chatlake.operators import erasure, integrity
from chatlake.schemas import V4_FOREIGN_KEYS
from tests.rows import T0, table, uid


def _tables(spark):
    users = table(spark, "users", [{"id": uid(i), "email": f"u{i}@x.org"} for i in (1, 2, 3)])
    chats = table(spark, "chats", [{"id": uid(10), "type": "group"}, {"id": uid(11), "type": "direct"},
                                   {"id": uid(12), "type": "direct"}])
    members = table(spark, "chat_members", [
        {"id": uid(20), "conversation_id": uid(10), "user_id": uid(1), "last_read_message_id": uid(31)}])
    messages = table(spark, "messages", [
        {"id": uid(30), "conversation_id": uid(11), "sender_id": uid(2), "created_at": T0},
        {"id": uid(31), "conversation_id": uid(12), "sender_id": uid(3), "created_at": T0},
        {"id": uid(32), "conversation_id": uid(12), "sender_id": uid(2), "created_at": T0}])
    return {"users": users, "chats": chats, "chat_members": members, "messages": messages}


def _keys(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def test_conversation_deletes(spark):
    t = _tables(spark)
    blocked = {(r.id, r.constraint_name) for r in
               erasure.blocked_deletes_of("chats", _keys(spark, uid(10), uid(11), uid(12)), t).collect()}
    assert blocked == {(uid(10), "conversation_member_conversation_id_conversations_id_fkey"),
                       (uid(12), "conversation_member_last_read_message_id_messages_id_fkey")}
    after = erasure.cascade_delete("chats", _keys(spark, uid(10), uid(11), uid(12)), t)
    assert {r.id for r in after["chats"].collect()} == {uid(10), uid(12)}
    assert {r.id for r in after["messages"].collect()} == {uid(31), uid(32)}
    assert integrity.find_orphans(after, V4_FOREIGN_KEYS).count() == 0


def test_message_membership_and_user_deletes(spark):
    t = _tables(spark)
    blocked = erasure.blocked_deletes_of("messages", _keys(spark, uid(30), uid(31)), t).collect()
    assert [(r.id, r.constraint_name) for r in blocked] == [
        (uid(31), "conversation_member_last_read_message_id_messages_id_fkey")]
    assert erasure.blocked_deletes_of("chat_members", _keys(spark, uid(20)), t).count() == 0
    after = erasure.cascade_delete("users", _keys(spark, uid(1), uid(2), uid(3)), t)
    assert {r.id for r in after["users"].collect()} == {uid(1), uid(3)}
    assert after["messages"].where(F.col("sender_id") == uid(2)).count() == 0
    assert integrity.find_orphans(after, V4_FOREIGN_KEYS).count() == 0
