"""Schema migration v3 to v4: conversations, messages, memberships and read pointers."""

import datetime as dt

from chatlake.operators import integrity, migration
from chatlake.schemas import V4_FOREIGN_KEYS, V4_UNIQUE_KEYS
from tests.rows import T0, table, uid


def test_members_and_read_pointers(spark):
    a, b, c = uid(1), uid(2), uid(3)
    chats = table(spark, "chats_v3", [{"id": uid(10), "user1_id": a, "user2_id": b, "created_at": T0,
                                       "updated_at": T0},
                                      {"id": uid(11), "user1_id": c, "user2_id": c, "created_at": T0,
                                       "updated_at": T0}])
    t1 = T0 + dt.timedelta(minutes=1)
    msgs = table(spark, "messages_v3", [
        {"id": uid(20), "conversation_id": uid(10), "sender_id": a, "content": "x", "is_read": True, "created_at": T0},
        {"id": uid(22), "conversation_id": uid(10), "sender_id": b, "content": "x", "is_read": True, "created_at": t1},
        {"id": uid(21), "conversation_id": uid(10), "sender_id": b, "content": "x", "is_read": True, "created_at": t1},
        {"id": uid(23), "conversation_id": uid(10), "sender_id": a, "content": "x", "is_read": False,
         "created_at": t1 + dt.timedelta(minutes=1)},
        {"id": uid(24), "conversation_id": uid(11), "sender_id": c, "content": "x", "is_read": True, "created_at": T0}])
    members = migration.migrate_members(chats, msgs)
    got = {(r.conversation_id, r.user_id): r.last_read_message_id for r in members.collect()}
    assert got == {(uid(10), a): uid(22), (uid(10), b): uid(20), (uid(11), c): None}
    assert members.select("id").distinct().count() == 3


def test_migrated_tables_pass_audits(spark):
    chats = table(spark, "chats_v3", [{"id": uid(10), "user1_id": uid(1), "user2_id": uid(2), "created_at": T0,
                                       "updated_at": T0}])
    msgs = table(spark, "messages_v3", [{"id": uid(20), "conversation_id": uid(10), "sender_id": uid(1),
                                         "content": "x", "is_read": True, "created_at": T0, "updated_at": T0}])
    users = table(spark, "users", [{"id": uid(1), "email": "a@x.org"}, {"id": uid(2), "email": "b@x.org"}])
    v4 = {"users": users, "chats": migration.migrate_conversations(chats),
          "messages": migration.migrate_messages(msgs), "chat_members": migration.migrate_members(chats, msgs)}
    assert integrity.find_duplicate_keys(v4, V4_UNIQUE_KEYS).count() == 0
    assert integrity.find_orphans(v4, V4_FOREIGN_KEYS).count() == 0
    row = v4["messages"].collect()[0]
    assert (row.is_edited, row.is_deleted) == (False, False) and "is_read" not in v4["messages"].columns
    assert v4["chats"].collect()[0].type == "direct"
