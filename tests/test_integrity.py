"""Column rules, duplicate keys, orphans, blocked deletes, erasure and change merges."""

import datetime as dt

from chatlake.operators import changes, erasure, integrity
from chatlake.schemas import V3_PAIR_KEY, V4_FOREIGN_KEYS, V4_SPECS, V4_UNIQUE_KEYS
from tests.rows import T0, table, uid


def _v4(spark):
    users = table(spark, "users", [
        {"id": uid(1), "name": "A", "email": "a@x.org", "password": "p", "created_at": T0, "updated_at": T0},
        {"id": uid(2), "name": "n" * 256, "email": "b@x.org", "password": "p", "created_at": T0, "updated_at": T0},
        {"id": "NOT-A-UUID", "name": "C", "email": "c@x.org", "password": "p", "created_at": T0, "updated_at": T0},
        {"id": uid(4), "name": "D", "email": "d@x.org", "password": "p", "created_at": T0, "updated_at": T0}])
    chats = table(spark, "chats", [{"id": uid(10), "type": "channel", "created_at": T0, "updated_at": T0},
                                   {"id": uid(11), "type": "group", "created_at": T0, "updated_at": T0}])
    members = table(spark, "chat_members", [
        {"id": uid(20), "conversation_id": uid(10), "user_id": uid(1), "last_read_message_id": uid(31),
         "created_at": T0, "updated_at": T0},
        {"id": uid(21), "conversation_id": uid(10), "user_id": uid(1), "last_read_message_id": None,
         "created_at": T0, "updated_at": T0},
        {"id": uid(22), "conversation_id": uid(99), "user_id": uid(1), "last_read_message_id": None,
         "created_at": T0, "updated_at": T0}])
    messages = table(spark, "messages", [
        {"id": uid(30), "conversation_id": uid(10), "sender_id": uid(2), "content": None, "is_edited": False,
         "is_deleted": False, "created_at": T0, "updated_at": T0},
        {"id": uid(31), "conversation_id": uid(10), "sender_id": uid(4), "content": "hi", "is_edited": False,
         "is_deleted": False, "created_at": T0, "updated_at": T0},
        {"id": uid(32), "conversation_id": uid(11), "sender_id": uid(2), "content": "yo", "is_edited": False,
         "is_deleted": False, "created_at": T0, "updated_at": T0}])
    return {"users": users, "chats": chats, "chat_members": members, "messages": messages}


def test_column_rules(spark):
    got = {(r.table_name, r.row_id, r.column_name, r.rule)
           for r in integrity.check_columns(_v4(spark), V4_SPECS).collect()}
    assert got == {("users", uid(2), "name", "too_long"), ("users", "NOT-A-UUID", "id", "bad_uuid"),
                   ("chats", uid(10), "type", "bad_enum"), ("messages", uid(30), "content", "not_null")}


def test_duplicates_and_orphans(spark):
    t = _v4(spark)
    dups = {(r.constraint_name, r.key_value, r.n) for r in integrity.find_duplicate_keys(t, V4_UNIQUE_KEYS).collect()}
    assert dups == {("unique_member_per_conversation", f"{uid(10)},{uid(1)}", 2)}
    orph = {(r.constraint_name, r.child_id, r.missing_key) for r in integrity.find_orphans(t, V4_FOREIGN_KEYS).collect()}
    assert orph == {("conversation_member_conversation_id_conversations_id_fkey", uid(22), uid(99))}


def test_v3_mirrored_pairs_are_legal(spark):
    chats = table(spark, "chats_v3", [{"id": uid(1), "user1_id": "a", "user2_id": "b"},
                                      {"id": uid(2), "user1_id": "b", "user2_id": "a"},
                                      {"id": uid(3), "user1_id": "a", "user2_id": "b"}])
    found = {(r.constraint_name, r.key_value, r.n) for r in integrity.duplicate_keys(chats, V3_PAIR_KEY).collect()}
    assert found == {("unique_conversation_pair", "a,b", 2)}


def test_blocked_deletes_and_erasure(spark):
    t = _v4(spark)
    keys = spark.createDataFrame([(uid(1),), (uid(2),), (uid(4),), (uid(77),)], "user_id string")
    blocks = {(r.user_id, r.constraint_name) for r in
              erasure.blocked_deletes(keys, t["users"], t["chat_members"], t["messages"]).collect()}
    assert blocks == {(uid(1), "conversation_member_user_id_users_id_fkey"),
                      (uid(4), "conversation_member_last_read_message_id_messages_id_fkey")}
    out = erasure.erase_outcomes(keys, t["users"], t["chat_members"], t["messages"])
    got = {r.user_id: (r.outcome, r.messages_removed) for r in out.collect()}
    assert got == {uid(1): ("blocked", 0), uid(2): ("deleted", 2), uid(4): ("blocked", 0), uid(77): ("absent", 0)}
    users_left, messages_left = erasure.apply_erasure(out, t["users"], t["messages"])
    after = dict(t, users=users_left, messages=messages_left)
    before = set(integrity.find_orphans(t, V4_FOREIGN_KEYS).collect())
    assert set(integrity.find_orphans(after, V4_FOREIGN_KEYS).collect()) <= before
    assert messages_left.count() == 1


def test_update_sets_null_and_stamps(spark):
    now = dt.datetime(2027, 1, 1)
    users = table(spark, "users", [
        {"id": uid(1), "name": "A", "email": "a@x.org", "password": "p", "image_url": "u.png",
         "created_at": T0, "updated_at": T0},
        {"id": uid(2), "name": "B", "email": "b@x.org", "password": "p", "image_url": "b.png",
         "created_at": T0, "updated_at": T0}])
    ch = table(spark, "user_changes", [
        {"change_id": 1, "user_id": uid(1), "op": "update", "set_columns": ["image_url", "name"], "name": "A1",
         "image_url": None, "changed_at": T0},
        {"change_id": 2, "user_id": uid(1), "op": "update", "set_columns": ["name"], "name": "A2",
         "changed_at": T0 + dt.timedelta(seconds=1)},
        {"change_id": 2, "user_id": uid(1), "op": "update", "set_columns": ["name"], "name": "A2",
         "changed_at": T0 + dt.timedelta(seconds=1)},
        {"change_id": 3, "user_id": uid(9), "op": "update", "set_columns": ["name"], "name": "ghost",
         "changed_at": T0},
        {"change_id": 4, "user_id": uid(2), "op": "delete", "set_columns": [], "changed_at": T0}])
    got = {r.id: r for r in changes.apply_updates(users, ch, now).collect()}
    assert (got[uid(1)].name, got[uid(1)].image_url, got[uid(1)].email) == ("A2", None, "a@x.org")
    assert got[uid(1)].updated_at == now and got[uid(1)].created_at == T0
    assert got[uid(2)].updated_at == T0 and got[uid(2)].name == "B"
    assert len(got) == 2
    assert [r.change_id for r in changes.changes_for_absent_users(users, ch).collect()] == [3]
