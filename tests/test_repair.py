"""The repaired chat tables keep every constraint, and every row is accounted for."""

import os

import pytest

from chatlake.operators.integrity import check_columns, find_duplicate_keys, find_orphans
from chatlake.operators.repair import repair_users
from chatlake.plans.repair import repair_chat_snapshot, repair_tables
from chatlake.schemas import V4_FOREIGN_KEYS, V4_SPECS, V4_UNIQUE_KEYS
from chatlake.sources import read_tables
from tests.rows import T0, table, uid


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_no_check_finds_anything_in_the_written_tables(spark, data_root, scratch, which):
    path = os.path.join(data_root, which)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), which)
    counts = repair_chat_snapshot(spark, path, scratch).collect()
    written = {t: spark.read.schema(V4_SPECS[t].schema).parquet(f"{scratch}/tables/{t}") for t in V4_SPECS}
    assert check_columns(written, V4_SPECS).count() == 0
    assert find_duplicate_keys(written, V4_UNIQUE_KEYS).count() == 0
    assert find_orphans(written, V4_FOREIGN_KEYS).count() == 0
    for name, rows in read_tables(spark, path, V4_SPECS).items():
        distinct = rows.distinct()
        assert sum(r.n for r in counts if r.table_name == name) == distinct.count()
        # removed rows are written as they were stored
        removed = spark.read.parquet(f"{scratch}/removed/{name}").drop("fate")
        assert removed.select(*rows.columns).subtract(distinct).count() == 0


def test_references_follow_merged_accounts(spark, scratch):
    times = {"created_at": T0, "updated_at": T0}
    account = {"name": "n", "password": "made up", **times}
    later = {"created_at": T0.replace(day=2), "updated_at": T0.replace(day=2)}
    users = [{"id": uid(1), "email": "a@x.io", **account}, {"id": uid(2), "email": "a@x.io", **account, **later},
             {"id": uid(3), "email": "A@x.io", **account}, {"id": uid(4), "email": None, **account}]
    chats = [{"id": uid(10), "type": "group", **times}, {"id": uid(11), "type": "channel", **times}]
    text = {"content": "hi", "is_edited": False, "is_deleted": False, "conversation_id": uid(10), **times}
    messages = [{"id": uid(20), "sender_id": uid(2), **text}, {"id": uid(21), "sender_id": uid(4), **text},
                {"id": uid(22), "sender_id": uid(1), **text, "conversation_id": uid(11)}, {"id": uid(20), "sender_id": uid(1), **text, **later}]
    members = [{"id": uid(30), "conversation_id": uid(10), "user_id": uid(1), "last_read_message_id": uid(20), **times},
               {"id": uid(31), "conversation_id": uid(10), "user_id": uid(2), "last_read_message_id": uid(21), **later}]
    tables = {n: table(spark, n, rows) for n, rows in
              {"users": users, "chats": chats, "messages": messages, "chat_members": members}.items()}
    counts = {(r.table_name, r.fate): r.n for r in repair_tables(tables, scratch).collect()}
    assert counts == {("users", "kept"): 2, ("users", "merged"): 1, ("users", "invalid"): 1, ("chats", "kept"): 1, ("chats", "invalid"): 1,
                      ("messages", "kept"): 1, ("messages", "orphan"): 2, ("messages", "duplicate"): 1,
                      ("chat_members", "kept"): 1, ("chat_members", "duplicate"): 1}
    read = lambda path: [tuple(r) for r in spark.read.parquet(f"{scratch}/{path}").collect()]
    assert read("merged_accounts") == [(uid(2), uid(1))]
    # both memberships are the earlier account's now; the newer one points to a message that isn't kept
    assert [r[:4] for r in read("tables/chat_members")] == [(uid(31), uid(10), uid(1), None)]
    assert [(r[0], r[2]) for r in read("tables/messages")] == [(uid(20), uid(1))]


def test_odd_rows_are_checked_in_the_scan_that_finds_repeats(spark, scratch):
    account = {"id": uid(1), "name": "n", "email": "a@x.io", "password": "made up", "created_at": T0, "updated_at": T0}
    rows = [account, account, account | {"email": None}, account | {"email": None}, account | {"id": None, "email": None}, dict.fromkeys(account)]
    table(spark, "users", rows).write.parquet(f"{scratch}/users")
    repaired = repair_users(spark.read.schema(V4_SPECS["users"].schema).parquet(f"{scratch}/users"))
    got = sorted((r.fate, str(r.id), str(r.keeper)) for r in repaired.collect())
    assert got == [("invalid", uid(1), "None")] + [("invalid", "None", "None")] * 2 + [("kept", uid(1), uid(1))]
    # valid and invalid rows come out of the same shuffle
    assert "ReusedExchange" in repaired._jdf.queryExecution().executedPlan().toString()


def test_counts_need_no_further_read_and_empty_tables_have_none(spark, scratch):
    tables = {n: table(spark, n, []) for n in V4_SPECS}
    assert repair_tables(tables, f"{scratch}/empty").collect() == []
    tables["chats"] = table(spark, "chats", [dict.fromkeys(["id", "type"])] * 2)
    counts = repair_tables(tables, f"{scratch}/one")
    assert [tuple(r) for r in counts.collect()] == [("chats", "invalid", 1)]
    assert "FileScan" not in counts._jdf.queryExecution().executedPlan().toString()
