"""Archives of personal data: complete, without password hashes, replaced by a rerun."""

import datetime as dt
import json
import os

from chatlake.operators.export import personal_records
from chatlake.plans.privacy import export_personal_data, read_archives, write_archives
from tests.compare import duck_connection
from tests.rows import T0, table, uid


def test_every_record_of_the_asked_accounts_is_exported(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.01")
    rows = export_personal_data(spark, path, scratch).collect()
    want = duck_connection(path).sql("""
        WITH k AS (SELECT DISTINCT user_id FROM user_changes WHERE op = 'delete' AND user_id IN (SELECT id FROM users))
        SELECT id, 'account', id FROM (SELECT DISTINCT * FROM users) WHERE id IN (FROM k)
        UNION ALL SELECT user_id, 'membership', id FROM (SELECT DISTINCT * FROM chat_members) WHERE user_id IN (FROM k)
        UNION ALL SELECT sender_id, 'message', id FROM (SELECT DISTINCT * FROM messages) WHERE sender_id IN (FROM k)
        UNION ALL SELECT user_id, 'change', change_id::VARCHAR FROM (SELECT DISTINCT * FROM user_changes) WHERE user_id IN (FROM k)
        """).fetchall()
    assert sorted(map(str, want)) == sorted(str((r.user_id, r.record_type, r.record_id)) for r in rows)
    assert not any("password" in r.record or "sha256$" in r.record or "$2b$" in r.record for r in rows)
    assert all(isinstance(json.loads(r.record), dict) for r in rows)


def test_odd_rows_and_accounts_too_many_to_broadcast(spark):
    message = {"id": uid(9), "sender_id": uid(1), "content": "hi"}
    tables = {"users": table(spark, "users", [{"id": uid(1)}, {"id": uid(1)}, {"id": uid(1), "password": "made up"}, {"id": None}, {"id": uid(2)}]),
              "chat_members": table(spark, "chat_members", [{"id": None, "user_id": uid(1)}, {"id": uid(5), "user_id": None}]),
              "messages": table(spark, "messages", [message, message, message | {"content": None}, message | {"sender_id": None}, message | {"sender_id": uid(2)}]),
              "user_changes": table(spark, "user_changes", [{"change_id": 1, "user_id": uid(1)}, {"change_id": 2, "user_id": uid(3)}])}
    accounts = spark.createDataFrame([(uid(1),), (uid(1),), (uid(3),), (None,)], "user_id string")
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")
    try:
        records = personal_records(tables, accounts)
        plan = records._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.user_id, r.record_type, str(r.record_id)) for r in records.collect())
    finally:
        spark.conf.set(size, before)
    # two accounts that differ only in the password are two records
    assert got == sorted([(uid(1), "account", uid(1))] * 2 + [(uid(1), "membership", "None"), (uid(1), "change", "1")] + [(uid(1), "message", uid(9))] * 2)
    # the rows of each table are filtered where they are read, before any of them is shuffled
    assert plan.count("BroadcastHashJoin") >= len(tables)


def test_a_rerun_replaces_the_archives(spark, scratch):
    at = T0.replace(microsecond=123456)
    text = 'made up "text"\n\\ 🙂'
    tables = {"users": table(spark, "users", [{"id": uid(1), "password": "made up", "created_at": at}, {"id": uid(2)}]),
              "chat_members": table(spark, "chat_members", []), "user_changes": table(spark, "user_changes", []),
              "messages": table(spark, "messages", [{"id": uid(9), "sender_id": uid(1), "content": text, "is_deleted": True}] * 3)}
    for who in (2, 1):
        accounts = spark.createDataFrame([(uid(who),), (uid(7),)], "user_id string")
        write_archives(personal_records(tables, accounts), scratch)
    got = {r.record_type: r for r in read_archives(spark, scratch).collect()}
    assert {r.user_id for r in got.values()} == {uid(1)} and set(got) == {"account", "message"}
    stored = json.loads(got["account"].record)
    assert dt.datetime.fromisoformat(stored["created_at"]) == at.astimezone(dt.timezone.utc) and "password" not in stored
    assert json.loads(got["message"].record)["content"] == text


def test_no_account_asked(spark, scratch):
    tables = {n: table(spark, n, []) for n in ("users", "chat_members", "messages", "user_changes")}
    write_archives(personal_records(tables, spark.createDataFrame([], "user_id string")), scratch)
    assert read_archives(spark, scratch).collect() == []
