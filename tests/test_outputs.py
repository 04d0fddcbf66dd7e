"""Jobs whose outputs carry fresh ids, salts or the run time, checked on everything else."""

import datetime as dt
import hashlib
import os

import pytest

from chatlake.functions.text import JS_WHITESPACE
from chatlake.plans import accounts, integrity, logs, migration
from tests.compare import duck_connection


@pytest.fixture(scope="module")
def small(data_root):
    path = os.path.join(data_root, "sf0.01")
    return path, duck_connection(path)


def test_hash_credentials_laws(spark, small):
    path, con = small
    pw = dict(con.sql("SELECT seq, any_value(password) FROM api_calls WHERE route = '/api/users/register' "
                      "AND password IS NOT NULL GROUP BY seq").fetchall())
    rows = accounts.hash_credentials(spark, path).collect()
    assert {r.seq for r in rows} == set(pw)
    hashes = set()
    for r in rows:
        scheme, salt, digest = r.password_hash.split("$")
        trimmed = pw[r.seq].strip(JS_WHITESPACE)
        assert scheme == "sha256" and len(salt) >= 16
        assert hashlib.sha256((salt + trimmed).encode()).hexdigest() == digest
        assert hashlib.sha256((salt + trimmed + "x").encode()).hexdigest() != digest
        assert pw[r.seq] not in r.password_hash or len(pw[r.seq]) < 3
        hashes.add(r.password_hash)
    assert len(hashes) == len(rows)


def test_migrate_members_against_statement(spark, small):
    path, con = small
    want = sorted(con.sql("""
        WITH m AS (SELECT c.id AS conversation_id, u.user_id
                   FROM chats_v3 c, LATERAL (SELECT DISTINCT unnest([c.user1_id, c.user2_id]) AS user_id) u)
        SELECT m.conversation_id, m.user_id,
               (SELECT arg_max(x.id, (x.created_at, x.id)) FROM messages_v3 x
                WHERE x.conversation_id = m.conversation_id AND x.is_read AND x.sender_id <> m.user_id)
        FROM m""").fetchall(), key=str)
    got_df = migration.migrate_members(spark, path)
    got = sorted(((r.conversation_id, r.user_id, r.last_read_message_id) for r in got_df.collect()), key=str)
    assert got == want
    assert got_df.select("id").distinct().count() == len(want)


def test_apply_user_changes_against_statement(spark, small, scratch):
    path, con = small
    now = dt.datetime(2030, 1, 1)
    want = sorted(con.sql("""
        WITH ch AS (SELECT DISTINCT * FROM user_changes WHERE op = 'update'),
        last AS (
          SELECT user_id,
            bool_or(list_contains(set_columns, 'name')) AS set_name,
            arg_max_null(name, (changed_at, change_id)) FILTER (WHERE list_contains(set_columns, 'name')) AS new_name,
            bool_or(list_contains(set_columns, 'email')) AS set_email,
            arg_max_null(email, (changed_at, change_id)) FILTER (WHERE list_contains(set_columns, 'email')) AS new_email,
            bool_or(list_contains(set_columns, 'image_url')) AS set_image,
            arg_max_null(image_url, (changed_at, change_id)) FILTER (WHERE list_contains(set_columns, 'image_url'))
              AS new_image
          FROM ch GROUP BY user_id)
        SELECT u.id, CASE WHEN l.set_name THEN l.new_name ELSE u.name END,
               CASE WHEN l.set_email THEN l.new_email ELSE u.email END, u.password,
               CASE WHEN l.set_image THEN l.new_image ELSE u.image_url END,
               l.user_id IS NOT NULL AS changed
        FROM (SELECT DISTINCT * FROM users) u LEFT JOIN last l ON u.id = l.user_id""").fetchall(), key=str)
    out = integrity.apply_user_changes(spark, path, f"{scratch}/out", now)
    got = sorted(((r.id, r.name, r.email, r.password, r.image_url, r.updated_at == now) for r in out.collect()),
                 key=str)
    assert got == want


def test_access_log_against_rows(spark, small):
    path, con = small
    rows = logs.build_access_log(spark, path).collect()
    assert len(rows) == con.sql("SELECT count(*) FROM requests").fetchall()[0][0]
    assert all(r.request_id for r in rows)
    assert all(r.duration == f"{r.end_time - r.start_time}ms" for r in rows)
    for r in rows:
        for k, v in r.query.items():
            hidden = any(p in k.lower() for p in ("token", "password", "api_key", "code", "secret"))
            assert (v == "[REDACTED]") or not hidden


def test_app_lines_equal_access_plus_error(spark, small, scratch):
    path, _ = small
    counts = logs.write_logs(spark, path, f"{scratch}/logs").collect()
    by = {}
    for r in counts:
        by.setdefault(r.log_date, {})[r.channel] = r.lines
    assert by
    for day, ch in by.items():
        assert ch.get("app", 0) == ch.get("access", 0) + ch.get("error", 0), day
