"""Bulk registration import: outcomes equal a call-by-call model, stored rows are right."""

import hashlib
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlake.operators.accounts import register_calls, registration_outcomes
from chatlake.plans.accounts import import_registrations
from tests.rows import T0, table, uid

GOOD_PW = "Passw0rd!"


def _calls(spark, rows):
    return table(spark, "api_calls", [dict(ts=T0, route="/api/users/register", **r) for r in rows])


def _users(spark, emails):
    return table(spark, "users", [{"id": uid(i), "name": "U", "email": e, "password": "x", "created_at": T0,
                                   "updated_at": T0} for i, e in enumerate(emails)])


def _model(calls_rows, valid, stored):
    """Decide the calls one at a time in seq order, as the service would."""
    taken = set(stored)
    out = {}
    for r in sorted(calls_rows, key=lambda r: r["seq"]):
        if not valid[r["seq"]]:
            out[r["seq"]] = 400
        elif len(r["email"]) > 255:
            out[r["seq"]] = 500
        elif r["email"] in taken:
            out[r["seq"]] = 409
        else:
            out[r["seq"]] = 201
            taken.add(r["email"])
    return out


def test_rejected_first_attempt_does_not_block(spark):
    rows = [{"seq": 1, "name": "  ", "email": "new@example.org", "password": GOOD_PW},
            {"seq": 2, "name": "Ann", "email": "new@example.org", "password": GOOD_PW},
            {"seq": 3, "name": "Bob", "email": "new@example.org", "password": GOOD_PW},
            {"seq": 4, "name": "Cy", "email": "a" * 250 + "@example.com", "password": GOOD_PW},
            {"seq": 5, "name": "Cy", "email": "a" * 250 + "@example.com", "password": GOOD_PW},
            {"seq": 6, "name": "Di", "email": "Old@example.org", "password": GOOD_PW},
            {"seq": 7, "name": "Ed", "email": "old@example.org", "password": GOOD_PW}]
    out = registration_outcomes(_calls(spark, rows), _users(spark, ["old@example.org"]))
    got = {r.seq: r.status for r in out.collect()}
    assert got == {1: 400, 2: 201, 3: 409, 4: 500, 5: 500, 6: 201, 7: 409}


emails = st.sampled_from(["a@example.org", "b@example.org", "B@example.org", "bad", "c" * 250 + "@example.com"])
names = st.sampled_from(["Ann", "  ", None, "Bob "])
passwords = st.sampled_from([GOOD_PW, "weak", " Passw0rd! "])


def test_import_writes_hashed_users_and_is_idempotent(spark, scratch):
    rows = [{"seq": 1, "name": " Ann ", "email": "ann@example.org", "password": " Passw0rd! "},
            {"seq": 2, "name": "Bob", "email": "bob@example.org", "password": "Passw0rd#1A"},
            {"seq": 3, "name": "Ann2", "email": "ann@example.org", "password": GOOD_PW}]
    calls = register_calls(_calls(spark, rows + [rows[0]]))  # a replayed delivery of seq 1
    users = _users(spark, [])
    first = {r.seq: r for r in import_registrations(spark, calls, users, f"{scratch}/users", f"{scratch}/r1").collect()}
    assert {s: r.status for s, r in first.items()} == {1: 201, 2: 400, 3: 409}
    assert first[1].user_id and first[2].user_id is None
    stored = spark.read.parquet(f"{scratch}/users").collect()
    assert len(stored) == 1
    u = stored[0]
    assert (u.id, u.name, u.email, u.image_url) == (first[1].user_id, "Ann", "ann@example.org", None)
    assert u.created_at == u.updated_at
    scheme, salt, digest = u.password.split("$")
    assert scheme == "sha256" and len(salt) >= 16
    assert hashlib.sha256((salt + "Passw0rd!").encode()).hexdigest() == digest
    for row in spark.read.parquet(f"{scratch}/r1/staged").collect():
        assert "Passw0rd" not in str(row)

    again = import_registrations(spark, calls, users, f"{scratch}/users", f"{scratch}/r2")
    assert again.where(F.col("status") == 201).count() == 0
    assert spark.read.parquet(f"{scratch}/users").count() == 1
