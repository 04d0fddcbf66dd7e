"""Logins are judged by the accounts as they were at the time of the call."""

import datetime as dt
import hashlib
import random

from chatlake.operators.asof import audit_logins_as_of_call
from chatlake.schemas import LOGIN_ROUTE
from tests.rows import T0, table, uid

# Made up for the tests.
PASSWORD = "Abcdef1!"
HASH = "sha256$ab$" + hashlib.sha256(("ab" + PASSWORD).encode()).hexdigest()


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def user(n, email, created=0, password=HASH):
    return dict(id=uid(n), name=f"n{n}", email=email, password=password, created_at=at(created), updated_at=at(created))


def change(i, n, minute, email, columns=("email",)):
    return dict(change_id=i, user_id=uid(n), changed_at=at(minute), op="update", set_columns=list(columns), email=email)


def login(seq, minute, email, password=PASSWORD):
    return dict(seq=seq, ts=at(minute), route=LOGIN_ROUTE, email=email, password=password)


def outcomes(spark, calls, users, changes):
    out = audit_logins_as_of_call(table(spark, "api_calls", calls), table(spark, "users", users), table(spark, "user_changes", changes))
    assert out.columns == ["seq", "status", "reason", "user_id"]
    return {r.seq: (r.status, r.reason, r.user_id) for r in out.collect()}


def test_an_email_that_changed_hands_leads_to_its_owner_at_the_time(spark):
    users = [user(1, "a@x.org"), user(2, "b@x.org", created=5), user(3, "c@x.org", password="$2b$10$abc")]
    changes = [change(1, 1, 10, "old@x.org"), change(2, 2, 20, "a@x.org"), change(3, 3, 30, "a@x.org"), change(4, 3, 40, None)]
    calls = [login(1, 9, "a@x.org"), login(2, 10, "a@x.org"), login(3, 15, "a@x.org"), login(4, 20, "a@x.org"),
             login(5, 25, "a@x.org", "Wrong123!"), login(6, 35, "a@x.org"), login(7, 40, "a@x.org"), login(8, 4, "b@x.org"),
             login(9, 5, "b@x.org"), login(10, 29, "c@x.org"), login(11, 9, "A@x.org"), login(12, 9, None), login(13, 9, "a@x.org", None)]
    assert outcomes(spark, calls + calls[:3], users + users[:1], changes[::-1] + changes) == {
        1: (200, "success", uid(1)), 2: (400, "unknown_email", None), 3: (400, "unknown_email", None),
        4: (200, "success", uid(2)), 5: (400, "wrong_password", uid(2)), 6: (None, "several_accounts", None),
        7: (200, "success", uid(2)), 8: (400, "unknown_email", None), 9: (200, "success", uid(2)),
        10: (500, "unsupported_hash", uid(3)), 11: (400, "unknown_email", None),
        12: (400, "invalid_payload", None), 13: (400, "invalid_payload", None)}


def test_no_rows(spark):
    assert outcomes(spark, [], [user(1, "a@x.org")], []) == {}
    assert outcomes(spark, [login(1, 1, "a@x.org")], [], []) == {1: (400, "unknown_email", None)}


def test_random_histories_equal_a_replay_in_time_order(spark):
    rng = random.Random(3)
    emails = [f"{c}@x.org" for c in "abcd"]
    users = [user(n, rng.choice(emails), created=rng.randrange(20)) for n in range(1, 13)]
    changes = [change(i, rng.randrange(1, 15), rng.randrange(60), rng.choice([*emails, None]),
                      rng.choice([["email"], ["email", "name"], ["name"]])) for i in range(1, 60)]
    calls = [login(s, rng.randrange(60), rng.choice(emails[:2] * 3 + emails)) for s in range(300)]

    def holders(email, ts):
        found = []
        for u in users:
            now = u["email"]
            for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
                if c["user_id"] == u["id"] and c["changed_at"] <= ts and "email" in c["set_columns"]:
                    now = c["email"]
            if now == email and u["created_at"] <= ts:
                found.append(u["id"])
        return found

    want = {}
    for c in calls:
        who = holders(c["email"], c["ts"])
        want[c["seq"]] = ((400, "unknown_email", None) if not who else (200, "success", who[0]) if len(who) == 1
                          else (None, "several_accounts", None))
    assert outcomes(spark, calls, users, changes) == want
