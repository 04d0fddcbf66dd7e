"""Served and expected statuses of recorded calls, against the outcomes of the single audits."""

import os
from collections import Counter

from chatlake.plans import accounts
from tests.compare import duck_connection


def test_counts_equal_the_audits_joined_with_the_access_records(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.01")
    con = duck_connection(path)
    shared = {r[0] for r in con.sql("""
        SELECT DISTINCT seq FROM api_calls WHERE route = '/api/users/login' AND email IN
          (SELECT email FROM users GROUP BY email HAVING count(DISTINCT id) > 1)""").fetchall()}
    served = {}
    for seq, request_id, status in con.sql("""
            SELECT DISTINCT c.seq, c.request_id, r.status FROM call_requests c JOIN requests r ON r.request_id = c.request_id""").fetchall():
        served.setdefault(seq, set()).add((request_id, status))
    want, differing = Counter(), set()
    for route, job in (("/api/users/register", accounts.register_users), ("/api/users/login", accounts.audit_logins),
                       ("/api/users/me", accounts.audit_tokens)):
        for r in job(spark, path).collect():
            if route == "/api/users/login" and r.seq in shared:
                continue
            found = served.get(r.seq, {(None, None)})
            want.update({(route, r.status, s) for _, s in found})
            differing |= {(r.seq, i, r.status, s) for i, s in found if s is not None and s != r.status}
    got = accounts.reconcile_served_outcomes(spark, path, scratch)
    assert {(r.route, r.expected_status, r.served_status): r.calls for r in got.collect()} == dict(want)
    written = spark.read.parquet(f"{scratch}/differing")
    assert written.columns == ["seq", "request_id", "expected_status", "served_status"]
    assert {tuple(r) for r in written.collect()} == differing
