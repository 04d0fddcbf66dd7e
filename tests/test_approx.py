"""Approximate dashboards stay within their stated error of the exact answers."""

import math
import os

import pytest

from chatlake.plans.catalog import JOBS
from tests.compare import duck_connection


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_connection(path)


def test_distinct_ips_within_five_percent(spark, tables):
    path, con = tables
    exact = dict(((str(d), r), n) for d, r, n in con.sql(
        "SELECT CAST(epoch_ms(start_time) AS DATE), base_url || path, count(DISTINCT ip) FROM requests GROUP BY 1, 2"
    ).fetchall())
    got = {(str(r.day), r.route): r.distinct_ips for r in JOBS["approx_distinct_ips_daily"](spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


def test_active_senders_within_five_percent(spark, tables):
    path, con = tables
    exact = dict((str(d), n) for d, n in con.sql(
        "SELECT CAST(timezone('UTC', created_at) AS DATE), count(DISTINCT sender_id) FROM messages GROUP BY 1"
    ).fetchall())
    got = {str(r.day): r.active_senders for r in JOBS["approx_daily_active_senders"](spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n, k


def test_percentiles_within_one_percent_of_rank(spark, tables):
    path, con = tables
    rows = con.sql("""
        SELECT CAST(epoch_ms(start_time) AS DATE) AS day, base_url || path AS route,
               list(end_time - start_time ORDER BY end_time - start_time) AS d
        FROM (SELECT DISTINCT * FROM requests) WHERE end_time >= start_time GROUP BY 1, 2""").fetchall()
    exact = {(str(day), route): d for day, route, d in rows}
    got = JOBS["approx_latency_percentiles"](spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(str(r.day), r.route)]
        n = len(values)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for p, v in ((0.50, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = math.ceil(p * n)  # 1-based nearest rank
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, p)
            assert min(abs(k - target) for k in ranks) <= slack, (r, p)


def test_heavy_hitters_bounds(spark, tables):
    path, con = tables
    counts = dict(con.sql("SELECT ip, count(*) FROM requests WHERE ip IS NOT NULL GROUP BY ip").fetchall())
    total = sum(counts.values())
    got = {r.ip: r.n_estimate for r in JOBS["approx_top_client_ips"](spark, path).collect()}
    for ip, n in counts.items():
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.005 * total:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.001 * total
