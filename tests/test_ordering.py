"""Hot-group-safe positions, running totals and predecessors equal a sort-based model."""

import random

from pyspark.sql import functions as F

from chatlake.operators.ordering import running_totals, session_numbers, with_previous


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 40)}"
        rows.append((key, rnd.randint(0, 500), i, rnd.randint(0, 1)))
    return rows


def test_running_totals_match_model(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, u int, v int")
    out = running_totals(df, ["k"], [F.col("t"), F.col("u")], {"pos": F.lit(1), "cum": F.col("v")},
                         group_totals={"size": "pos"}, num_slices=16)
    got = {r.u: (r.pos, r.cum, r.size) for r in out.collect()}
    want = {}
    by_key = {}
    for k, t, u, v in rows:
        by_key.setdefault(k, []).append((t, u, v))
    for k, items in by_key.items():
        items.sort()
        cum = 0
        for i, (t, u, v) in enumerate(items, start=1):
            cum += v
            want[u] = (i, cum, len(items))
    assert got == want


def test_hot_group_spreads_over_slices(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, u int, v int")
    sliced = df.repartitionByRange(16, "k", "t", "u").withColumn("s", F.spark_partition_id())
    assert sliced.where("k = 'hot'").select("s").distinct().count() > 4


def test_previous_matches_model(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, t int, u int, v int")
    out = with_previous(df, ["k"], [F.col("t"), F.col("u")], "t", "prev", num_slices=16)
    got = {r.u: r.prev for r in out.collect()}
    want = {}
    by_key = {}
    for k, t, u, v in rows:
        by_key.setdefault(k, []).append((t, u))
    for items in by_key.values():
        items.sort()
        prev = None
        for t, u in items:
            want[u] = prev
            prev = t
    assert got == want


def test_session_numbers_match_model(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k string, t int, u int, v int")
    out = session_numbers(df, ["k"], [F.col("t"), F.col("u")], "t", 3, num_slices=16)
    got = {r.u: r.session for r in out.collect()}
    want = {}
    by_key = {}
    for k, t, u, v in rows:
        by_key.setdefault(k, []).append((t, u))
    for items in by_key.values():
        items.sort()
        session, prev = 0, None
        for t, u in items:
            if prev is None or t - prev > 3:
                session += 1
            want[u] = session
            prev = t
    assert got == want
