"""Hot-key lookup joins and NULL-key left joins equal the plain joins."""

import random

from pyspark.sql import functions as F

from chatlake.operators.joins import left_join_nullable, lookup_join


def _frames(spark):
    rnd = random.Random(1)
    big = [(i, "hot" if rnd.random() < 0.6 else (None if rnd.random() < 0.1 else f"k{rnd.randint(0, 300)}"))
           for i in range(5000)]
    lookup = [(f"k{i}", i) for i in range(0, 300, 2)] + [("hot", -1)]
    return (spark.createDataFrame(big, "row long, key string"),
            spark.createDataFrame(lookup, "key string, value long"))


def _rows(df):
    return sorted(tuple(r) for r in df.select("row", "key", "value").collect())


def test_lookup_join_equals_plain_join(spark):
    big, lookup = _frames(spark)
    keyed = big.where(F.col("key").isNotNull())
    for how in ("left", "inner"):
        got = lookup_join(keyed, lookup, ["key"], how, hot_keys=4)
        assert _rows(got) == _rows(keyed.join(lookup, "key", how))


def test_hot_keys_are_joined_map_side(spark):
    big, lookup = _frames(spark)
    got = lookup_join(big.where(F.col("key").isNotNull()), lookup, ["key"], "left", hot_keys=4)
    assert "BroadcastHashJoin" in got._jdf.queryExecution().executedPlan().toString()


def test_left_join_nullable_equals_plain_left_join(spark):
    big, lookup = _frames(spark)
    for hot in (0, 4):
        got = left_join_nullable(big, lookup, ["key"], hot_keys=hot)
        assert _rows(got) == _rows(big.join(lookup, "key", "left"))


def test_lookup_semi_and_anti_equal_plain(spark):
    big, lookup = _frames(spark)
    keyed = big.where(F.col("key").isNotNull())
    for how in ("left_semi", "left_anti"):
        got = sorted(tuple(r) for r in lookup_join(keyed, lookup, ["key"], how, hot_keys=4).collect())
        want = sorted(tuple(r) for r in keyed.join(lookup, "key", how).collect())
        assert got == want
