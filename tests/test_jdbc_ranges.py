"""UUID range predicates split the key space into disjoint ranges that cover every key."""

import uuid

import pytest

from chatlake.sources.jdbc import uuid_range_predicates, with_declared_names


@pytest.mark.parametrize("parts", [1, 2, 7, 64])
def test_each_key_in_exactly_one_range(spark, parts):
    keys = [str(uuid.UUID(int=i * (2**128 // 97))) for i in range(97)]
    keys += ["00000000-0000-0000-0000-000000000000", "ffffffff-ffff-ffff-ffff-ffffffffffff", None]
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    total = 0
    for pred in uuid_range_predicates("id", parts):
        total += df.where(pred).count()
    assert total == len(keys)


def test_database_names_become_declared_names(spark):
    rows = spark.createDataFrame([("m1", "c1", "u1")], 'id string, conversationId string, senderId string')
    assert with_declared_names(rows).columns == ["id", "conversation_id", "sender_id"]
