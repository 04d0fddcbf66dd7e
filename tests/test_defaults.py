"""Insert defaults: omitted columns filled, explicit NULLs kept."""

import datetime as dt

from chatlake.operators.defaults import apply_defaults
from chatlake.schemas import MESSAGES


def test_omitted_columns_get_defaults(spark):
    now = dt.datetime(2026, 5, 1, 12, 0, 0)
    rows = spark.createDataFrame([("c1", "u1", "hi", None)],
                                 "conversation_id string, sender_id string, content string, is_deleted boolean")
    out = apply_defaults(rows, MESSAGES, now).collect()[0]
    assert len(out.id) == 36 and out.id.count("-") == 4
    assert out.is_edited is False and out.is_deleted is None
    assert out.created_at == out.updated_at == now
    assert (out.conversation_id, out.sender_id, out.content) == ("c1", "u1", "hi")
