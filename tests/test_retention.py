"""Weekly retention on a few made-up accounts, around week boundaries."""

import datetime as dt

from chatlake.operators.chat import weekly_retention


def test_weeks_start_on_monday_and_quiet_weeks_count(spark):
    at = lambda month, day, hour=0: dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)
    users = spark.createDataFrame([("a", at(1, 11, 23)), ("a", at(1, 14)), ("b", at(1, 5)), ("c", at(1, 12)), ("d", at(2, 3))],
                                  "id string, created_at timestamp")
    messages = spark.createDataFrame([("a", at(1, 6)), ("a", at(1, 6)), ("b", at(1, 25, 23)), ("c", at(1, 11)), ("x", at(1, 20)),
                                      ("c", at(1, 12))], "sender_id string, created_at timestamp")
    got = sorted((str(r.cohort_week), r.weeks_after, r.cohort_size, r.active, r.retention)
                 for r in weekly_retention(users, messages).collect())
    assert got == [("2026-01-05", 0, 2, 1, 0.5), ("2026-01-05", 1, 2, 0, 0.0), ("2026-01-05", 2, 2, 1, 0.5),
                   ("2026-01-12", 0, 1, 1, 1.0), ("2026-01-12", 1, 1, 0, 0.0), ("2026-02-02", 0, 1, 0, 0.0)]
