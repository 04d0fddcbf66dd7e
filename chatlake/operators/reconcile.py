"""Comparing the status that recorded calls were served with the one that the account rules give them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators.accounts import login_calls, me_calls, register_calls, registration_outcomes
from chatlake.operators.audit import audit_logins, audit_tokens
from chatlake.schemas import LOGIN_ROUTE, ME_ROUTE, REGISTER_ROUTE


def expected_statuses(calls: DataFrame, users: DataFrame, secret: str) -> DataFrame:
    """``route, seq, expected_status`` per call of the three account routes.

    Logins whose email several accounts share are left out, as it is open which of them answered.
    """
    outcomes = {REGISTER_ROUTE: registration_outcomes(register_calls(calls), users),
                LOGIN_ROUTE: audit_logins(login_calls(calls), users).where(~F.col("shared_email")),
                ME_ROUTE: audit_tokens(me_calls(calls), users, secret)}
    parts = [o.select(F.lit(route).alias("route"), "seq", F.col("status").alias("expected_status")) for route, o in outcomes.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def served_statuses(expected: DataFrame, call_requests: DataFrame, requests: DataFrame) -> DataFrame:
    """``expected`` with ``request_id`` and ``served_status``, both NULL where no record tells them.

    A call whose access records differ in status has a row for each.
    """
    served = requests.where(F.col("request_id").isNotNull()).select("request_id", F.col("status").alias("served_status")).distinct()
    named = call_requests.where(F.col("request_id").isNotNull()).select("seq", "request_id").distinct()
    return expected.join(named.join(served, "request_id"), "seq", "left")
