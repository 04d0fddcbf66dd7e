"""Account jobs: registration import, credential hashing, lookups, login and token audits.

Every job takes the session and the folder holding the tables; jobs that write take an
output folder, by default a fresh one below the session's shared folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.calendar import utc_date
from chatlake.functions.passwords import Hasher, sha256_hasher
from chatlake.operators import accounts as acc
from chatlake.operators import audit
from chatlake.operators.asof import audit_logins_as_of_call as _audit_logins_as_of_call
from chatlake.operators.reconcile import expected_statuses, served_statuses
from chatlake.operators.traffic import latency_by_reason
from chatlake.operators.validation import validate_logins as _validate_logins
from chatlake.operators.validation import validate_registrations as _validate_registrations
from chatlake.schemas import USERS
from chatlake.session import new_output_dir, path_exists
from chatlake.sources import read_table, read_tables, write_snapshot

# Secret the recorded session tokens were signed with.
TOKEN_SECRET = "chat-fixture-secret-7f3a"

USER_COLUMNS = [f.name for f in USERS.fields]


def import_registrations(spark: SparkSession, calls: DataFrame, users: DataFrame, users_out: str, run_dir: str,
                         now: datetime | None = None, hasher: Hasher = sha256_hasher) -> DataFrame:
    """Decide a batch of registration calls and append the accepted accounts to ``users_out``.

    Calls are checked against ``users`` and against every account already appended to
    ``users_out``, so importing the same batch again adds no users. New ids and salted
    hashes are generated once: the decided batch is staged under ``run_dir`` and both
    the appended users and the returned outcomes are read from that stage.
    """
    existing = users.select(*USER_COLUMNS)
    if path_exists(spark, users_out):
        existing = existing.unionByName(spark.read.schema(USERS).parquet(users_out).select(*USER_COLUMNS))
    staged_path = f"{run_dir}/staged"
    acc.register_users(calls, existing, now, hasher).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.where(F.col("status") == 201).select(*USER_COLUMNS).write.mode("append").parquet(users_out)
    return staged.select("seq", "status", "message", "user_id")


def register_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   now: datetime | None = None) -> DataFrame:
    """Bulk account import of the captured registration calls: one outcome per call."""
    out_dir = out_dir or new_output_dir(spark, "register_users")
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    return import_registrations(spark, acc.register_calls(t["api_calls"]), t["users"], f"{out_dir}/users_added",
                                out_dir, now)


def registration_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many registration calls are accepted (201), invalid (400), taken (409) or too long (500)."""
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    return acc.outcome_counts(acc.registration_outcomes(acc.register_calls(t["api_calls"]), t["users"]))


def daily_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration outcomes per UTC day of the call."""
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    out = acc.registration_outcomes(acc.register_calls(t["api_calls"]), t["users"])
    s = F.col("status")
    return (out.groupBy(utc_date(F.col("ts")).alias("day"))
            .agg(F.count_if(s == 201).alias("accepted"), F.count_if(s == 400).alias("invalid"),
                 F.count_if(s == 409).alias("taken"), F.count_if(s == 500).alias("failed")))


def validate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed account rule of each registration call."""
    return _validate_registrations(acc.register_calls(read_table(spark, data_dir, "api_calls")))


def validate_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed email and password rule of each login call."""
    return _validate_logins(acc.login_calls(read_table(spark, data_dir, "api_calls")))


def hash_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """A salted hash of each registration call's trimmed password."""
    return acc.hash_credentials(acc.register_calls(read_table(spark, data_dir, "api_calls")))


def split_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate registration emails and whether a stored account holds each."""
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    return acc.split_email_conflicts(acc.register_calls(t["api_calls"]), t["users"])


def first_writer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival rank of each registration call among calls with its exact email."""
    return acc.first_writer_wins(acc.register_calls(read_table(spark, data_dir, "api_calls")))


def export_public_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every users row through the public column allow-list."""
    return acc.public_users(read_table(spark, data_dir, "users"))


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored emails that differ from another only in letter case."""
    return acc.email_case_collisions(read_table(spark, data_dir, "users"))


def lookup_users_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every email used in a login call, resolved to the accounts holding exactly that email."""
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    keys = acc.login_calls(t["api_calls"]).select("email").where(F.col("email").isNotNull()).distinct()
    return acc.lookup_by_key(keys, t["users"], "email", "email", [("id", "user_id"), ("name", "name")])


# Statement text of the service's lookup of a user by primary key.
LOOKUP_BY_ID_MARKER = 'where "users"."id" = $1'


def lookup_users_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded lookup-by-id statement's key, resolved to the public user it returns."""
    t = read_tables(spark, data_dir, ["db_statements", "users"])
    keys = (t["db_statements"].where(F.col("query").contains(LOOKUP_BY_ID_MARKER))
            .select(F.get(F.col("params"), 0).alias("lookup_key")).distinct())
    cols = [(c, c) for c in acc.PUBLIC_USER_COLUMNS]
    return acc.lookup_by_key(keys, t["users"], "lookup_key", "id", cols)


def audit_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome and reason the service gives each recorded login call."""
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    out = audit.audit_logins(acc.login_calls(t["api_calls"]), t["users"])
    return out.select("seq", "status", "message", "reason", "user_id")


def audit_logins_as_of_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of each recorded login call by the accounts as they were at the time of the call."""
    t = read_tables(spark, data_dir, ["api_calls", "users", "user_changes"])
    return _audit_logins_as_of_call(acc.login_calls(t["api_calls"]), t["users"], t["user_changes"])


def login_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login calls per outcome reason; calls whose email several accounts share are left out."""
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    out = audit.audit_logins(acc.login_calls(t["api_calls"]), t["users"]).where(~F.col("shared_email"))
    return out.groupBy("reason", "status").agg(F.count("*").alias("n"))


def login_latency_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request durations of login calls per outcome reason; calls whose email several accounts share are left out."""
    t = read_tables(spark, data_dir, ["api_calls", "users", "call_requests", "requests"])
    out = audit.audit_logins(acc.login_calls(t["api_calls"]), t["users"]).where(~F.col("shared_email"))
    return latency_by_reason(out, t["call_requests"], t["requests"])


def audit_tokens(spark: SparkSession, data_dir: str, secret: str = TOKEN_SECRET) -> DataFrame:
    """The outcome and reason of each recorded current-user call, as of its own time."""
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    out = audit.audit_tokens(acc.me_calls(t["api_calls"]), t["users"], secret)
    return out.select("seq", "status", "message", "reason", "user_id")


def token_outcome_counts(spark: SparkSession, data_dir: str, secret: str = TOKEN_SECRET) -> DataFrame:
    """Current-user calls per outcome reason."""
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    out = audit.audit_tokens(acc.me_calls(t["api_calls"]), t["users"], secret)
    return out.groupBy("reason", "status").agg(F.count("*").alias("n"))


def token_usage_daily(spark: SparkSession, data_dir: str, secret: str = TOKEN_SECRET) -> DataFrame:
    """Current-user calls per UTC day and outcome, with distinct accepted accounts."""
    t = read_tables(spark, data_dir, ["api_calls", "users"])
    out = audit.audit_tokens(acc.me_calls(t["api_calls"]), t["users"], secret)
    return (out.groupBy(utc_date(F.col("ts")).alias("day"), "reason")
            .agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("users")))


def reconcile_served_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None, secret: str = TOKEN_SECRET) -> DataFrame:
    """How often each route served which status where the account rules call for which.

    ``compared/`` holds every call with both statuses, and ``differing/`` the ones to look into.
    """
    out_dir = out_dir or new_output_dir(spark, "reconcile_served_outcomes")
    t = read_tables(spark, data_dir, ["api_calls", "users", "call_requests", "requests"])
    expected = expected_statuses(t["api_calls"], t["users"], secret)
    write_snapshot(served_statuses(expected, t["call_requests"], t["requests"]), f"{out_dir}/compared")
    compared = spark.read.parquet(f"{out_dir}/compared")
    differing = compared.where(F.col("served_status") != F.col("expected_status"))
    write_snapshot(differing.select("seq", "request_id", "expected_status", "served_status"), f"{out_dir}/differing")
    return compared.groupBy("route", "expected_status", "served_status").agg(F.count_distinct("seq").alias("calls"))
