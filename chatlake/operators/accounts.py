"""Account operators: the public projection, lookups, and the bulk registration import.

The service registered one account per request: validate, look the email up, hash the
password, insert. Here a whole batch of captured registration calls is decided at once,
with the same outcome each call would have had if the calls had arrived one by one in
``seq`` order:

* invalid payload -> 400; email over 255 code points -> 500 (the database rejects it);
* email already stored, or sent by an accepted call with a smaller ``seq`` -> 409;
* otherwise 201 and a new account.

Rejected calls never block later ones, so they are set aside before the first writer
per email is chosen. The taken check and the first-writer choice share one hash
aggregation per email (stored emails and candidate calls unioned, combined map-side);
its result, the one accepted call per free email, is joined back on ``seq``, which is
unique, so no email - however many calls send it - lands in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.passwords import Hasher, sha256_hasher
from chatlake.functions.text import code_point_length
from chatlake.operators.dedupe import one_row_per
from chatlake.operators.defaults import apply_defaults
from chatlake.operators.ordering import running_totals
from chatlake.operators.validation import VALIDATION_FAILED, with_registration_checks
from chatlake.schemas import LOGIN_ROUTE, MAX_VARCHAR, ME_ROUTE, REGISTER_ROUTE, USERS

# Columns of a user that may leave the service; the password hash never does.
PUBLIC_USER_COLUMNS = ("id", "name", "email", "image_url", "created_at", "updated_at")

# Outcome messages, as the service words them.
EMAIL_TAKEN = "User with same email already exists"
INTERNAL_ERROR = "Internal server error"
REGISTERED = "User registered successfully"
USER_NOT_FOUND = "User not found"


def public_users(users: DataFrame) -> DataFrame:
    """The allow-listed public columns of users; new columns never leak through."""
    return users.select(*PUBLIC_USER_COLUMNS)


def calls_for_route(api_calls: DataFrame, route: str) -> DataFrame:
    """Captured calls of one route, one row per ``seq`` (replayed deliveries dropped)."""
    return one_row_per(api_calls.where(F.col("route") == F.lit(route)), ["seq"])


def register_calls(api_calls: DataFrame) -> DataFrame:
    """Captured registration calls, one row per ``seq``."""
    return calls_for_route(api_calls, REGISTER_ROUTE)


def login_calls(api_calls: DataFrame) -> DataFrame:
    """Captured login calls, one row per ``seq``."""
    return calls_for_route(api_calls, LOGIN_ROUTE)


def me_calls(api_calls: DataFrame) -> DataFrame:
    """Captured current-user calls, one row per ``seq``."""
    return calls_for_route(api_calls, ME_ROUTE)


def stored_emails(users: DataFrame) -> DataFrame:
    """Every non-NULL stored email (repeats kept; callers aggregate)."""
    return users.select("email").where(F.col("email").isNotNull())


def registration_outcomes(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Decide every registration call (one row per ``seq`` expected).

    Returns ``seq, ts, status, message`` plus the values a new account is built from:
    ``name_trimmed``, ``email``, ``password_trimmed``.
    """
    checked = with_registration_checks(calls)
    too_long = code_point_length(F.col("email")) > MAX_VARCHAR
    checked = checked.withColumn("_candidate", F.col("valid") & ~too_long)

    candidates = checked.where("_candidate").select("email", "seq")
    # only stored emails that some candidate sends matter; for a small batch (a stream's
    # micro-batch) the candidate emails are small and the filter runs map-side on users
    taken = stored_emails(users).join(candidates.select("email").distinct(), "email", "left_semi")
    per_email = (candidates.select("email", "seq", F.lit(False).alias("_stored"))
                 .unionByName(taken.select("email", F.lit(None).cast("long").alias("seq"),
                                           F.lit(True).alias("_stored")))
                 .groupBy("email")
                 .agg(F.max("_stored").alias("_taken"), F.min("seq").alias("_first_seq")))
    # the accepted calls, one per free email; joined back on the unique seq, so an email
    # sent by very many calls never concentrates in one task
    winners = per_email.where(~F.col("_taken")).select(F.col("_first_seq").alias("seq"),
                                                       F.lit(True).alias("_wins"))
    decided = checked.join(winners, on="seq", how="left")
    status = (F.when(~F.col("valid"), 400)
              .when(too_long, 500)
              .when(F.col("_wins").isNull(), 409)
              .otherwise(201))
    message = (F.when(status == 400, VALIDATION_FAILED).when(status == 500, INTERNAL_ERROR)
               .when(status == 409, EMAIL_TAKEN).otherwise(REGISTERED))
    return decided.select("seq", "ts", status.alias("status"), message.alias("message"),
                          "name_trimmed", "email", "password_trimmed")


def register_users(calls: DataFrame, users: DataFrame, now: datetime | Column | None = None,
                   hasher: Hasher = sha256_hasher) -> DataFrame:
    """Outcomes with the new account of every accepted call.

    Returns ``seq, ts, status, message, user_id`` and the new users' columns
    ``id, name, email, password, image_url, created_at, updated_at`` (NULL unless 201).
    Ids and salts are random: stage the result once before using it twice.
    """
    outcomes = registration_outcomes(calls, users)
    accepted = F.col("status") == 201
    hashed = hasher(outcomes.withColumn("_pw", F.when(accepted, F.col("password_trimmed"))), "_pw", "_hash")
    new_users = apply_defaults(
        hashed.select("seq", "ts", "status", "message", F.col("name_trimmed").alias("name"), "email",
                      F.col("_hash").alias("password")),
        USERS, now, keep=("seq", "ts", "status", "message"))
    return new_users.select(
        "seq", "ts", "status", "message",
        F.when(accepted, F.col("id")).alias("user_id"),
        *[F.when(accepted, F.col(c)).alias(c) for c in ("id", "name", "email", "password", "image_url",
                                                         "created_at", "updated_at")])


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Calls per status."""
    return outcomes.groupBy("status").agg(F.count("*").alias("n"))


def hash_credentials(calls: DataFrame, hasher: Hasher = sha256_hasher) -> DataFrame:
    """``seq, password_hash``: the trimmed password of each call, salted and hashed."""
    checked = with_registration_checks(calls.where(F.col("password").isNotNull()))
    return hasher(checked, "password_trimmed", "password_hash").select("seq", "password_hash")


def split_email_conflicts(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct candidate email with whether a stored account already holds it."""
    candidates = calls.select("email").where(F.col("email").isNotNull()).distinct()
    held = stored_emails(users).distinct().withColumn("_held", F.lit(True))
    taken = F.coalesce(F.col("_held"), F.lit(False))
    return candidates.join(held, on="email", how="left").select(
        "email", taken.alias("taken"),
        F.when(taken, F.lit(409)).alias("status"),
        F.when(taken, F.lit(EMAIL_TAKEN)).alias("message"))


def first_writer_wins(calls: DataFrame, key: str = "email", order: str = "seq") -> DataFrame:
    """Rank calls per exact key by arrival: rank 1 wins, later ones conflict.

    Uses hot-group-safe running totals, so one email sent by a large share of all
    calls is still ranked across many tasks.
    """
    rows = calls.select(order, key).where(F.col(key).isNotNull())
    ranked = running_totals(rows, [key], [F.col(order)], {"arrival_rank": F.lit(1)},
                            group_totals={"group_size": "arrival_rank"})
    return ranked.select(order, key, F.col("arrival_rank").cast("int").alias("arrival_rank"),
                         (F.col("arrival_rank") == 1).alias("winner"),
                         F.col("group_size").cast("long").alias("group_size"))


def lookup_by_key(keys: DataFrame, users: DataFrame, key_col: str, user_col: str,
                  columns: list[tuple[str, str]]) -> DataFrame:
    """Resolve each key to every distinct matching user, or one 404 row.

    ``columns`` lists (user column, output name) pairs to return for a match.
    """
    matches = users.select(F.col(user_col).alias("_k"), *[F.col(c).alias(o) for c, o in columns]).distinct()
    joined = keys.join(matches, keys[key_col] == matches["_k"], "left")
    found = F.col("_k").isNotNull()
    return joined.select(
        F.col(key_col),
        F.when(found, F.lit(200)).otherwise(F.lit(404)).alias("status"),
        F.when(found, F.lit(None).cast("string")).otherwise(F.lit(USER_NOT_FOUND)).alias("message"),
        *[F.col(o) for _, o in columns])


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Stored emails that differ from another only in letter case."""
    emails = users.select("email").where(F.col("email").isNotNull()).distinct()
    folded = emails.withColumn("folded", F.lower("email"))
    groups = folded.groupBy("folded").agg(F.count("*").alias("variants")).where("variants >= 2")
    return folded.join(groups, "folded").select("email", "folded", "variants")


def lookup_by_id(keys: DataFrame, users: DataFrame, key_col: str = "id") -> DataFrame:
    """The public user for each key of ``keys[key_col]``, or one 404 'User not found' row."""
    return lookup_by_key(keys, users, key_col, "id", [(c, c) for c in PUBLIC_USER_COLUMNS])


def lookup_by_email(keys: DataFrame, users: DataFrame, key_col: str = "email",
                    with_password: bool = False) -> DataFrame:
    """The users holding exactly each email (case-sensitive), or a 404 row; the password
    hash is included only when asked for, as the service did for logins."""
    cols = [(c, c) for c in PUBLIC_USER_COLUMNS if c != "email"]
    if with_password:
        cols.append(("password", "password"))
    return lookup_by_key(keys, users, key_col, "email", cols)
