"""Logins judged by the accounts as they were at the time of the call.

An email can change hands, so each call needs the account that held its email then. Every period in
which an account holds an email gives two events: it starts, it ends. Running sums over an email's
events and calls, in time order, tell each call how many accounts hold the email and, if it is one,
which: the sum of the holders' numbers is then that account's number. The sums are taken in slices
of time, so an email with very many calls or holders is spread over all tasks, and no call is ever
paired with the periods of its email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators.audit import login_status, password_reason
from chatlake.operators.history import account_history
from chatlake.operators.joins import left_join_nullable
from chatlake.operators.ordering import running_totals
from chatlake.operators.validation import with_login_checks
from chatlake.session import shared_dir


def email_events(history: DataFrame) -> DataFrame:
    """``email, at, holders, account``: the start (+1) and the end (-1) of each period in which an account holds an email.

    ``history`` has a number ``account`` and ``created_at`` in each version; no account holds an email
    before it was created. ``account`` carries the sign of ``holders``.
    """
    start = F.greatest("valid_from", "created_at")
    periods = history.where(F.col("email").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > start)))
    number = F.col("account").cast("decimal(20,0)")
    return periods.select("email", F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("holders"), number.alias("account")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("holders"), (-number).cast("decimal(20,0)").alias("account")),
    )).alias("e")).select("email", "e.*").where(F.col("at").isNotNull())


def email_holders(asked: DataFrame, history: DataFrame) -> DataFrame:
    """``seq, holders, account``: how many accounts held each call's ``email`` at ``ts``, and which, if it was one.

    A change at the very time of a call counts as made before it.
    """
    events = email_events(history).join(asked.select("email").distinct(), "email", "left_semi")
    none = F.lit(0).cast("decimal(20,0)")
    steps = events.withColumn("seq", F.lit(None).cast("long")).unionByName(
        asked.select("email", F.col("ts").alias("at"), F.lit(0).alias("holders"), none.alias("account"), "seq"))
    # events come without a seq, so they sort before the calls of the same time
    totals = running_totals(steps, ["email"], [F.col("at").asc(), F.col("seq").asc_nulls_first()],
                            {"holding": F.col("holders"), "number": F.col("account")})
    return totals.where(F.col("seq").isNotNull()).select(
        "seq", F.col("holding").alias("holders"), F.when(F.col("holding") == 1, F.col("number").cast("long")).alias("account"))


def audit_logins_as_of_call(calls: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """``seq, status, reason, user_id`` per login call, judged by who held its email at its time.

    Passwords are the stored ones. ``status`` is NULL where several accounts held the email. ``user_id``
    is the one account that held it, also when the login fails.
    """
    shared_dir(users.sparkSession)
    # numbers are drawn once, as they serve the periods and the lookup of the account
    accounts = users.distinct().withColumn("account", F.monotonically_increasing_id()).checkpoint()
    history = account_history(accounts, changes, keep=("account", "created_at"))
    checked = with_login_checks(calls)
    held = email_holders(checked.where("valid").select("seq", "ts", "email"), history).checkpoint()
    stored = accounts.select("account", F.col("id").alias("user_id"), F.col("password").alias("_stored"))
    found = left_join_nullable(held, stored, ["account"], hot_keys=256)
    judged = checked.select("seq", "valid", "password_trimmed").join(found, "seq", "left")
    reason = (F.when(~F.col("valid"), "invalid_payload")
              .when(F.col("holders") == 0, "unknown_email")
              .when(F.col("holders") > 1, "several_accounts")
              .otherwise(password_reason(F.col("_stored"), F.col("password_trimmed"))))
    return judged.select("seq", F.when(reason != "several_accounts", login_status(reason)).alias("status"),
                         reason.alias("reason"), "user_id")
