"""Integrity jobs over the current chat tables: audits, snapshot ingest, erasure, change merge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators import changes as ch
from chatlake.operators import erasure as er
from chatlake.operators import integrity as ig
from chatlake.operators.history import account_history
from chatlake.schemas import (SCHEMAS, V3_FOREIGN_KEYS, V3_PAIR_KEY, V4_FOREIGN_KEYS, V4_SPECS, V4_UNIQUE_KEYS)
from chatlake.session import new_output_dir
from chatlake.sources import read_tables, write_snapshot

V4_TABLES = list(V4_SPECS)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NOT NULL, length, enum and UUID-form violation in the current chat tables."""
    return ig.check_columns(read_tables(spark, data_dir, V4_TABLES), V4_SPECS)


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by two or more rows, per primary key and unique constraint."""
    return ig.find_duplicate_keys(read_tables(spark, data_dir, V4_TABLES), V4_UNIQUE_KEYS)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key names a missing parent, per foreign key."""
    return ig.find_orphans(read_tables(spark, data_dir, V4_TABLES), V4_FOREIGN_KEYS)


def run_integrity_audit(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the three detailed reports and the summary under ``out_dir``; return the summary."""
    spark = next(iter(tables.values())).sparkSession
    reports = {
        "columns": ig.check_columns(tables, V4_SPECS),
        "duplicates": ig.find_duplicate_keys(tables, V4_UNIQUE_KEYS),
        "orphans": ig.find_orphans(tables, V4_FOREIGN_KEYS),
    }
    for name, df in reports.items():
        write_snapshot(df, f"{out_dir}/{name}")
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in reports}
    summary = ig.integrity_summary(written["columns"], written["duplicates"], written["orphans"])
    write_snapshot(summary, f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def integrity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly integrity report: detailed findings written, one summary row per rule."""
    out_dir = out_dir or new_output_dir(spark, "integrity_audit")
    return run_integrity_audit(read_tables(spark, data_dir, V4_TABLES), out_dir)


def ingest_chat_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the four chat tables with schema checks, drop exact repeats, quarantine rows
    breaking a column rule and write clean tables.

    Each table is de-duplicated and checked once into a staging table (with each distinct
    row's copy count and violations); the clean table ``<out>/clean/<table>`` (declared
    columns only) and the quarantine ``<out>/quarantine/<table>`` (with ``violations``)
    are written from it, and the counts are read from it. A rerun overwrites.
    """
    out_dir = out_dir or new_output_dir(spark, "ingest_chat_snapshot")
    tables = read_tables(spark, data_dir, V4_TABLES)
    results = []
    for name, df in tables.items():
        spec = V4_SPECS[name]
        counted = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        annotated = counted.withColumn("violations", ig.violation_array(spec)) \
            .withColumn("quarantined", F.size("violations") > 0)
        write_snapshot(annotated, f"{out_dir}/staging/{name}")
        staged = spark.read.parquet(f"{out_dir}/staging/{name}")
        write_snapshot(staged.where(~F.col("quarantined")).select(*df.columns), f"{out_dir}/clean/{name}")
        write_snapshot(staged.where(F.col("quarantined")).select(*df.columns, "violations"),
                       f"{out_dir}/quarantine/{name}")
        results.append(staged.agg(
            F.lit(name).alias("table_name"),
            F.sum("copies").cast("long").alias("rows_read"),
            F.count("*").alias("distinct_rows"),
            F.count_if(F.col("quarantined")).alias("quarantined"),
            F.count_if(~F.col("quarantined")).alias("kept")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def find_blocked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraints forbidding each requested account deletion."""
    t = read_tables(spark, data_dir, ["user_changes", "users", "chat_members", "messages"])
    return er.blocked_deletes(er.delete_keys(t["user_changes"]), t["users"], t["chat_members"], t["messages"])


def erase_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk erasure of requested accounts; writes new users and messages snapshots (chats and
    memberships are unchanged by a user delete and are not copied)."""
    out_dir = out_dir or new_output_dir(spark, "erase_users")
    t = read_tables(spark, data_dir, ["user_changes", "users", "chat_members", "messages"])
    outcomes = er.erase_outcomes(er.delete_keys(t["user_changes"]), t["users"], t["chat_members"], t["messages"])
    write_snapshot(outcomes, f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    users_left, messages_left = er.apply_erasure(outcomes, t["users"], t["messages"])
    write_snapshot(users_left, f"{out_dir}/users")
    write_snapshot(messages_left, f"{out_dir}/messages")
    return outcomes


def erase_users_v3(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cascading erasure under schema v3; writes users, chats_v3 and messages_v3 without removed rows."""
    out_dir = out_dir or new_output_dir(spark, "erase_users_v3")
    t = read_tables(spark, data_dir, ["user_changes", "users", "chats_v3", "messages_v3"])
    keys = er.delete_keys(t["user_changes"])
    outcomes = er.erase_outcomes_v3(keys, t["users"], t["chats_v3"], t["messages_v3"])
    write_snapshot(outcomes, f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    deleted = outcomes.where(F.col("outcome") == "deleted").select("user_id")
    doomed = er.v3_doomed(deleted, t["chats_v3"], t["messages_v3"])
    write_snapshot(t["users"].join(deleted.select(F.col("user_id").alias("id")), "id", "left_anti"),
                   f"{out_dir}/users")
    write_snapshot(t["chats_v3"].join(doomed["chats"].select(F.col("chat_id").alias("id")), "id", "left_anti"),
                   f"{out_dir}/chats_v3")
    in_chats = doomed["chats"].select(F.col("chat_id").alias("conversation_id"))
    kept = t["messages_v3"].join(in_chats, "conversation_id", "left_anti") \
        .join(deleted.select(F.col("user_id").alias("sender_id")), "sender_id", "left_anti")
    write_snapshot(kept.select(*t["messages_v3"].columns), f"{out_dir}/messages_v3")
    return outcomes


def apply_user_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       now: datetime | None = None) -> DataFrame:
    """Merge account updates into a new users snapshot; report changes for absent users."""
    out_dir = out_dir or new_output_dir(spark, "apply_user_changes")
    t = read_tables(spark, data_dir, ["user_changes", "users"])
    write_snapshot(ch.changes_for_absent_users(t["users"], t["user_changes"]), f"{out_dir}/absent_user_changes")
    write_snapshot(ch.apply_updates(t["users"], t["user_changes"], now), f"{out_dir}/users")
    return spark.read.schema(SCHEMAS["users"]).parquet(f"{out_dir}/users")


def build_account_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version that each account's name, email and image went through, with the time it was valid."""
    out_dir = out_dir or new_output_dir(spark, "build_account_history")
    t = read_tables(spark, data_dir, ["users", "user_changes"])
    write_snapshot(account_history(t["users"], t["user_changes"]), f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def find_duplicate_pairs_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered v3 user pairs held by more than one conversation."""
    chats = read_tables(spark, data_dir, ["chats_v3"])["chats_v3"]
    cols = list(V3_PAIR_KEY.columns)
    return chats.groupBy(*cols).agg(F.count("*").alias("n")).where(F.col("n") > 1)


def find_orphans_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-v3 rows naming a missing user or conversation."""
    return ig.find_orphans(read_tables(spark, data_dir, ["chats_v3", "messages_v3", "users"]), V3_FOREIGN_KEYS)
