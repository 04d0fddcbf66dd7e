"""Schema migration jobs: rewrite v3 tables as v4 tables and audit the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators import integrity as ig
from chatlake.operators import migration as mg
from chatlake.schemas import V4_FOREIGN_KEYS, V4_TABLE_NAMES, V4_UNIQUE_KEYS
from chatlake.session import new_output_dir
from chatlake.sources import read_table, read_tables, write_snapshot


def migrate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """v3 conversations rewritten as v4 conversations."""
    return mg.migrate_conversations(read_table(spark, data_dir, "chats_v3"))


def migrate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """v3 messages rewritten as v4 messages."""
    return mg.migrate_messages(read_table(spark, data_dir, "messages_v3"))


def migrate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """v4 memberships built from v3 pairs, with backfilled read pointers."""
    t = read_tables(spark, data_dir, ["chats_v3", "messages_v3"])
    return mg.migrate_members(t["chats_v3"], t["messages_v3"])


def migrate_v3_to_v4(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite v3 conversations and messages, backfill memberships, carry users over,
    write the four v4 tables, run the duplicate-key and orphan audits on what was
    written, and return the rows written per table. A rerun replaces the output.
    """
    out_dir = out_dir or new_output_dir(spark, "migrate_v3_to_v4")
    t = read_tables(spark, data_dir, ["chats_v3", "messages_v3", "users"])
    v4 = {
        "users": t["users"],
        "chats": mg.migrate_conversations(t["chats_v3"]),
        "messages": mg.migrate_messages(t["messages_v3"]),
        "chat_members": mg.migrate_members(t["chats_v3"], t["messages_v3"]),
    }
    written = {}
    for key, df in v4.items():
        path = f"{out_dir}/tables/{V4_TABLE_NAMES[key]}"
        write_snapshot(df, path)
        written[key] = spark.read.parquet(path)
    write_snapshot(ig.find_duplicate_keys(written, V4_UNIQUE_KEYS), f"{out_dir}/audit/duplicates")
    write_snapshot(ig.find_orphans(written, V4_FOREIGN_KEYS), f"{out_dir}/audit/orphans")
    counts = [written[k].agg(F.lit(V4_TABLE_NAMES[k]).alias("table_name"), F.count("*").alias("rows_written"))
              for k in v4]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
