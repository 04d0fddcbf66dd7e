"""The job that repairs an export of the chat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlake.operators import repair as rp
from chatlake.schemas import V4_SPECS
from chatlake.session import new_output_dir
from chatlake.sources import read_tables, write_snapshot

# Columns of a removed row that hold what was stored before references were followed.
STORED = {"messages": {"sender_id": "stored_user"},
          "chat_members": {"user_id": "stored_user", "last_read_message_id": "stored_pointer"}}


def repair_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Repair the four chat tables into ``out_dir``; returns how many distinct rows had which fate.

    Each table is decided once into ``decided/<table>``. From there, its kept rows are written to
    ``tables/<table>``, the others, as they were stored, to ``removed/<table>`` with their fate, and
    the accounts that went into an earlier one to ``merged_accounts``. A rerun replaces all of them.
    """
    spark = tables["users"].sparkSession
    counts = []

    def decide(name: str, rows: DataFrame) -> DataFrame:
        # counted while they are written, so that they aren't read again for it
        seen = Observation()
        counted = rows.observe(seen, *[F.count_if(F.col("fate") == fate).alias(fate) for fate in rp.FATES])
        write_snapshot(counted, f"{out_dir}/decided/{name}")
        counts.extend((name, fate, n) for fate, n in seen.get.items() if n > 0)
        return spark.read.parquet(f"{out_dir}/decided/{name}")

    users = decide("users", rp.repair_users(tables["users"]))
    chats = decide("chats", rp.repair_chats(tables["chats"]))
    messages = decide("messages", rp.repair_messages(tables["messages"], users, chats))
    members = decide("chat_members", rp.repair_members(tables["chat_members"], users, chats, messages))
    for name, rows in {"users": users, "chats": chats, "messages": messages, "chat_members": members}.items():
        columns = [f.name for f in V4_SPECS[name].schema.fields]
        write_snapshot(rows.where(F.col("fate") == rp.KEPT).select(*columns), f"{out_dir}/tables/{name}")
        stored = [F.col(STORED.get(name, {}).get(c, c)).alias(c) for c in columns]
        write_snapshot(rows.where(F.col("fate") != rp.KEPT).select(*stored, "fate"), f"{out_dir}/removed/{name}")
    merged = users.where(F.col("fate") == rp.MERGED).select(F.col("id").alias("user_id"), F.col("keeper").alias("merged_into"))
    write_snapshot(merged, f"{out_dir}/merged_accounts")
    return spark.createDataFrame(counts, "table_name string, fate string, n bigint")


def repair_chat_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chat tables that keep every constraint of the schema, made of an export that doesn't; rows per fate."""
    return repair_tables(read_tables(spark, data_dir, list(V4_SPECS)), out_dir or new_output_dir(spark, "repair_chat_snapshot"))
