"""Jobs that serve the people behind the accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators.erasure import delete_keys
from chatlake.operators.export import PERSONAL_TABLES, personal_records
from chatlake.session import new_output_dir
from chatlake.sources import read_tables


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``<path>/user_id=<id>/`` with one JSON line per record; a rerun replaces all archives.

    An archive gets few files; adaptive execution splits that of an account with very many records.
    """
    head = F.to_json(F.struct("record_type", "record_id"))
    line = F.concat(F.substring(head, 1, F.length(head) - 1), F.lit(',"record":'), F.col("record"), F.lit("}"))
    records.select("user_id", line.alias("value")).hint("rebalance", "user_id").write.mode("overwrite").partitionBy("user_id").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, record_type, record_id, record`` from written archives, of which there may be none."""
    if "user_id" in spark.read.text(path).columns:
        # with its type declared, an id of digits stays as it is
        lines = spark.read.schema("value string, user_id string").text(path)
    else:
        lines = spark.createDataFrame([], "value string, user_id string")
    return lines.select("user_id", F.from_json("value", "record_type string, record_id string, record string").alias("r")) \
        .select("user_id", "r.*")


def export_personal_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One archive for each account that asked to be deleted: its profile, memberships, messages and changes."""
    out_dir = out_dir or new_output_dir(spark, "export_personal_data")
    t = read_tables(spark, data_dir, list(PERSONAL_TABLES))
    write_archives(personal_records(t, delete_keys(t["user_changes"])), f"{out_dir}/archives")
    return read_archives(spark, f"{out_dir}/archives")
