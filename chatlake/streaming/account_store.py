"""An account store that follows the stream of account changes.

The store has two bucketed tables: ``accounts`` by id, and ``emails``, which leads from an email to
the ids of all accounts that have ever held it. A micro-batch reads the buckets of the ids and new
emails that it names, and no others. A search by email takes the ids from one bucket, and then keeps
the accounts that hold the email now.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlake.operators.account_store import ACCOUNTS_SCHEMA, EMAILS_SCHEMA, change_accounts, current_accounts, first_accounts
from chatlake.schemas import SCHEMAS
from chatlake.session import new_output_dir
from chatlake.sources import read_table, table_path
from chatlake.sources.buckets import ROWS_PER_BUCKET, BucketedTable, bucketed_table_exists, create_bucketed_table
from chatlake.sources.streams import open_stream, start_stream


def create_account_store(users: DataFrame, store: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Fill the store at ``store`` with ``users``; a store that exists stays as it is."""
    spark = users.sparkSession
    if not bucketed_table_exists(spark, f"{store}/accounts"):
        create_bucketed_table(first_accounts(users), f"{store}/accounts", "id", rows_per_bucket)
    if not bucketed_table_exists(spark, f"{store}/emails"):
        held = users.where(F.col("email").isNotNull()).select("email", "id").distinct()
        create_bucketed_table(held, f"{store}/emails", "email", rows_per_bucket)


def _accounts(spark: SparkSession, store: str, before: int | None = None) -> BucketedTable:
    return BucketedTable(spark, f"{store}/accounts", "id", ACCOUNTS_SCHEMA, before)


def _emails(spark: SparkSession, store: str, before: int | None = None) -> BucketedTable:
    return BucketedTable(spark, f"{store}/emails", "email", EMAILS_SCHEMA, before)


def read_accounts(spark: SparkSession, store: str) -> DataFrame:
    """``id, name, email, image_url, created_at, changes`` of every account."""
    return current_accounts(_accounts(spark, store).read())


def accounts_of_emails(keys: DataFrame, store: str) -> DataFrame:
    """The accounts that hold one of the emails of ``keys`` (``email``) now; only their buckets are read."""
    spark = keys.sparkSession
    emails, accounts = _emails(spark, store), _accounts(spark, store)
    asked = keys.select("email").distinct()
    ids = emails.read(emails.touched(asked)).join(asked, "email", "left_semi").select("id").distinct()
    found = accounts.read(accounts.touched(ids)).join(ids, "id", "left_semi")
    return current_accounts(found).join(asked, "email", "left_semi").select("id", "name", "email", "image_url", "created_at", "changes")


def change_batch(store: str) -> Callable[[DataFrame, int], None]:
    """Applies one micro-batch of changes to the store, for ``foreachBatch``.

    Each table is read as it was before this batch, so a replay gives the same content. The batch's
    changes are kept in ``changes/batch_id=N``, and those that name no account in ``absent_user_changes/batch_id=N``.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        taken = f"{store}/changes/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(taken)
        changes = spark.read.schema(SCHEMAS["user_changes"]).parquet(taken)
        accounts, emails = _accounts(spark, store, batch_id), _emails(spark, store, batch_id)
        stored = accounts.read(accounts.touched(changes.select("user_id")))
        absent = changes.join(stored.select(F.col("id").alias("user_id")), "user_id", "left_anti")
        absent.write.mode("overwrite").parquet(f"{store}/absent_user_changes/batch_id={batch_id}")
        # the emails come first: one that leads to an account not holding it yet does no harm
        renamed = changes.where((F.col("op") == "update") & F.array_contains("set_columns", F.lit("email")) & F.col("email").isNotNull()) \
            .select("email", F.col("user_id").alias("id")).join(stored, "id", "left_semi").select("email", "id")
        known = emails.read(emails.touched(renamed.select("email")))
        emails.replace(known.unionByName(renamed).distinct(), batch_id)
        accounts.replace(change_accounts(stored, changes), batch_id)

    return process


def stream_account_changes(spark: SparkSession, changes_location: str, users: DataFrame, store: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           processing_time: str | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> StreamingQuery:
    """Start applying the changes that arrive at ``changes_location`` to the store, whose first content is ``users``."""
    create_account_store(users, store, rows_per_bucket)
    changes = open_stream(spark, changes_location, SCHEMAS["user_changes"], max_files_per_trigger).dropDuplicates(["change_id"])
    writer = changes.writeStream.foreachBatch(change_batch(store)).option("checkpointLocation", checkpoint)
    return start_stream(writer, available_now, processing_time)


def stream_account_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep an account store current from the stream of changes; returns its accounts."""
    out_dir = out_dir or new_output_dir(spark, "stream_account_changes")
    stream_account_changes(spark, table_path(data_dir, "user_changes"), read_table(spark, data_dir, "users"),
                           f"{out_dir}/store", f"{out_dir}/checkpoint").awaitTermination()
    return read_accounts(spark, f"{out_dir}/store")
