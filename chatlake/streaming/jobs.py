"""Structured Streaming forms of the registration import, the audits, the log ETL and
the traffic counters.

Every stream reads files as they arrive, checkpoints its progress and state, and
writes idempotently, so a stop and restart from the checkpoint, or a replayed
micro-batch, gives the same final output as one uninterrupted run:

* stateless audits and the log ETL append through the file sink, whose commit log
  makes each micro-batch's files visible exactly once;
* replayed deliveries of a call (same ``seq``) are dropped by streaming
  deduplication, whose state lives in the checkpoint;
* the registration import runs each micro-batch as a batch job in ``foreachBatch``
  and writes it under its batch id with overwrite, so a replay rewrites the same
  folder; taken emails lie in buckets, so a batch reads only those of its own emails;
* windowed counters keep their counts in state (no watermark, so late rows are still
  counted) and write only the counts each trigger changed, under its batch id; readers
  take the latest value per key.

The ``*_job`` functions take a folder of tables, run the stream until everything
available has been processed (``availableNow``) and read the written result back.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlake.functions.calendar import minute_start_from_millis
from chatlake.functions.passwords import Hasher, sha256_hasher
from chatlake.operators import accounts as acc
from chatlake.operators import audit
from chatlake.operators import logs as lg
from chatlake.operators.dedupe import row_digest
from chatlake.plans.accounts import TOKEN_SECRET
from chatlake.schemas import LOGIN_ROUTE, ME_ROUTE, REGISTER_ROUTE, SCHEMAS, USERS
from chatlake.session import new_output_dir
from chatlake.sources import load_table, table_path
from chatlake.sources.buckets import BucketedTable, bucketed_table_exists, create_bucketed_table
from chatlake.sources.streams import open_stream, start_stream

USER_COLUMNS = [f.name for f in USERS.fields]
TAKEN_EMAILS_SCHEMA = "email string"

# Length of the windows in which failed logins are counted, and the count that makes a burst.
BURST_WINDOW = "10 minutes"
BURST_MIN_FAILURES = 5

def calls_stream(spark: SparkSession, location: str, route: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Captured calls of one route as a stream, replayed deliveries dropped (state keyed on seq)."""
    calls = open_stream(spark, location, SCHEMAS["api_calls"], max_files_per_trigger)
    return calls.where(F.col("route") == F.lit(route)).dropDuplicates(["seq"])


# --- registration import --------------------------------------------------------------


def registration_batch(out_dir: str, now: datetime | None = None, hasher: Hasher = sha256_hasher
                       ) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch registration import, for ``foreachBatch``.

    Writes ``<out>/outcomes/batch_id=N`` (seq, ts, status, message, user_id) and
    ``<out>/users_added/batch_id=N`` (the new accounts), each with overwrite. Taken emails are looked
    up in ``<out>/taken_emails``, of which only the buckets of the batch's emails are read.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        taken = BucketedTable(spark, f"{out_dir}/taken_emails", "email", TAKEN_EMAILS_SCHEMA, batch_id)
        calls = batch.persist()
        emails = taken.read(taken.touched(calls.select("email")))
        stage = f"{out_dir}/outcomes/batch_id={batch_id}"
        acc.register_users(calls, emails, now, hasher).write.mode("overwrite").parquet(stage)
        calls.unpersist()
        added = spark.read.parquet(stage).where(F.col("status") == 201).select(*USER_COLUMNS)
        added.write.mode("overwrite").parquet(f"{out_dir}/users_added/batch_id={batch_id}")
        renewed = taken.read(taken.touched(added.select("email")))
        taken.replace(renewed.unionByName(added.select("email")), batch_id)

    return process


def stream_registrations(spark: SparkSession, calls_location: str, users_path: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str | None = None, now: datetime | None = None,
                         hasher: Hasher = sha256_hasher) -> StreamingQuery:
    """Start the registration import as a stream over the captured calls at ``calls_location``.

    The emails of ``users_path`` are taken over once, when the stream first starts.
    """
    if not bucketed_table_exists(spark, f"{out_dir}/taken_emails"):
        stored = acc.stored_emails(load_table(spark, users_path, USERS)).distinct()
        create_bucketed_table(stored, f"{out_dir}/taken_emails", "email")
    calls = calls_stream(spark, calls_location, REGISTER_ROUTE, max_files_per_trigger)
    writer = calls.writeStream.foreachBatch(registration_batch(out_dir, now, hasher)) \
        .option("checkpointLocation", checkpoint)
    return start_stream(writer, available_now, processing_time)


def registration_stream_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every outcome the registration stream has written."""
    return spark.read.parquet(f"{out_dir}/outcomes").select("seq", "status", "message", "user_id")


def register_users_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registration import as a checkpointed stream over the captured calls."""
    out_dir = out_dir or new_output_dir(spark, "register_users_stream")
    calls, users = table_path(data_dir, "api_calls"), table_path(data_dir, "users")
    q = stream_registrations(spark, calls, users, out_dir, f"{out_dir}/checkpoint")
    q.awaitTermination()
    return registration_stream_outcomes(spark, out_dir)


# --- login and token audits -----------------------------------------------------------


def stream_login_audit(spark: SparkSession, calls_location: str, users: DataFrame, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the login audit as a stream appending outcomes to ``out_path``."""
    calls = calls_stream(spark, calls_location, LOGIN_ROUTE, max_files_per_trigger)
    out = audit.audit_logins(calls, users).select("seq", "status", "message", "reason", "user_id")
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_path)
    return start_stream(writer, available_now, processing_time)


def stream_token_audit(spark: SparkSession, calls_location: str, users: DataFrame, out_path: str, checkpoint: str,
                       secret: str = TOKEN_SECRET, max_files_per_trigger: int | None = None,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the token audit as a stream appending outcomes to ``out_path``."""
    calls = calls_stream(spark, calls_location, ME_ROUTE, max_files_per_trigger)
    out = audit.audit_tokens(calls, users, secret).select("seq", "status", "message", "reason", "user_id")
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_path)
    return start_stream(writer, available_now, processing_time)


def stream_login_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the login audit stream over a folder of tables to completion; read its outcomes."""
    out_dir = out_dir or new_output_dir(spark, "stream_login_audit")
    users = load_table(spark, table_path(data_dir, "users"), USERS)
    stream_login_audit(spark, table_path(data_dir, "api_calls"), users, f"{out_dir}/outcomes",
                       f"{out_dir}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out_dir}/outcomes")


def stream_token_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the token audit stream over a folder of tables to completion; read its outcomes."""
    out_dir = out_dir or new_output_dir(spark, "stream_token_audit")
    users = load_table(spark, table_path(data_dir, "users"), USERS)
    stream_token_audit(spark, table_path(data_dir, "api_calls"), users, f"{out_dir}/outcomes",
                       f"{out_dir}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out_dir}/outcomes")


# --- log ETL --------------------------------------------------------------------------


def stream_logs(spark: SparkSession, requests_location: str, statements_location: str, failures_location: str,
                out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                available_now: bool = True, processing_time: str | None = None,
                files_per_day: int | None = None) -> StreamingQuery:
    """Requests, statements and failures streams written as JSON lines by channel and UTC date.

    ``files_per_day`` is how many tasks write a channel's day in one micro-batch, and so how many files
    it gets at most. By default it is a fiftieth of the shuffle partitions, which grow with the cluster,
    and four at least. More suit a backlog of few days, fewer one of many.
    """
    tasks = files_per_day or max(4, int(spark.conf.get("spark.sql.shuffle.partitions")) // 50)
    requests = open_stream(spark, requests_location, SCHEMAS["requests"], max_files_per_trigger)
    statements = open_stream(spark, statements_location, SCHEMAS["db_statements"], max_files_per_trigger)
    failures = open_stream(spark, failures_location, SCHEMAS["failures"], max_files_per_trigger)
    lines = lg.log_lines(lg.build_log_records(requests, statements, failures)).drop("log_ts")
    # one task per folder and bucket, so that a micro-batch adds few files to a folder
    lines = lines.repartition("channel", "log_date", F.pmod(F.xxhash64("line"), F.lit(tasks)))
    writer = lines.writeStream.format("text").partitionBy("channel", "log_date") \
        .option("checkpointLocation", checkpoint).option("path", out_path)
    return start_stream(writer, available_now, processing_time)


def stream_logs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the log ETL stream to completion; lines per channel and UTC date, read back from the files."""
    out_dir = out_dir or new_output_dir(spark, "stream_logs")
    inputs = [table_path(data_dir, n) for n in ("requests", "db_statements", "failures")]
    stream_logs(spark, *inputs, f"{out_dir}/logs", f"{out_dir}/checkpoint").awaitTermination()
    written = spark.read.text(f"{out_dir}/logs")
    return written.groupBy("channel", F.col("log_date").cast("date").alias("log_date")) \
        .agg(F.count("*").alias("lines"))


# --- windowed counters ----------------------------------------------------------------


def _write_updates(path: str) -> Callable[[DataFrame, int], None]:
    """Write the rows a trigger changed under ``<path>/batch_id=N``; a replay rewrites them."""
    def write(updated: DataFrame, batch_id: int) -> None:
        updated.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_values(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current value of each key: its row from the latest trigger that updated it."""
    updates = spark.read.parquet(path)
    return updates.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


def stream_login_failure_bursts(spark: SparkSession, calls_location: str, users: DataFrame, out_path: str,
                                checkpoint: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Failed logins per (email, 10-minute window), kept in state so late calls still count.

    Each trigger writes only the counts it changed (update mode); ``read_bursts`` takes the
    latest count of every (email, window).
    """
    calls = calls_stream(spark, calls_location, LOGIN_ROUTE, max_files_per_trigger)
    audited = audit.audit_logins(calls, users)
    failed = audited.where(F.col("reason").isin("unknown_email", "wrong_password") & ~F.col("shared_email"))
    counts = failed.groupBy("email", F.window("ts", BURST_WINDOW).alias("w")).agg(F.count("*").alias("failures"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_write_updates(out_path)) \
        .option("checkpointLocation", checkpoint)
    return start_stream(writer, available_now, processing_time)


def login_failure_bursts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the failed-login window counter to completion; emails with a burst."""
    out_dir = out_dir or new_output_dir(spark, "login_failure_bursts")
    users = load_table(spark, table_path(data_dir, "users"), USERS)
    stream_login_failure_bursts(spark, table_path(data_dir, "api_calls"), users, f"{out_dir}/counts",
                                f"{out_dir}/checkpoint").awaitTermination()
    return read_bursts(spark, f"{out_dir}/counts")


def read_bursts(spark: SparkSession, path: str, min_failures: int = BURST_MIN_FAILURES) -> DataFrame:
    """(email, window) pairs whose latest failure count reaches ``min_failures``."""
    counts = latest_values(spark, path, ["email", "w"], ["failures"])
    return counts.where(F.col("failures") >= min_failures) \
        .select("email", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures")


def stream_requests_per_ip_minute(spark: SparkSession, requests_location: str, out_path: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None, available_now: bool = True,
                                  processing_time: str | None = None) -> StreamingQuery:
    """Requests per (ip, minute); exact repeats dropped in state, late rows still counted.

    Repeats are recognised by a digest of the whole row, so the de-duplication state holds
    32-byte keys rather than rows. Each trigger writes only the counts it changed.
    """
    requests = open_stream(spark, requests_location, SCHEMAS["requests"], max_files_per_trigger)
    keyed = requests.where(F.col("ip").isNotNull()).withColumn("_row", row_digest(requests)) \
        .select("_row", "ip", "start_time")
    distinct = keyed.dropDuplicates(["_row"])
    counts = distinct.groupBy("ip", minute_start_from_millis(F.col("start_time")).alias("minute_start")) \
        .agg(F.count("*").alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_write_updates(out_path)) \
        .option("checkpointLocation", checkpoint)
    return start_stream(writer, available_now, processing_time)


def read_requests_per_ip_minute(spark: SparkSession, path: str) -> DataFrame:
    """The latest request count of every (ip, minute)."""
    return latest_values(spark, path, ["ip", "minute_start"], ["n"])


def requests_per_ip_minute_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the per-ip, per-minute request counter to completion; read the counts."""
    out_dir = out_dir or new_output_dir(spark, "requests_per_ip_minute")
    requests = table_path(data_dir, "requests")
    stream_requests_per_ip_minute(spark, requests, f"{out_dir}/counts",
                                  f"{out_dir}/checkpoint").awaitTermination()
    return read_requests_per_ip_minute(spark, f"{out_dir}/counts")
