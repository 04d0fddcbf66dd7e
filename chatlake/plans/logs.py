"""Log jobs: redaction, record building, classification and the JSON-lines log ETL."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.calendar import utc_date_from_millis
from chatlake.functions.redaction import redact_map
from chatlake.operators import logs as lg
from chatlake.operators.accounts import calls_for_route
from chatlake.operators.dedupe import distinct_rows
from chatlake.operators.log_files import RECORD_TYPES, parse_log_lines, read_log_lines
from chatlake.operators.traffic import statement_load
from chatlake.operators.traffic import statement_orphans_daily as statement_orphans
from chatlake.schemas import ROUTE_FIELDS
from chatlake.session import new_output_dir
from chatlake.sources import read_table, read_tables, write_snapshot

LOG_SOURCES = ["requests", "db_statements", "failures"]


def redact_query_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded query parameters with sensitive values masked."""
    return lg.redact_query_params(read_table(spark, data_dir, "requests"))


def build_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The info-level access record of each recorded request."""
    return lg.build_access_log(read_table(spark, data_dir, "requests"))


def build_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The debug-level record of each issued statement."""
    return lg.build_query_log(read_table(spark, data_dir, "db_statements"))


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public status, message and detail of each handler failure."""
    return lg.classify_errors(read_table(spark, data_dir, "failures"))


def build_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access, statement and error records in one log envelope."""
    t = read_tables(spark, data_dir, LOG_SOURCES)
    return lg.build_log_records(t["requests"], t["db_statements"], t["failures"])


def error_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler failures per UTC day, public status and error-log flag."""
    failures = read_table(spark, data_dir, "failures")
    classified = lg.classify_errors(failures).withColumn("day", utc_date_from_millis(F.col("timestamp")))
    return classified.groupBy("day", "status", "log_error").agg(F.count("*").alias("n"))


def write_log_files(records: DataFrame, path: str) -> None:
    """Write records as JSON lines under ``<path>/channel=<c>/log_date=<d>/``; a rerun replaces them.

    Lines are dealt to tasks by (channel, log_date), so a folder gets few files; adaptive
    execution merges small days and splits very busy ones.
    """
    lines = lg.log_lines(records).hint("rebalance", "channel", "log_date")
    lines.drop("log_ts").write.mode("overwrite").partitionBy("channel", "log_date").text(path)


def count_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines per (channel, log_date), read back from written log files."""
    written = spark.read.text(path)
    return written.groupBy("channel", F.col("log_date").cast("date").alias("log_date")) \
        .agg(F.count("*").alias("lines"))


def write_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log ETL: every record as a JSON line in channel and UTC-date folders; counts read back."""
    out_dir = out_dir or new_output_dir(spark, "write_logs")
    t = read_tables(spark, data_dir, LOG_SOURCES)
    write_log_files(lg.build_log_records(t["requests"], t["db_statements"], t["failures"]), f"{out_dir}/logs")
    return count_log_lines(spark, f"{out_dir}/logs")


def ingest_logs(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read the log files below ``path`` back into typed records; a rerun replaces the output.

    ``<out_dir>/records/kind=<kind>/`` holds one table per kind of record, and ``<out_dir>/quarantine/``
    the lines that are no record, with the file they stand in.

    Writing the records also notes which files hold broken lines, and only those are read again. Their
    names pass through Spark's driver, which holds the listing of all files anyway.
    """
    lines = read_log_lines(spark, path)
    parsed = parse_log_lines(lines)
    is_broken = F.col("kind").isNull()
    seen = Observation()
    noted = parsed.observe(seen, F.to_json(F.collect_set(F.when(is_broken, F.col("file_name")))).alias("broken_files"))
    write_snapshot(noted.where(~is_broken).drop("line", "file_name"), f"{out_dir}/records", partition_by=["kind"])
    broken = parsed.where(F.col("file_name").isin(json.loads(seen.get["broken_files"]))).where(is_broken)
    write_snapshot(broken.select("line", "file_name"), f"{out_dir}/quarantine")
    schema = ", ".join(f"{name} {kind}" for name, kind in RECORD_TYPES.items())
    return spark.read.schema(schema).parquet(f"{out_dir}/records").select(*RECORD_TYPES)


def ingest_log_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record of the written JSON-lines log files, typed; broken lines are set aside."""
    out_dir = out_dir or new_output_dir(spark, "ingest_log_files")
    t = read_tables(spark, data_dir, LOG_SOURCES)
    write_log_files(lg.build_log_records(t["requests"], t["db_statements"], t["failures"]), f"{out_dir}/logs")
    return ingest_logs(spark, f"{out_dir}/logs", out_dir)


def statement_load_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements and distinct requests per request route and statement text."""
    t = read_tables(spark, data_dir, ["db_statements", "requests"])
    return statement_load(t["db_statements"], t["requests"])


def ingest_api_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Schema-checked load of captured calls; one table per route, one row per seq, only
    the fields that route takes. Returns rows read, calls and replays per route."""
    out_dir = out_dir or new_output_dir(spark, "ingest_api_calls")
    calls = read_table(spark, data_dir, "api_calls")
    for route_path, fields in ROUTE_FIELDS.items():
        name = route_path.rstrip("/").rsplit("/", 1)[-1]
        write_snapshot(calls_for_route(calls, route_path).select("seq", "ts", *fields), f"{out_dir}/{name}")
    return calls.groupBy("route").agg(F.count("*").alias("rows_read"), F.count_distinct("seq").alias("calls")) \
        .withColumn("replays", F.col("rows_read") - F.col("calls"))


def ingest_access_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Schema-checked load of access records: exact repeats dropped, a fresh id for each
    missing request id, query values redacted, written by UTC day of start_time."""
    out_dir = out_dir or new_output_dir(spark, "ingest_access_records")
    requests = read_table(spark, data_dir, "requests")
    read_counts = requests.groupBy(utc_date_from_millis(F.col("start_time")).alias("day")) \
        .agg(F.count("*").alias("rows_read"))
    clean = distinct_rows(requests)
    prepared = clean.select(
        F.coalesce(F.col("request_id"), F.expr("uuid()")).alias("request_id"),
        F.col("request_id").isNull().alias("id_assigned"),
        *[redact_map(F.col(c)).alias(c) if c == "query" else F.col(c) for c in requests.columns if c != "request_id"],
        utc_date_from_millis(F.col("start_time")).alias("day"))
    # contiguous (day, start) slices per task: few files per day folder, busy days still split
    prepared = prepared.repartitionByRange("day", "start_time")
    write_snapshot(prepared, f"{out_dir}/requests", partition_by=["day"])
    written = spark.read.parquet(f"{out_dir}/requests")
    w = written.groupBy("day").agg(F.count("*").alias("rows_written"),
                                   F.count_if(F.col("id_assigned")).alias("ids_assigned"))
    return read_counts.join(w, "day", "left").select(
        "day", "rows_read", F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.coalesce("ids_assigned", F.lit(0)).alias("ids_assigned"))


def statement_orphans_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per UTC day that name no request or a request with no access record."""
    t = read_tables(spark, data_dir, ["db_statements", "requests"])
    return statement_orphans(t["db_statements"], t["requests"])
