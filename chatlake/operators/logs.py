"""Log building: access, query and error records, one JSON envelope, channel routing.

Every transform is a row-wise projection (no shuffle), so the same code serves batch
DataFrames and streaming ones. Sensitive values never reach a record: query values
are redacted before the access record is built, statement parameters are reduced to
their count, and the detail of server errors is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.calendar import utc_date, utc_time_of_day
from chatlake.functions.redaction import redact_map
from chatlake.operators.accounts import INTERNAL_ERROR

ACCESS_MESSAGE = "Request finished"
QUERY_MESSAGE = "db query"
ERROR_MESSAGE = "Request finished with errors"

RECORD_COLUMNS = ["log_ts", "log_date", "time", "level", "request_id", "message", "meta"]


def redact_query_params(requests: DataFrame) -> DataFrame:
    """``request_id, query`` with sensitive query values masked."""
    return requests.select("request_id", redact_map(F.col("query")).alias("query"))


def build_access_log(requests: DataFrame) -> DataFrame:
    """One ``info`` 'Request finished' record per request, query redacted."""
    return requests.select(
        F.coalesce(F.col("request_id"), F.expr("uuid()")).alias("request_id"),
        F.lit("info").alias("level"), F.lit(ACCESS_MESSAGE).alias("message"), "method",
        F.concat(F.col("base_url"), F.col("path")).alias("path"),
        redact_map(F.col("query")).alias("query"), "content_type", "ip",
        F.col("status").alias("response_status"), F.col("status_message").alias("response_message"),
        "res_content_type", "start_time", "end_time",
        F.concat((F.col("end_time") - F.col("start_time")).cast("string"), F.lit("ms")).alias("duration"))


def build_query_log(statements: DataFrame) -> DataFrame:
    """One ``debug`` 'db query' record per statement, parameter values dropped."""
    return statements.select("ts", "request_id", F.lit("debug").alias("level"), F.lit(QUERY_MESSAGE).alias("message"),
                             "query", F.size("params").cast("int").alias("param_count"))


def _server_error() -> Column:
    """True for failures answered with a bare 500 and written to the error log."""
    kind = F.col("kind")
    cond = ((kind == "exception") | (kind == "object") | ((kind == "result") & (F.col("code") == 500))
            | ~kind.isin("not_found", "empty", "result"))
    return F.coalesce(cond, F.lit(False))


def classify_errors(failures: DataFrame) -> DataFrame:
    """Public status, message and detail of each failure, and whether it is error-logged."""
    kind = F.col("kind")
    server = _server_error()
    status = (F.when(kind == "not_found", F.lit(404)).when(kind == "empty", F.lit(500)).when(server, F.lit(500))
              .otherwise(F.col("code")))
    message = (F.when(kind == "not_found", F.concat(F.lit("Route "), F.col("path"), F.lit(" not found")))
               .when((kind == "empty") | server, F.lit(INTERNAL_ERROR)).otherwise(F.col("message")))
    detail = F.when((kind == "result") & ~server, F.col("error"))
    return failures.select("request_id", "kind", status.cast("int").alias("status"), message.alias("message"),
                           detail.alias("detail"), server.alias("log_error"),
                           F.unix_millis(F.col("ts")).alias("timestamp"))


def _envelope(df: DataFrame, log_ts, level, request_id, message, meta) -> DataFrame:
    return df.select(log_ts.alias("log_ts"), utc_date(log_ts).alias("log_date"), utc_time_of_day(log_ts).alias("time"),
                     level.alias("level"), request_id.alias("request_id"), message.alias("message"),
                     meta.alias("meta"))


def access_records(requests: DataFrame) -> DataFrame:
    """Access records in the log envelope; meta holds the access fields."""
    a = build_access_log(requests)
    meta = F.to_json(F.struct(
        F.col("request_id").alias("requestId"), "method", "path", "query",
        F.col("content_type").alias("contentType"), "ip", F.col("response_status").alias("responseStatus"),
        F.col("response_message").alias("responseMessage"), F.col("res_content_type").alias("resContentType"),
        F.col("start_time").alias("startTime"), F.col("end_time").alias("endTime"), "duration"))
    return _envelope(a, F.timestamp_millis(F.col("end_time")), F.col("level"), F.col("request_id"), F.col("message"),
                     meta)


def query_records(statements: DataFrame) -> DataFrame:
    """Statement records in the log envelope; meta holds the text and parameter count."""
    q = build_query_log(statements)
    meta = F.to_json(F.struct("query", F.col("param_count").alias("paramCount")))
    return _envelope(q, F.col("ts"), F.col("level"), F.col("request_id"), F.col("message"), meta)


def error_records(failures: DataFrame) -> DataFrame:
    """The error-log record of each failure that is error-logged."""
    meta = F.to_json(F.struct("path", "code", "message", "error", "module", "method"))
    return _envelope(failures.where(_server_error()), F.col("ts"), F.lit("error"), F.col("request_id"),
                     F.lit(ERROR_MESSAGE), meta)


def build_log_records(requests: DataFrame, statements: DataFrame, failures: DataFrame) -> DataFrame:
    """All records in one envelope: ``log_ts, log_date, time, level, request_id, message, meta``."""
    return access_records(requests).unionByName(query_records(statements)).unionByName(error_records(failures))


def log_lines(records: DataFrame) -> DataFrame:
    """``channel, log_date, line, log_ts``: every record to 'app'; errors also to 'error', others to 'access'.

    A line is ``{time, level, requestId, message, meta}`` with ``meta`` embedded as the
    JSON object it already is (its text is spliced in rather than parsed and
    re-serialised); ``requestId`` and ``meta`` are left out when NULL.
    """
    head = F.to_json(F.struct("time", "level", F.col("request_id").alias("requestId"), "message"))
    with_head = records.withColumn("_head", head)
    opened = F.col("_head").substr(F.lit(1), F.length("_head") - 1)
    line = F.when(F.col("meta").isNull(), F.col("_head")) \
        .otherwise(F.concat(opened, F.lit(',"meta":'), F.col("meta"), F.lit("}")))
    channels = F.array(F.lit("app"), F.when(F.col("level") == "error", "error").otherwise("access"))
    return with_head.select(F.explode(channels).alias("channel"), "log_date", line.alias("line"), "log_ts")
