"""Reading the service's JSON-lines log files back into typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators.logs import ACCESS_MESSAGE, ERROR_MESSAGE, QUERY_MESSAGE
from chatlake.session import path_exists

RECORD_TYPES = {"kind": "string", "logged_at": "timestamp", "level": "string", "request_id": "string", "message": "string",
                "method": "string", "path": "string", "ip": "string", "params": "map<string,string>", "status": "int",
                "duration_ms": "bigint", "statement": "string", "param_count": "int"}

# ``query`` is an object in access records and text in statement records; as text, it is kept as it stands.
_LINE = ("time string, level string, requestId string, message string, broken string, meta struct<method: string, path: string, "
         "ip: string, query: string, responseStatus: int, code: int, duration: string, paramCount: int>")


def read_log_lines(spark: SparkSession, path: str, channel: str = "app") -> DataFrame:
    """``line, log_date, file_name`` of one channel's log files; only its folders are listed. No files give no lines."""
    if not path_exists(spark, f"{path}/channel={channel}"):
        return spark.createDataFrame([], "line string, log_date date, file_name string")
    lines = spark.read.schema("value string, log_date date").option("basePath", f"{path}/channel={channel}").text(f"{path}/channel={channel}")
    return lines.select(F.col("value").alias("line"), "log_date", F.col("_metadata.file_path").alias("file_name"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """The columns of ``RECORD_TYPES`` for each line, with ``line`` and ``file_name``.

    ``kind`` is NULL for a line that is no log record: broken JSON, or without a time of day or a
    known message. ``logged_at`` is the folder's date with the line's time, in UTC.
    """
    parsed = lines.withColumn("r", F.from_json("line", _LINE, {"columnNameOfCorruptRecord": "broken"}))
    clock = F.col("r.time")
    complete = F.col("r.broken").isNull() & clock.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z") & F.col("line").rlike(r"\}\s*\z")
    kind = (F.when(F.col("r.message") == ACCESS_MESSAGE, "access").when(F.col("r.message") == QUERY_MESSAGE, "query")
            .when(F.col("r.message") == ERROR_MESSAGE, "error"))
    parsed = parsed.withColumn("kind", F.when(complete, kind))
    part = lambda start: F.substring(clock, start, 2).cast("long")
    second = F.when(F.col("kind").isNotNull(), F.unix_date("log_date").cast("long") * 86400 + part(1) * 3600 + part(4) * 60 + part(7))
    access, query, error = (F.col("kind") == k for k in ("access", "query", "error"))
    meta = F.col("r.meta")
    return parsed.select(
        "kind", F.timestamp_seconds(second).alias("logged_at"), F.col("r.level").alias("level"),
        F.col("r.requestId").alias("request_id"), F.col("r.message").alias("message"),
        F.when(access, meta["method"]).alias("method"), F.when(access | error, meta["path"]).alias("path"),
        F.when(access, meta["ip"]).alias("ip"),
        F.when(access, F.from_json(meta["query"], "map<string,string>")).alias("params"),
        F.when(access, meta["responseStatus"]).when(error, meta["code"]).alias("status"),
        F.when(access, F.regexp_extract(meta["duration"], r"^(-?\d+)ms$", 1).try_cast("long")).alias("duration_ms"),
        F.when(query, meta["query"]).alias("statement"), F.when(query, meta["paramCount"]).alias("param_count"),
        "line", "file_name")
