"""Streaming sources: a table's Parquet files read as an unbounded stream.

A stream location is a folder that receives new Parquet files (each becomes part of a
later micro-batch), or a single Parquet file, read as a stream of one file. The
declared schema is always given; streams never infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


# Files that one micro-batch takes; a backlog is worked off in several batches.
FILES_PER_TRIGGER = 1000


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hp) and fs.getFileStatus(hp).isFile())


def open_stream(spark: SparkSession, location: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``location``, ``FILES_PER_TRIGGER`` at a time by default."""
    reader = spark.readStream.schema(schema) \
        .option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
    if _is_file(spark, location):
        folder, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def start_stream(df_writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Start a stream that stops after everything available, or runs every ``processing_time``."""
    if available_now:
        df_writer = df_writer.trigger(availableNow=True)
    elif processing_time:
        df_writer = df_writer.trigger(processingTime=processing_time)
    return df_writer.start()
