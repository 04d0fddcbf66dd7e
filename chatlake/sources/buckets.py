"""Tables of which a small job reads and rewrites only the part that it touches.

The rows lie in buckets by the hash of a key. A bucket holds about the same number of rows however
large the table is, so looking up or changing k keys costs at most k buckets.

Nothing is changed in place. A writer puts new versions of its buckets into a folder of its own,
``rows/version=N/bucket=B``, and then publishes ``buckets/version=N``, the list of the folders that
now make up the table. Readers follow the last published list. A writer that stops halfway has
published nothing, and repeating it with the same version replaces what it left. Superseded folders
stay for readers that still use them; a retention rule of the storage can remove them.

The list has one row per bucket and passes through Spark's driver: ten thousand rows for a table of
a billion rows in buckets of a hundred thousand.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.session import path_exists

ROWS_PER_BUCKET = 100_000
# Version of the first content; writers number theirs from 0.
FIRST = -1
_LIST = "bucket int, written int, buckets int"


class BucketedTable:
    """The table at ``path`` with columns ``schema``, bucketed by ``key``.

    It is seen as published before version ``before``, by default as published last.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, before: int | None = None):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema
        versions = _numbers(spark, f"{path}/buckets", "version")
        last = max(v for v in versions if before is None or v < before)
        rows = spark.read.schema(_LIST).parquet(f"{path}/buckets/version={last}").collect()
        self.buckets = rows[0]["buckets"]
        self.written = {r["bucket"]: r["written"] for r in rows if r["bucket"] is not None}

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets of the values of ``keys``, a DataFrame of one column."""
        return [r[0] for r in keys.select(_bucket(F.col(keys.columns[0]), self.buckets)).distinct().collect()]

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows of ``buckets`` (all by default); no other file is opened."""
        chosen = self.written if buckets is None else [b for b in buckets if b in self.written]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/rows/version={self.written[b]}/bucket={b}" for b in chosen]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Publish ``version``, in which ``rows`` are the whole content of every bucket that they fall into."""
        new = _write_buckets(rows, self.path, self.key, self.buckets, version)
        _publish(self.spark, self.path, self.written | dict.fromkeys(new, version), self.buckets, version)


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _numbers(spark: SparkSession, path: str, name: str) -> set[int]:
    """The numbers N of the folders ``<name>=N`` below ``path`` that hold files."""
    files = spark.read.schema("unread int").parquet(path).inputFiles()
    return {int(re.search(rf"/{name}=(-?\d+)/[^/]+$", f).group(1)) for f in files if f"/{name}=" in f}


def _write_buckets(rows: DataFrame, path: str, key: str, buckets: int, version: int) -> set[int]:
    """Write ``rows`` by bucket; returns the buckets. Rows of one very common key are split over tasks."""
    target = f"{path}/rows/version={version}"
    rows.withColumn("bucket", _bucket(F.col(key), buckets)).hint("rebalance", "bucket") \
        .write.mode("overwrite").partitionBy("bucket").parquet(target)
    return _numbers(rows.sparkSession, target, "bucket")


def _publish(spark: SparkSession, path: str, written: dict[int, int], buckets: int, version: int) -> None:
    listed = [(b, v, buckets) for b, v in sorted(written.items())] or [(None, None, buckets)]
    spark.createDataFrame(listed, _LIST).coalesce(1).write.mode("overwrite").parquet(f"{path}/buckets/version={version}")


def bucketed_table_exists(spark: SparkSession, path: str) -> bool:
    """True once a first version has been published."""
    return path_exists(spark, f"{path}/buckets/version={FIRST}/_SUCCESS")


def create_bucketed_table(rows: DataFrame, path: str, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Write ``rows`` as the first content of the table at ``path``; their number decides how many buckets it has."""
    buckets = max(1, -(-rows.count() // rows_per_bucket))
    new = _write_buckets(rows, path, key, buckets, FIRST)
    _publish(rows.sparkSession, path, dict.fromkeys(new, FIRST), buckets, FIRST)
