"""What the writing jobs leave on storage: right tables, right columns, no secrets."""

import os

import pytest
from pyspark.sql import functions as F

from chatlake.operators import integrity
from chatlake.plans import integrity as integrity_jobs
from chatlake.plans import logs, migration
from chatlake.schemas import ROUTE_FIELDS, V4_FOREIGN_KEYS
from chatlake.sources import read_tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ingest_api_calls_tables(spark, small, scratch):
    summary = {r.route: r for r in logs.ingest_api_calls(spark, small, scratch).collect()}
    for route, fields in ROUTE_FIELDS.items():
        name = route.rsplit("/", 1)[-1]
        written = spark.read.parquet(f"{scratch}/{name}")
        assert written.columns == ["seq", "ts", *fields]
        assert written.count() == written.select("seq").distinct().count() == summary[route].calls
    again = logs.ingest_api_calls(spark, small, scratch)
    assert again.count() == len(summary)
    assert spark.read.parquet(f"{scratch}/login").count() == summary["/api/users/login"].calls


def test_ingest_access_records_files(spark, small, scratch):
    out = logs.ingest_access_records(spark, small, scratch).collect()
    written = spark.read.parquet(f"{scratch}/requests")
    assert written.where(F.col("request_id").isNull()).count() == 0
    assert written.count() == sum(r.rows_written for r in out)
    assert written.select("request_id").distinct().count() == written.count()
    hidden = written.select(F.explode("query").alias("k", "v")) \
        .where(F.lower("k").rlike("token|password|api_key|code|secret"))
    assert hidden.where(F.col("v") != "[REDACTED]").count() == 0


def test_erasure_snapshots_add_no_orphans(spark, small, scratch):
    integrity_jobs.erase_users(spark, small, scratch)
    before = read_tables(spark, small, ["users", "chats", "chat_members", "messages"])
    after = dict(before, users=spark.read.parquet(f"{scratch}/users"),
                 messages=spark.read.parquet(f"{scratch}/messages"))
    old = {tuple(r) for r in integrity.find_orphans(before, V4_FOREIGN_KEYS).collect()}
    new = {tuple(r) for r in integrity.find_orphans(after, V4_FOREIGN_KEYS).collect()}
    assert new <= old


def test_migration_writes_tables_and_audits(spark, small, scratch):
    counts = {r.table_name: r.rows_written for r in migration.migrate_v3_to_v4(spark, small, scratch).collect()}
    for name, n in counts.items():
        assert spark.read.parquet(f"{scratch}/tables/{name}").count() == n
    assert spark.read.parquet(f"{scratch}/audit/orphans").columns == ["constraint_name", "child_id", "missing_key"]
    rerun = {r.table_name: r.rows_written for r in migration.migrate_v3_to_v4(spark, small, scratch).collect()}
    assert rerun == counts
