"""Streams equal their batch forms over several micro-batches, a restart and replays."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from chatlake.operators import accounts as acc
from chatlake.plans.logs import write_logs
from chatlake.sources import read_table, table_path
from chatlake.streaming import jobs as sj


def _split(spark, data_dir, name, order, parts, dest):
    """Write table ``name`` as ``parts`` files in ``order`` ranges under ``dest/_all``."""
    src = f"{dest}/_all"
    read_table(spark, data_dir, name).repartitionByRange(parts, order).write.parquet(src)
    return sorted(glob.glob(f"{src}/part-*.parquet"))


def _feed(files, folder, upto):
    """Deliver the first ``upto`` files in order; modification times make the arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _redeliver(src, folder, name):
    """Deliver a copy of an earlier file again, after everything else."""
    target = os.path.join(folder, name)
    shutil.copy(src, target)
    os.utime(target, (1_800_000_000, 1_800_000_000))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_registration_stream_equals_batch_after_restart(spark, data_root, which, scratch):
    small = os.path.join(data_root, which)
    files = _split(spark, small, "api_calls", "seq", 4, f"{scratch}/calls")
    feed = f"{scratch}/feed"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    users_path = table_path(small, "users")
    _feed(files, feed, 2)
    sj.stream_registrations(spark, feed, users_path, out, ck, max_files_per_trigger=1).awaitTermination()
    _feed(files, feed, 4)
    _redeliver(files[1], feed, "replayed-copy.parquet")
    sj.stream_registrations(spark, feed, users_path, out, ck, max_files_per_trigger=1).awaitTermination()
    got = sj.registration_stream_outcomes(spark, out)
    assert got.count() == got.select("seq").distinct().count()
    calls = acc.register_calls(read_table(spark, small, "api_calls"))
    want = acc.registration_outcomes(calls, read_table(spark, small, "users"))
    assert _rows(got, ["seq", "status", "message"]) == _rows(want, ["seq", "status", "message"])
    added = spark.read.parquet(f"{out}/users_added")
    assert added.count() == got.where("status = 201").count()
    assert added.select("email").distinct().count() == added.count()


def test_log_stream_equals_batch_after_restart(spark, small, scratch):
    feeds = {}
    for name, order in [("requests", "start_time"), ("db_statements", "ts"), ("failures", "ts")]:
        files = _split(spark, small, name, order, 3, f"{scratch}/{name}")
        feeds[name] = (files, f"{scratch}/feed_{name}")
        _feed(files, feeds[name][1], 1)
    out, ck = f"{scratch}/logs", f"{scratch}/ck"

    def run():
        sj.stream_logs(spark, feeds["requests"][1], feeds["db_statements"][1], feeds["failures"][1], out, ck,
                       max_files_per_trigger=1).awaitTermination()

    run()
    for files, folder in feeds.values():
        _feed(files, folder, 3)
    run()
    run()  # nothing new: a rerun from the checkpoint adds nothing
    written = spark.read.text(out)
    got = written.groupBy("channel", F.col("log_date").cast("date").alias("log_date")).count()
    want = write_logs(spark, small, f"{scratch}/batch")
    assert _rows(got.withColumnRenamed("count", "lines"), ["channel", "log_date", "lines"]) == \
        _rows(want, ["channel", "log_date", "lines"])
