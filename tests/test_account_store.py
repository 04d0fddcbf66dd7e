"""The account store follows late, repeated and replayed changes, and reads only what they touch."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from chatlake.operators.changes import apply_updates
from chatlake.sources.buckets import BucketedTable, create_bucketed_table
from chatlake.streaming.account_store import accounts_of_emails, change_batch, read_accounts, stream_account_changes
from tests.rows import T0, table, uid

COLUMNS = ["id", "name", "email", "image_url"]


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def made_up_users(spark, n):
    return table(spark, "users", [dict(id=uid(i), name=f"n{i}", email=f"{i}@x.org", password="secret", created_at=T0, updated_at=T0)
                                  for i in range(n)])


def change(i, n, minute, columns, op="update", **values):
    return dict(change_id=i, user_id=uid(n), changed_at=at(minute), op=op, set_columns=columns, **values)


def rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def deliver(spark, feed, scratch, number, changes):
    """Add a file of changes to the folder that the stream reads; repeated numbers come later."""
    os.makedirs(feed, exist_ok=True)
    table(spark, "user_changes", changes).coalesce(1).write.parquet(f"{scratch}/made-{number}")
    target = f"{feed}/{number}.parquet"
    shutil.copy(glob.glob(f"{scratch}/made-{number}/part-*.parquet")[0], target)
    os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))


def test_store_equals_the_batch_merge_after_restart_and_redelivery(spark, scratch):
    users = made_up_users(spark, 40)
    users = users.unionByName(users.limit(1)).unionByName(users.where(F.col("id") == uid(3)).withColumn("name", F.lit("twin")))
    batches = [
        [change(5, 1, 50, ["email"], email="new@x.org"), change(6, 2, 10, ["name", "image_url"], name="two")],
        [change(2, 1, 20, ["email", "name"], email="late@x.org", name="late"), change(7, 99, 5, ["name"], name="nobody")],
        [change(5, 1, 50, ["email"], email="new@x.org"), change(8, 3, 60, ["email"], email=None), change(9, 4, 60, None, op="delete")],
        [change(10, 2, 10, ["name"], name=None), change(11, 5, 1, ["email"], email="new@x.org"), change(11, 5, 1, ["email"], email="new@x.org")]]
    feed, store, ck = f"{scratch}/feed", f"{scratch}/store", f"{scratch}/ck"
    for part in (batches[:2], batches[2:]):
        for changes in part:
            deliver(spark, feed, scratch, batches.index(changes), changes)
        stream_account_changes(spark, feed, users, store, ck, max_files_per_trigger=1, rows_per_bucket=4).awaitTermination()
    got = read_accounts(spark, store)
    assert got.columns == [*COLUMNS, "created_at", "changes"]
    everything = table(spark, "user_changes", [c for b in batches for c in b])
    assert rows(got, COLUMNS) == rows(apply_updates(users, everything), COLUMNS)
    assert {r.id: r.changes for r in got.where("changes > 0").collect()} == {uid(1): 2, uid(2): 2, uid(3): 1, uid(5): 1}
    assert [r.change_id for r in spark.read.parquet(f"{store}/absent_user_changes").collect()] == [7]

    def holders(email):
        return sorted(r.id for r in accounts_of_emails(spark.createDataFrame([(email,)], "email string"), store).collect())

    assert holders("new@x.org") == [uid(1), uid(5)]
    assert holders("late@x.org") == holders("1@x.org") == holders("3@x.org") == []
    assert holders("7@x.org") == [uid(7)]

    before = rows(got, [*COLUMNS, "changes"])
    last = max(int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{store}/changes/batch_id=*"))
    replayed = spark.read.parquet(f"{store}/changes/batch_id={last}").collect()
    change_batch(store)(spark.createDataFrame(replayed, table(spark, "user_changes", []).schema), last)
    assert rows(read_accounts(spark, store), [*COLUMNS, "changes"]) == before


def test_a_small_change_reads_the_same_share_of_any_store(spark, scratch):
    for size in (200, 2000):
        path = f"{scratch}/{size}"
        create_bucketed_table(made_up_users(spark, size).select("id", "name"), path, "id", rows_per_bucket=50)
        stored = BucketedTable(spark, path, "id", "id string, name string")
        assert stored.buckets == size // 50 and stored.read().count() == size
        touched = stored.read(stored.touched(spark.createDataFrame([(uid(7),)], "id string")))
        assert uid(7) in {r.id for r in touched.collect()}
        assert touched.count() < 100


def test_an_unpublished_version_is_not_seen(spark, scratch):
    create_bucketed_table(made_up_users(spark, 5).select("id", "name"), scratch + "/t", "id")
    stored = BucketedTable(spark, scratch + "/t", "id", "id string, name string")
    stored.replace(stored.read().withColumn("name", F.lit("v0")), 0)
    spark.createDataFrame([("x", "halfway", 0)], "id string, name string, bucket int") \
        .write.partitionBy("bucket").parquet(f"{scratch}/t/rows/version=1")
    again = BucketedTable(spark, scratch + "/t", "id", "id string, name string")
    assert {r.name for r in again.read().collect()} == {"v0"}
    assert "v0" not in {r.name for r in BucketedTable(spark, scratch + "/t", "id", "id string, name string", before=0).read().collect()}
    empty = scratch + "/empty"
    create_bucketed_table(made_up_users(spark, 0).select("id", "name"), empty, "id")
    assert BucketedTable(spark, empty, "id", "id string, name string").read().count() == 0
