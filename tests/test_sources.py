"""Typed table reads fail on a missing column or a changed type."""

import pytest

from chatlake.schemas import USERS
from chatlake.sources import SchemaMismatch, load_table


def test_missing_column_fails(spark, scratch):
    spark.createDataFrame([("1", "a")], "id string, name string").write.parquet(f"{scratch}/u")
    with pytest.raises(SchemaMismatch, match="missing column email"):
        load_table(spark, f"{scratch}/u", USERS)


def test_changed_type_fails(spark, scratch):
    df = spark.createDataFrame([(1, "a", "e", "p", None, None, None)],
                               "id long, name string, email string, password string, image_url string, "
                               "created_at timestamp, updated_at timestamp")
    df.write.parquet(f"{scratch}/u")
    with pytest.raises(SchemaMismatch, match="column id is bigint"):
        load_table(spark, f"{scratch}/u", USERS)


def test_extra_columns_are_not_selected(spark, scratch):
    df = spark.createDataFrame([("1", "a", "e", "p", None, None, None, "x")],
                               "id string, name string, email string, password string, image_url string, "
                               "created_at timestamp, updated_at timestamp, extra string")
    df.write.parquet(f"{scratch}/u")
    assert load_table(spark, f"{scratch}/u", USERS).columns == [f.name for f in USERS.fields]
