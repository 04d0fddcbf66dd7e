"""Inserting rows: defaults drawn once, the stored rows returned without the password."""

from chatlake.schemas import USERS
from chatlake.sources import store_rows


def test_store_returns_what_was_appended(spark, scratch):
    rows = spark.createDataFrame([("Ann", "ann@x.org", "sha256$aa$bb")], "name string, email string, password string")
    returned = store_rows(spark, rows, f"{scratch}/users", USERS, f"{scratch}/stage").collect()
    stored = spark.read.parquet(f"{scratch}/users").collect()
    assert "password" not in returned[0].asDict()
    assert returned[0].id == stored[0].id and stored[0].password == "sha256$aa$bb"
    assert stored[0].image_url is None and stored[0].created_at == stored[0].updated_at
