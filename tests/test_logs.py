"""Redaction, record building, error classification and the channel/date log files."""

import datetime as dt
import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlake.functions.redaction import REDACTED
from chatlake.operators import logs as lg
from chatlake.plans.logs import count_log_lines, write_log_files
from tests.rows import T0, table


def _requests(spark):
    # made-up access records, including made-up secret values that must not be logged
    return table(spark, "requests", [
        {"request_id": "r1", "method": "GET", "base_url": "/api/users", "path": "/me",
         "query": {"AccessToken": "tok-SECRET1", "zipcode": "12345", "API_KEY": "k-SECRET2", "apikey": "plain",
                   "page": "2", "api-key": "dash"},
         "ip": "203.0.113.7", "status": 200, "status_message": "OK", "start_time": 1_767_225_599_990,
         "end_time": 1_767_225_600_002},
        {"request_id": None, "method": "POST", "base_url": "", "path": "/nowhere", "query": {}, "status": 404,
         "status_message": None, "start_time": 1_767_225_600_100, "end_time": 1_767_225_600_097}])


def test_redaction_is_idempotent_and_keeps_keys(spark):
    once = lg.redact_query_params(_requests(spark))
    q = {r.request_id: r.query for r in once.collect()}["r1"]
    assert q["AccessToken"] == q["zipcode"] == q["API_KEY"] == "[REDACTED]"
    assert (q["apikey"], q["page"], q["api-key"]) == ("plain", "2", "dash")
    twice = lg.redact_query_params(once)
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_access_record_fields(spark):
    rows = {r.path: r for r in lg.build_access_log(_requests(spark)).collect()}
    assert rows["/api/users/me"].duration == "12ms"
    assert rows["/nowhere"].duration == "-3ms" and rows["/nowhere"].request_id


def test_error_classification(spark):
    f = table(spark, "failures", [
        {"ts": T0, "kind": "result", "code": 409, "message": "User with same email already exists", "error": "dup"},
        {"ts": T0, "kind": "result", "code": 500, "message": "db down", "error": "detail"},
        {"ts": T0, "kind": "not_found", "path": "/x"},
        {"ts": T0, "kind": "empty"},
        {"ts": T0, "kind": "exception", "message": "boom"}])
    got = [(r.kind, r.status, r.message, r.detail, r.log_error) for r in lg.classify_errors(f).collect()]
    assert sorted(got, key=str) == sorted([
        ("result", 409, "User with same email already exists", "dup", False),
        ("result", 500, "Internal server error", None, True),
        ("not_found", 404, "Route /x not found", None, False),
        ("empty", 500, "Internal server error", None, False),
        ("exception", 500, "Internal server error", None, True)], key=str)


def test_log_files_route_channels_and_hide_secrets(spark, scratch):
    statements = table(spark, "db_statements", [
        {"ts": T0 + dt.timedelta(hours=1), "request_id": "r1", "query": "select 1 where a = $1",
         "params": ["param-SECRET3"]}])
    failures = table(spark, "failures", [{"ts": dt.datetime(2026, 1, 2, 3, 4, 5), "kind": "exception",
                                          "path": "/api/users/me", "message": "boom"}])
    records = lg.build_log_records(_requests(spark), statements, failures)
    path = f"{scratch}/logs"
    write_log_files(records, path)
    counts = {(r.channel, str(r.log_date)): r.lines for r in count_log_lines(spark, path).collect()}
    assert counts == {("app", "2026-01-01"): 3, ("access", "2026-01-01"): 3, ("app", "2026-01-02"): 1,
                      ("error", "2026-01-02"): 1}
    text = ""
    for root, _, files in os.walk(path):
        for name in files:
            if name.endswith(".txt") or name.startswith("part-"):
                with open(os.path.join(root, name), encoding="utf-8") as fh:
                    text += fh.read()
    assert "SECRET" not in text
    lines = [json.loads(x) for x in text.splitlines() if x]
    err = [x for x in lines if x["level"] == "error"]
    assert err and err[0]["time"] == "03:04:05" and err[0]["message"] == "Request finished with errors"
    debug = [x for x in lines if x["level"] == "debug"][0]
    assert debug["meta"] == {"query": "select 1 where a = $1", "paramCount": 1}


def test_query_log_drops_parameter_values(spark):
    s = table(spark, "db_statements", [{"ts": T0, "query": "q", "params": ["secret-value", "2"]}])
    row = lg.build_query_log(s).collect()[0]
    assert row.param_count == 2 and "secret-value" not in str(row)
    assert lg.build_query_log(s).where(F.col("level") == "debug").count() == 1



@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.sampled_from(["Token", "code", "x", "api_key", "apiKey", "SECRET_thing", "page"]),
                       st.text(max_size=5), max_size=5))
def test_redaction_law(spark, query):
    df = table(spark, "requests", [{"request_id": "r", "query": query}])
    once = lg.redact_query_params(df)
    twice = lg.redact_query_params(once)
    q1 = once.collect()[0].query
    assert q1 == twice.collect()[0].query and set(q1) == set(query)
    for k, v in query.items():
        hidden = any(p in k.lower() for p in ("token", "password", "api_key", "code", "secret"))
        assert q1[k] == (REDACTED if hidden else v)
