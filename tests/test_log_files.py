"""Log files read back: as many records as were built, values unchanged, broken lines set aside."""

import datetime as dt
import os

from chatlake.operators.logs import build_log_records
from chatlake.plans.logs import LOG_SOURCES, build_log_records as records_of, ingest_log_files, ingest_logs, write_log_files
from chatlake.sources import write_snapshot
from tests.rows import table

# Made-up values that JSON has to escape.
ODD = 'say "hi",\n\ttwo\r\nlines \\ and   emoji 🙂 {"a": 1}'


def test_values_survive_and_broken_lines_are_set_aside(spark, scratch):
    end = int(dt.datetime(2026, 3, 4, 23, 59, 59, 900_000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    request = {"request_id": ODD, "method": "GET", "base_url": "/api", "path": "/x", "query": {"q": ODD, "n": ""}, "ip": "::1",
               "status": 200, "start_time": end + 3, "end_time": end}
    tables = {"requests": [request, request, {"request_id": "r2", "query": {}, "start_time": end, "end_time": end}],
              "db_statements": [{"ts": dt.datetime(2026, 3, 5, 0, 0, 1), "query": ODD, "params": ["a", "b"]}],
              "failures": [{"ts": dt.datetime(2026, 3, 5), "kind": "exception", "path": "/e", "code": 418, "request_id": "r3"}]}
    write_log_files(build_log_records(*[table(spark, n, tables[n]) for n in LOG_SOURCES]), f"{scratch}/logs")
    broken = ["", "no json", '{"time":"10:00:00","level":"info","message":"Request finished"', '{"time":"10:00:00","message":"else"}',
              '{"level":"info","message":"Request finished"}', "[1]", '{"time":"25:00:00","message":"db query"}']
    with open(f"{scratch}/logs/channel=app/log_date=2026-03-05/more.txt", "w") as f:
        f.write("\n".join(broken) + "\n")
    rows = sorted(ingest_logs(spark, f"{scratch}/logs", f"{scratch}/out").collect(), key=lambda r: (r.kind, str(r.request_id)))
    assert [r.kind for r in rows] == ["access"] * 3 + ["error", "query"]
    r2, first, second, error, query = sorted(rows[:3], key=lambda r: r.request_id != "r2") + rows[3:]
    assert first == second and first.request_id == ODD and first.params == {"q": ODD, "n": ""}
    assert (first.duration_ms, first.status, first.method, first.path, first.ip) == (-3, 200, "GET", "/api/x", "::1")
    assert first.logged_at.astimezone(dt.timezone.utc) == dt.datetime(2026, 3, 4, 23, 59, 59, tzinfo=dt.timezone.utc)
    assert r2.params == {} and r2.status is None and r2.statement is None
    assert (error.path, error.status, error.params) == ("/e", 418, None)
    assert (query.statement, query.param_count, query.request_id, query.path) == (ODD, 2, None, None)
    aside = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted(r.line for r in aside) == sorted(broken)
    assert all(r.file_name.endswith("/log_date=2026-03-05/more.txt") for r in aside)


def test_as_many_records_as_were_built(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.01")
    got = ingest_log_files(spark, path, scratch)
    assert got.count() == records_of(spark, path).count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 0
    assert got.where("kind is null or logged_at is null or level is null").count() == 0


def test_lines_are_parsed_once_and_whole_files_not_read_again(spark, scratch, monkeypatch):
    plans = {}

    def noted(rows, path, **how):
        plans[path.rsplit("/", 1)[-1]] = rows._jdf.queryExecution().executedPlan().toString()
        write_snapshot(rows, path, **how)

    monkeypatch.setattr("chatlake.plans.logs.write_snapshot", noted)
    statements = [{"ts": dt.datetime(2026, 3, day, 8), "query": "SELECT 1", "params": []} for day in (5, 6)]
    write_log_files(build_log_records(table(spark, "requests", []), table(spark, "db_statements", statements), table(spark, "failures", [])), f"{scratch}/logs")
    assert ingest_logs(spark, f"{scratch}/logs", f"{scratch}/out").count() == 2
    # one for the line, one for the query parameters inside it
    assert plans["records"].count("from_json(") == 2
    assert "FileScan" not in plans["quarantine"]
    # a made-up line that was cut off, in a file whose name has to be escaped
    with open(f"{scratch}/logs/channel=app/log_date=2026-03-05/cut off é.txt", "w") as f:
        f.write('{"time":"10:00')
    assert ingest_logs(spark, f"{scratch}/logs", f"{scratch}/out").count() == 2
    assert [r.line for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ['{"time":"10:00']


def test_no_records(spark, scratch):
    write_log_files(build_log_records(*[table(spark, n, []) for n in LOG_SOURCES]), f"{scratch}/logs")
    assert ingest_logs(spark, f"{scratch}/logs", f"{scratch}/out").collect() == []
