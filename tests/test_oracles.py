"""Every query with an exact answer equals its DuckDB statement on the shared test tables."""

import os

import pytest

from chatlake.plans.catalog import JOBS
from chatlake.plans.sql import all_statements
from tests.compare import compare, duck_connection

STATEMENTS = all_statements()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck_connection(path)


def test_every_statement_names_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_equals_statement(spark, tables, name):
    path, con = tables
    ok, msg = compare(JOBS[name](spark, path), con, STATEMENTS[name])
    assert ok, msg
