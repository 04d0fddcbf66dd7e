"""Physical plans: pruned scans, no Python outside the token check, no cartesian products."""

import os

import pytest

from chatlake.plans.catalog import JOBS

# Jobs whose plans are only a DataFrame (the others write files or run streams first).
PLAN_ONLY = [
    "registration_outcome_counts", "daily_signups", "validate_registrations", "validate_logins",
    "hash_credentials", "split_email_conflicts", "first_writer_wins", "export_public_users",
    "email_case_collisions", "lookup_users_by_email", "lookup_users_by_id", "audit_logins",
    "login_outcome_counts", "audit_tokens", "token_outcome_counts", "token_usage_daily", "check_columns",
    "find_duplicate_keys", "find_orphans", "find_blocked_deletes", "find_duplicate_pairs_v3", "find_orphans_v3",
    "unread_counts", "conversation_timeline", "chat_activity_daily", "chat_member_counts",
    "user_activity_summary", "busiest_conversations_top20", "approx_daily_active_senders", "redact_query_params",
    "build_access_log", "build_query_log", "classify_errors", "build_log_records", "error_log_daily",
    "statement_load_per_route", "request_status_daily", "latency_by_route_daily", "error_rate_daily",
    "request_sessions", "slowest_requests_top10", "approx_latency_percentiles", "approx_distinct_ips_daily",
    "approx_top_client_ips", "migrate_conversations", "migrate_messages", "migrate_members",
]
PYTHON_ALLOWED = {"audit_tokens", "token_outcome_counts", "token_usage_daily"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_plan_shape(spark, tables, name):
    plan = _plan(JOBS[name](spark, tables))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["export_public_users", "lookup_users_by_id", "lookup_users_by_email"])
def test_password_never_scanned(spark, tables, name):
    plan = _plan(JOBS[name](spark, tables))
    scans = [line for line in plan.splitlines() if "users.parquet" in line or "ReadSchema" in line]
    assert scans and not any("password" in line for line in scans)


def test_filters_reach_the_scan(spark, tables):
    plan = _plan(JOBS["validate_logins"](spark, tables))
    assert "PushedFilters: [IsNotNull(route), EqualTo(route,/api/users/login)]" in plan
