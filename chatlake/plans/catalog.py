"""Every named job, as a function of (session, folder of tables) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatlake.plans import accounts, chat, integrity, logs, migration, privacy, repair, traffic
from chatlake.streaming import account_store
from chatlake.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # accounts: validation, registration import, lookups, audits
    "registration_outcome_counts": accounts.registration_outcome_counts,
    "register_users": accounts.register_users,
    "daily_signups": accounts.daily_signups,
    "validate_registrations": accounts.validate_registrations,
    "validate_logins": accounts.validate_logins,
    "hash_credentials": accounts.hash_credentials,
    "split_email_conflicts": accounts.split_email_conflicts,
    "first_writer_wins": accounts.first_writer_wins,
    "export_public_users": accounts.export_public_users,
    "email_case_collisions": accounts.email_case_collisions,
    "lookup_users_by_email": accounts.lookup_users_by_email,
    "lookup_users_by_id": accounts.lookup_users_by_id,
    "audit_logins": accounts.audit_logins,
    "audit_logins_as_of_call": accounts.audit_logins_as_of_call,
    "login_outcome_counts": accounts.login_outcome_counts,
    "audit_tokens": accounts.audit_tokens,
    "token_outcome_counts": accounts.token_outcome_counts,
    "token_usage_daily": accounts.token_usage_daily,
    "reconcile_served_outcomes": accounts.reconcile_served_outcomes,
    # integrity, erasure, change merge
    "check_columns": integrity.check_columns,
    "find_duplicate_keys": integrity.find_duplicate_keys,
    "find_orphans": integrity.find_orphans,
    "integrity_audit": integrity.integrity_audit,
    "ingest_chat_snapshot": integrity.ingest_chat_snapshot,
    "repair_chat_snapshot": repair.repair_chat_snapshot,
    "export_personal_data": privacy.export_personal_data,
    "find_blocked_deletes": integrity.find_blocked_deletes,
    "erase_users": integrity.erase_users,
    "apply_user_changes": integrity.apply_user_changes,
    "build_account_history": integrity.build_account_history,
    "find_duplicate_pairs_v3": integrity.find_duplicate_pairs_v3,
    "find_orphans_v3": integrity.find_orphans_v3,
    "erase_users_v3": integrity.erase_users_v3,
    # chat analytics
    "unread_counts": chat.unread_counts,
    "build_inboxes": chat.build_inboxes,
    "conversation_timeline": chat.conversation_timeline,
    "chat_activity_daily": chat.chat_activity_daily,
    "chat_member_counts": chat.chat_member_counts,
    "user_activity_summary": chat.user_activity_summary,
    "busiest_conversations_top20": chat.busiest_conversations_top20,
    "user_contact_components": chat.user_contact_components,
    "approx_daily_active_senders": chat.approx_daily_active_senders,
    "message_moderation_daily": chat.message_moderation_daily,
    "stale_read_pointers": chat.stale_read_pointers,
    "first_message_delay_daily": chat.first_message_delay_daily,
    "weekly_retention": chat.weekly_retention,
    # logs
    "redact_query_params": logs.redact_query_params,
    "build_access_log": logs.build_access_log,
    "build_query_log": logs.build_query_log,
    "classify_errors": logs.classify_errors,
    "build_log_records": logs.build_log_records,
    "write_logs": logs.write_logs,
    "ingest_log_files": logs.ingest_log_files,
    "error_log_daily": logs.error_log_daily,
    "statement_load_per_route": logs.statement_load_per_route,
    "ingest_api_calls": logs.ingest_api_calls,
    "ingest_access_records": logs.ingest_access_records,
    "statement_orphans_daily": logs.statement_orphans_daily,
    # traffic
    "request_status_daily": traffic.request_status_daily,
    "latency_by_route_daily": traffic.latency_by_route_daily,
    "error_rate_daily": traffic.error_rate_daily,
    "request_sessions": traffic.request_sessions,
    "slowest_requests_top10": traffic.slowest_requests_top10,
    "approx_latency_percentiles": traffic.approx_latency_percentiles,
    "approx_distinct_ips_daily": traffic.approx_distinct_ips_daily,
    "approx_top_client_ips": traffic.approx_top_client_ips,
    # schema migration
    "migrate_conversations": migration.migrate_conversations,
    "migrate_messages": migration.migrate_messages,
    "migrate_members": migration.migrate_members,
    "migrate_v3_to_v4": migration.migrate_v3_to_v4,
    # streams
    "register_users_stream": streams.register_users_stream_job,
    "stream_login_audit": streams.stream_login_audit_job,
    "stream_token_audit": streams.stream_token_audit_job,
    "stream_logs": streams.stream_logs_job,
    "stream_account_changes": account_store.stream_account_changes_job,
    "login_failure_bursts": streams.login_failure_bursts_job,
    "requests_per_ip_minute": streams.requests_per_ip_minute_job,
}
