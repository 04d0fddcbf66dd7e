"""Structured Streaming forms of the registration import, audits, log ETL and counters."""
