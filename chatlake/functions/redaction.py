"""Masking of sensitive query-parameter values before they are logged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a query-parameter key as sensitive once the key is lower-cased.
SENSITIVE_KEY_PARTS = ("token", "password", "api_key", "code", "secret")

# The text that replaces a sensitive value.
REDACTED = "[REDACTED]"


def is_sensitive_key(key: Column, parts: Sequence[str] = SENSITIVE_KEY_PARTS) -> Column:
    """True when the lower-cased key contains any of the sensitive parts."""
    lowered = F.lower(key)
    cond = F.lit(False)
    for part in parts:
        cond = cond | lowered.contains(part)
    return cond


def redact_map(query: Column, parts: Sequence[str] = SENSITIVE_KEY_PARTS) -> Column:
    """Replace the value of every top-level key containing a sensitive part; keys are kept."""
    return F.transform_values(query, lambda k, v: F.when(is_sensitive_key(k, parts), F.lit(REDACTED)).otherwise(v))
