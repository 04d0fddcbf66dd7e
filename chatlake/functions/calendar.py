"""UTC calendar arithmetic that does not depend on the session time zone.

Dates and times of day are derived from epoch offsets, so a job gives the same days
whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_from_millis(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_time_of_day(ts: Column) -> Column:
    """``HH:mm:ss`` of a timestamp in UTC."""
    secs = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"),
                           (secs % 60).cast("int"))


def epoch_seconds_floor(ts: Column) -> Column:
    """floor(epoch seconds) of a timestamp, exact for times before 1970 too."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000))


def minute_start_from_millis(ms: Column) -> Column:
    """The start of the UTC minute holding an epoch-millisecond value, as a timestamp."""
    return F.timestamp_millis(F.floor(ms / F.lit(60_000)) * F.lit(60_000))
