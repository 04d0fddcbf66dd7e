"""Traffic jobs over recorded access records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.operators import traffic as tr
from chatlake.sources import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def request_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per UTC day, route and status."""
    return tr.request_status_daily(_requests(spark, data_dir))


def latency_by_route_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency percentiles per UTC day and route."""
    return tr.latency_by_route_daily(_requests(spark, data_dir))


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server and client error counts and the server-error share per UTC day."""
    return tr.error_rate_daily(_requests(spark, data_dir))


def request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client sessions separated by 30 minutes of inactivity."""
    return tr.request_sessions(_requests(spark, data_dir))


def slowest_requests_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slowest requests per UTC day and route."""
    return tr.slowest_requests(_requests(spark, data_dir), top=10)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per UTC day and route."""
    return tr.approx_latency_percentiles(_requests(spark, data_dir))


def approx_distinct_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct client ips per UTC day and route."""
    return tr.approx_distinct_ips_daily(_requests(spark, data_dir))


def approx_top_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ips sending at least 1% of all requests that carry an ip."""
    return tr.top_client_ips(_requests(spark, data_dir), share=0.01)
