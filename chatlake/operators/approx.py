"""Approximate aggregates for dashboards: mergeable sketches instead of exact distinct sets.

``approx_distinct`` uses Apache DataSketches theta sketches: partial sketches are built on
each task and merged, so the shuffle carries a bounded number of bytes per group whatever
the group's size. A sketch keeps full 64-bit hashes, so up to 16,384 distinct values are counted
exactly; beyond that the relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the number of hashes that a sketch keeps.
SKETCH_LG_ENTRIES = 14

# Rank accuracy of percentile_approx: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(col: Column, lg_entries: int = SKETCH_LG_ENTRIES) -> Column:
    """Estimated number of distinct non-NULL values, rounded to a whole number."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_entries)).cast("long")


def approx_percentiles(col: Column, fractions: list[float], accuracy: int = PERCENTILE_ACCURACY) -> Column:
    """Values of ``col`` at the given rank fractions, each a value present in the group."""
    return F.percentile_approx(col, fractions, accuracy)
