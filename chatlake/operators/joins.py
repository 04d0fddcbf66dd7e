"""Joins that keep hot and NULL keys from piling up in one task.

* A NULL key never matches, but a shuffle still sends every NULL-keyed row to the one
  task that owns hash(NULL); when many rows have no key (invalid payloads, members who
  never read), that task gets all of them. ``left_join_nullable`` sets such rows aside
  before the join and adds them back with NULL right-side columns.
* A key carried by a large share of the rows (a staff account's logins, the hot chat)
  would put all of them in one task of a shuffle join. ``lookup_join`` joins the most
  frequent keys map-side against a broadcast of their lookup rows, whose size is bounded
  by the number of hot keys taken.
* A semi join that keeps few rows of a large table would still shuffle the whole table once
  its keys are too many to broadcast. ``likely_matches`` drops nearly all other rows first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets that keys are hashed into; a broadcast list of them takes some tens of MB at most.
KEY_BUCKETS = 1 << 20


def likely_matches(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in ``keys`` (one column), and some others, found without a shuffle.

    The keys' hash buckets are broadcast, so their number has a bound however many keys there are.
    A row without a match passes when a key shares its bucket; an exact join has to follow.
    """
    bucket = lambda name: F.pmod(F.xxhash64(name), F.lit(KEY_BUCKETS))
    taken = keys.select(bucket(keys.columns[0]).alias("_bucket")).distinct()
    return rows.join(F.broadcast(taken), bucket(column) == F.col("_bucket"), "left_semi")


def left_join_nullable(left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: int = 0) -> DataFrame:
    """``left.join(right, keys, "left")`` without sending NULL-keyed rows through the shuffle.

    With ``hot_keys`` > 0, ``right`` must hold at most one row per key and the keyed rows
    are joined with ``lookup_join``.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    if hot_keys > 0:
        matched = lookup_join(left.where(keyed), right, keys, "left", hot_keys)
    else:
        matched = left.where(keyed).join(right, list(keys), "left")
    extra = [f for f in right.schema.fields if f.name not in keys]
    unkeyed = left.where(~keyed).select(*left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(unkeyed)


def lookup_join(big: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left",
                hot_keys: int = 256) -> DataFrame:
    """Join ``big`` (many rows per key) with ``lookup`` (at most one row per key) so that
    no key, however many rows of ``big`` carry it, is joined in a single task.

    The ``hot_keys`` most frequent keys of ``big`` are found with a partial aggregation
    and a per-task top-k, a table of at most ``hot_keys`` rows; their lookup rows (at
    most one per key, so at most ``hot_keys`` rows) are broadcast, and the rows of
    ``big`` carrying them are joined map-side where they already are. All other rows
    take the ordinary shuffle join. ``how`` is 'inner', 'left', 'left_semi' or
    'left_anti'; NULL keys must have been set aside (see ``left_join_nullable``).
    """
    keys = list(keys)
    counts = big.groupBy(*keys).agg(F.count("*").alias("_rows"))
    # a total order (count, then key) makes the hot set the same in both branches below,
    # even if it is recomputed
    top = counts.orderBy(F.col("_rows").desc(), *[F.col(k).asc() for k in keys]).limit(hot_keys)
    hot = F.broadcast(top.select(*keys))
    hot_lookup = F.broadcast(lookup.join(hot, keys, "left_semi"))
    joined_hot = big.join(hot, keys, "left_semi").join(hot_lookup, keys, how)
    joined_cold = big.join(hot, keys, "left_anti").join(lookup, keys, how)
    return joined_hot.unionByName(joined_cold)
