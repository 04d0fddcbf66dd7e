"""Positions, running totals and predecessors within ordered groups, safe for hot groups.

A window partitioned by a group key sends every row of a group to one task; when one
conversation, client or email holds a large share of all rows, that task does most of
the work and may not fit in memory. These helpers instead range-partition the rows by
(group key, order), which splits a hot group into consecutive slices across tasks:

1. each row gets its slice number (the range partition it landed in) and a local
   window value computed within (slice, group), a balanced window;
2. per (group, slice), totals are aggregated; this table has at most one row per
   slice for any group, however hot;
3. a window over that small table gives, for each slice, the totals of the earlier
   slices of the same group, which are added to the local values.

The order must be a total order within each group (end it with a unique column).
Group keys must not be NULL.

The range bounds come from a sample whose rows depend on the arrival order of the
input, which a shuffle does not fix; both uses of the slices (local windows and
per-slice totals) must therefore see one materialisation of them. The sliced rows are
checkpointed to the shared folder, which also cuts the lineage, so a lost executor never
triggers a re-slicing; Spark removes the checkpoint when nothing refers to it any more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.session import shared_dir

SLICE = "_slice"


def _slices(df: DataFrame, keys: Sequence[str], order: Sequence[Column], num_slices: int | None) -> DataFrame:
    cols = [*[F.col(k) for k in keys], *order]
    # without a fixed count, AQE may merge neighbouring ranges of small data; merged
    # partitions stay contiguous and in order, and the slices are stored before use
    ranged = df.repartitionByRange(num_slices, *cols) if num_slices else df.repartitionByRange(*cols)
    shared_dir(df.sparkSession)
    return ranged.withColumn(SLICE, F.spark_partition_id()).checkpoint()


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   values: Mapping[str, Column], group_totals: Mapping[str, str] | None = None,
                   num_slices: int | None = None) -> DataFrame:
    """Add, for each name in ``values``, the running sum of that value over the group up
    to and including the row, in ``order``. ``group_totals`` maps an output name to a
    value name and adds that value's total over the whole group.

    ``running_totals(df, ["email"], [F.col("seq")], {"rank": F.lit(1)})`` numbers rows
    1, 2, 3, ... within each email by seq.
    """
    group_totals = dict(group_totals or {})
    sliced = _slices(df, keys, order, num_slices)
    for name, value in values.items():
        sliced = sliced.withColumn(f"_v_{name}", value)
    local_w = Window.partitionBy(SLICE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    local = sliced
    for name in values:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(local_w))

    per_slice = sliced.groupBy(*keys, SLICE).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before_w = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole_w = Window.partitionBy(*keys)
    offsets = per_slice
    for name in values:
        offsets = offsets.withColumn(f"_o_{name}", F.coalesce(F.sum(f"_t_{name}").over(before_w), F.lit(0)))
    for out, name in group_totals.items():
        offsets = offsets.withColumn(out, F.sum(f"_t_{name}").over(whole_w))
    offsets = offsets.drop(*[f"_t_{n}" for n in values])

    joined = local.join(offsets, on=[*keys, SLICE], how="inner")
    for name in values:
        joined = joined.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}"))
    drop = [SLICE] + [f"_{p}_{n}" for n in values for p in ("v", "l", "o")]
    return joined.drop(*drop)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column], column: str, out: str,
                  num_slices: int | None = None) -> DataFrame:
    """Add ``out``: the value of ``column`` on the previous row of the same group in
    ``order`` (NULL on a group's first row). ``column`` must be non-decreasing in
    ``order`` within a group, as a time column sorted by itself is.
    """
    sliced = _slices(df, keys, order, num_slices)
    local_w = Window.partitionBy(SLICE, *keys).orderBy(*order)
    local = sliced.withColumn("_lag", F.lag(column).over(local_w))
    per_slice = sliced.groupBy(*keys, SLICE).agg(F.max(column).alias("_last"))
    prev_w = Window.partitionBy(*keys).orderBy(SLICE)
    carry = per_slice.withColumn("_carry", F.lag("_last").over(prev_w)).drop("_last")
    joined = local.join(carry, on=[*keys, SLICE], how="inner")
    return joined.withColumn(out, F.coalesce(F.col("_lag"), F.col("_carry"))).drop(SLICE, "_lag", "_carry")


def session_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column], time_col: str, gap: int,
                    out: str = "session", num_slices: int | None = None) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... numbering the sessions of each group, where a session
    ends when the next row's ``time_col`` is more than ``gap`` after the previous row's.

    One slicing serves both the predecessor and the running count: within a slice, rows
    after the first are flagged from their local predecessor; each slice's first row is
    flagged from the last time of the group's previous slice, taken from the small
    per-slice table.
    """
    sliced = _slices(df, keys, order, num_slices)
    t = F.col(time_col)
    w = Window.partitionBy(SLICE, *keys).orderBy(*order)
    lag = F.lag(time_col).over(w)
    local = sliced.withColumn("_flag", F.when(lag.isNotNull() & (t - lag > gap), 1).otherwise(0)) \
        .withColumn("_cum", F.sum("_flag").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_slice = local.groupBy(*keys, SLICE).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
                                                F.sum("_flag").alias("_inside"))
    by_slice = Window.partitionBy(*keys).orderBy(SLICE)
    carry = F.lag("_last").over(by_slice)
    starts = per_slice.withColumn("_opens", F.when(carry.isNull() | (F.col("_first") - carry > gap), 1).otherwise(0)) \
        .withColumn("_slice_total", F.col("_inside") + F.col("_opens"))
    offsets = starts.withColumn(
        "_before", F.coalesce(F.sum("_slice_total").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))) \
        .select(*keys, SLICE, "_before", "_opens")
    joined = local.join(offsets, on=[*keys, SLICE], how="inner")
    return joined.withColumn(out, F.col("_before") + F.col("_opens") + F.col("_cum")) \
        .drop(SLICE, "_flag", "_cum", "_before", "_opens")
