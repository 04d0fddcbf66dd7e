"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words; a document's expected number of copies is its
source's target over its source's size. The whole part is taken as is. The fractions are
rounded in pairs: words are moved from one document's fraction to the other's, in a random
direction with the odds that keep both expectations, until one of the two is whole. The expected
words of a pair never change, so a source misses its target by less than one document.

The pairing runs in parallel over blocks of each source and leaves at most one fraction per
block. These residuals are paired with each other in further rounds, each with far fewer
blocks, until one per source is left, which is rounded alone. Random choices come from hashes of
the document ids, so reruns agree, however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.llm.text import count_words
from chatlake.session import shared_dir

# Documents of a source that are paired in one task, and residuals that meet in one block later.
BLOCK_DOCS = 20_000
FAN_IN = 1_000

_EPS = 1e-9
_SETTLED = "source string, block long, doc_id long, size long, chance double, draw double, taken boolean"


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words to take from each source.

    Sources ordered by code point (NULL last) have the weights in turn, repeated. They share
    ``total_share`` times all words by weight; none gets more than ``max_repeat`` times its size,
    and the excess is shared by weight among the others. The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), turn + 1)
    ranked = sizes.withColumn("_w", w).withColumn("_cap", F.col("source_size") * F.lit(float(max_repeat)))
    # with sources in the order in which they fill up, all before some point get their cap, and
    # the rest share what is left at one rate per weight
    fill = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    rate = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(after)
    shared = ranked.withColumn("_rate", rate)
    reached = F.max(F.when(F.col("_rate") <= F.col("_cap") / F.col("_w"), F.col("_rate"))).over(everything)
    return shared.withColumn("_reached", reached).select(
        "source", "source_size", F.coalesce(F.least("_cap", F.col("_reached") * F.col("_w")), F.col("_cap")).alias("target"))


def _settle(block: pd.DataFrame) -> pd.DataFrame:
    """Round the chances of one block in pairs; ``taken`` stays empty for the one left over."""
    block = block.sort_values(["draw", "doc_id"], kind="stable").reset_index(drop=True)
    sizes, chances, draws = (block[c].tolist() for c in ("size", "chance", "draw"))
    held = None
    for j in range(len(sizes)):
        if held is None:
            held = j
            continue
        i, a, b, x, y = held, sizes[held], sizes[j], chances[held], chances[j]
        up, down = min(a * (1 - x), b * y), min(a * x, b * (1 - y))
        if draws[j] * (up + down) < down:  # i gains ``up`` words with the odds down : up
            x, y = x + up / a, y - up / b
        else:
            x, y = x - down / a, y + down / b
        chances[i], chances[j] = x, y
        i_open, j_open = _EPS < x < 1 - _EPS, _EPS < y < 1 - _EPS
        held = i if i_open else j if j_open else None
    taken = [c > 0.5 for c in chances]
    if held is not None:
        taken[held] = None
    return block.assign(chance=chances, taken=pd.array(taken, dtype="boolean"))


def _round_in_pairs(fractions: DataFrame, docs: int) -> DataFrame:
    """``doc_id, source, taken`` for rows of ``source, doc_id, size, chance`` with chances between 0 and 1."""
    blocks = max(1, -(-docs // BLOCK_DOCS))
    level, done = 0, []
    rows = fractions.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    while True:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(level), "doc_id"), 11) / F.lit(float(1 << 53))
        settled = rows.withColumn("draw", draw).select("source", "block", "doc_id", "size", "chance", "draw") \
            .withColumn("taken", F.lit(None).cast("boolean")) \
            .groupBy("source", "block").applyInPandas(_settle, _SETTLED).checkpoint()
        if blocks == 1:
            done.append(settled.withColumn("taken", F.coalesce("taken", F.col("draw") < F.col("chance"))))
            break
        done.append(settled.where(F.col("taken").isNotNull()))
        blocks, level = -(-blocks // FAN_IN), level + 1
        rows = settled.where(F.col("taken").isNull()).withColumn("block", F.pmod("block", F.lit(blocks)))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "source", "taken")


def mix_sources(docs: DataFrame, size: Column | None = None, weights: Sequence[float] = (3, 1, 2),
                total_share: float = 1.5, max_repeat: float = 2.0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for each document of ``docs``.

    ``size`` is a document's weight in the mix, by default its number of words (0 for a NULL
    text). ``copies`` says how often the mix takes it, between 0 and ``max_repeat`` rounded up.
    Rows with the same ``doc_id`` and ``source`` count as one document with their sizes added;
    NULL is an id and a source like any other. Documents of size 0 are taken once, as they cost
    nothing. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", (count_words(F.col("text")) if size is None else size).alias("size")) \
        .groupBy("doc_id", "source").agg(F.sum("size").cast("long").alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, max_repeat)
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    planned = sized.alias("s").join(targets.alias("t"), same) \
        .select("s.doc_id", "s.source", "size", "source_size", "target", F.floor(rate + _EPS).alias("whole"),
                (rate - F.floor(rate + _EPS)).alias("chance"))
    open_rows = planned.where(F.col("chance") > _EPS).select("source", "doc_id", "size", "chance")
    rounded = _round_in_pairs(open_rows, sized.count())
    p, r = planned.alias("p"), rounded.alias("r")
    out = p.join(r, F.col("p.doc_id").eqNullSafe(F.col("r.doc_id")) & F.col("p.source").eqNullSafe(F.col("r.source")), "left")
    return out.select("p.doc_id", "p.source", "size", "source_size", "target",
                      (F.col("whole") + F.coalesce(F.col("taken"), F.lit(False)).cast("long")).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                      "source", "copies")
