"""Line dedup: removal of boilerplate lines that many sites share.

How many sites a line occurs on is estimated with a HyperLogLog sketch per line hash; sketches
merge by aggregation, so a line in a third of all documents costs a few kilobytes per task. Only
lines whose estimate is near the threshold are counted exactly. A boilerplate line stays in the
document with the smallest id that has it and goes from all others, so no content is lost.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.text import SPACES

# Sites on which a line must occur to be boilerplate, and the relative distance from that number
# within which an estimate is not trusted (over ten standard errors of a sketch of 2^12 registers).
MIN_SITES = 10
NEAR = 0.25
SKETCH_LG_K = 12


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed_lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line with a word: its 64-bit hash, document and site."""
    lines = docs.select("doc_id", F.col(site).alias("site"), F.explode(_lines(F.col("text"))).alias("line"))
    return lines.where(F.col("line").rlike(f"[^{SPACES}]")).select(F.xxhash64("line").alias("line"), "doc_id", "site")


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``line, keeper``: hash of each line on ``min_sites`` or more sites, and the document that keeps it."""
    lines = _hashed_lines(docs, site)
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LG_K)).alias("sites"),
                                       F.min("doc_id").alias("keeper"))
    wide = spread.where(F.col("sites") >= min_sites * (1 - NEAR))
    near = wide.where(F.col("sites") <= min_sites * (1 + NEAR))
    exact = lines.select("line", "site").join(near.select("line"), "line", "left_semi") \
        .groupBy("line").agg(F.count_distinct("site").alias("exact"))
    return wide.join(exact, "line", "left") \
        .where(F.coalesce("exact", "sites") >= min_sites).select("line", "keeper")


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``, and with ``n_removed_lines``.

    Every row stays, also when no line is left (its text is then empty). Lines without a word
    are never boilerplate. NULL texts stay NULL; a NULL site is no site; rows without a
    ``doc_id`` keep their text. Rows that share a ``doc_id`` are treated as one document. An
    input column named ``n_removed_lines``, in any letter case, is replaced.
    """
    found = _hashed_lines(docs, site).select("line", "doc_id") \
        .join(boilerplate_lines(docs, site, min_sites), "line").where(F.col("doc_id") != F.col("keeper")) \
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    carried = [c for c in docs.columns if c.lower() not in ("n_removed_lines", "_gone", "_doc")]
    out = docs.select(*[F.col(f"`{c}`") for c in carried]).join(found, F.col("doc_id") == F.col("_doc"), "left")
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_gone", F.xxhash64(x)))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("_gone").isNull() | F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(kept))
    return out.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in carried],
                      removed.cast("long").alias("n_removed_lines"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the lines removed that ten or more sources share."""
    return remove_boilerplate(spark.read.parquet(f"{data_dir}/documents.parquet"))
