"""SimHash near-duplicates by tiled exact comparison of 64-bit fingerprints.

A fingerprint bit is set when it is set in over half of the hashes of the text's word shingles,
so similar texts have fingerprints that differ in few bits. All pairs within the radius are
found, not a selection:

1. equal fingerprints collapse into one row, whatever their number;
2. fingerprints are dealt into tiles by the population counts of their four 16-bit quarters.
   Two fingerprints differ in at least as many bits as their counts do, so a tile is compared
   only with tiles whose counts differ by no more than the radius;
3. two tiles are compared with one exclusive-or and one bit count over numpy arrays. Of the
   links found, a spanning forest per tile pair is kept, never all pairs of a dense group;
4. linked fingerprints form components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators.graph import component_labels

# Fingerprints in a tile, on average at most; a comparison holds the square of it in memory.
TILE_ROWS = 2048


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of ``text`` as a long.

    ASCII capitals are lowered, words are runs of non-space characters, and a shingle is
    ``shingle_words`` consecutive words joined by blanks, hashed with XXH64 (seed 42). A text
    with fewer words is one shingle; without any word, or NULL, it has the fingerprint 0.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], index=texts.index, dtype="int64")

    return simhash(text)


def _fingerprint(text: str | None, k: int) -> int:
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    runs: Iterable[tuple[bytes, ...]] = zip(*[words[i:] for i in range(k)]) if len(words) >= k else [tuple(words)]
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Of the links between ids ``a`` and ``b``, enough to keep the same ids connected."""
    parent: dict[int, int] = {}
    out: tuple[list[int], list[int]] = ([], [])

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[rx] = ry
            out[0].append(x)
            out[1].append(y)
    return out


def _compare_tiles(max_bits: int):
    """For ``mapInArrow``: rows of two tiles to the links between them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = []
            for name in ("left", "right"):
                lists = batch.column(name)
                rows = lists.values
                cols.append((lists.offsets.to_numpy(), rows.field("bits").to_numpy().view(np.uint64),
                             rows.field("node").to_numpy()))
            (lo, lb, ln), (ro, rb, rn) = cols
            a, b = [], []
            for i in range(batch.num_rows):
                l, r = slice(lo[i], lo[i + 1]), slice(ro[i], ro[i + 1])
                near = np.bitwise_count(lb[l][:, None] ^ rb[r][None, :]) <= max_bits
                x, y = np.nonzero(near)
                if len(x):
                    x, y = ln[l][x], rn[r][y]
                    links = _forest(x[x != y], y[x != y])
                    a += links[0]
                    b += links[1]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect the ``node`` ids of all distinct ``bits`` within ``max_bits`` of each other."""
    # one digit of base 256 for each quarter's count; sums with the steps below stay unique
    quarters = [F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    key = sum((F.lit(8) + q) * F.lit(256 ** i) for i, q in enumerate(quarters)).cast("long")
    keyed = prints.select("bits", "node", key.alias("key"))
    parts = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = keyed.join(parts, "key") \
        .groupBy("key", F.pmod(F.xxhash64("bits"), F.col("parts")).alias("part")) \
        .agg(F.collect_list(F.struct("bits", "node")).alias("tile"))
    # each unordered pair of keys once: steps whose highest changed digit grows, and no step at all
    steps = {sum(d * 256 ** i for i, d in enumerate(ds)) for ds in product(range(-max_bits, max_bits + 1), repeat=4)
             if sum(map(abs, ds)) <= max_bits}
    reach = F.array(*[F.lit(s).cast("long") for s in sorted(steps) if s >= 0])
    left = tiles.select(F.col("key").alias("from"), F.col("part").alias("from_part"), F.col("tile").alias("left"),
                        F.explode(F.transform(reach, lambda s: F.col("key") + s)).alias("key"))
    pairs = left.join(tiles.withColumnRenamed("tile", "right"), "key") \
        .where((F.col("from") != F.col("key")) | (F.col("from_part") <= F.col("part")))
    return pairs.select("left", "right").mapInArrow(_compare_tiles(max_bits), "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, bits, first`` for each row of ``docs``.

    ``first`` is the smallest (doc_id, text_hash) among the rows with an id whose fingerprints are
    linked to the row's. Groups are formed over fingerprints, so different texts under one id
    do not connect their groups.
    """
    from chatlake.session import shared_dir

    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         fingerprint(F.col("text"), shingle_words).alias("bits")).checkpoint()
    distinct = prints.where(F.col("doc_id").isNotNull()) \
        .groupBy("bits").agg(F.min(F.struct("doc_id", "text_hash")).alias("own"))
    labels = component_labels(near_links(distinct.withColumn("node", F.col("bits")), max_bits)) \
        .withColumnRenamed("node", "bits")
    firsts = labels.join(distinct, "bits").groupBy("label").agg(F.min("own").alias("least"))
    linked = labels.join(firsts, "label").select("bits", "least")
    groups = distinct.join(linked, "bits", "left").select("bits", F.coalesce("least", "own").alias("first"))
    return prints.join(groups, "bits", "left")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``fingerprint`` is 16 hex digits. ``component_id`` is the smallest ``doc_id`` that can be
    reached over texts whose fingerprints differ in at most ``max_bits`` bits. Texts without
    words have the fingerprint 0 and are linked like any other. Rows without a ``doc_id`` get a
    fingerprint but take no part in the components. Repeated rows get equal results.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("first.doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest ``doc_id``.

    Rows are recognised by ``doc_id`` and text, so different texts under one id are judged each on
    its own. Rows without an id are all kept.
    """
    own = F.struct("doc_id", "text_hash")
    with_id = docs.where(F.col("doc_id").isNotNull())
    repeats = _grouped(with_id, shingle_words, max_bits).where(own != F.col("first")).select("doc_id", "text_hash")
    # the whole row travels as one column, so its own columns may have any name
    named = with_id.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                           F.xxhash64("text").alias("text_hash")) \
        .dropDuplicates(["doc_id", "text_hash"]).join(repeats, ["doc_id", "text_hash"], "left_anti")
    return named.select("row.*").unionByName(docs.where(F.col("doc_id").isNull()))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
