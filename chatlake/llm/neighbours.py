"""Approximate nearest neighbours: one small-world graph per shard, with the shards' results merged.

Vectors are dealt into shards by hash. Equal vectors enter a graph once: of each group of copies
only the smallest ids can be in an answer, and a graph full of copies would not connect. Each shard
travels once, to the task that answers for it, and the queries follow it there in blocks. The nearest
candidates of a shard get their exact distance in double precision, and the best of all shards form
the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.llm.hnsw import HnswGraph
from chatlake.session import shared_dir

# Distinct vectors in a shard, on average, and queries that are answered together.
SHARD_VECTORS = 8_000
QUERY_BLOCK = 2_000


def usable(vector: Column) -> Column:
    """True for a vector with only finite components, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.float64)


def build_index(vectors: DataFrame, copies: int, links: int = 16, beam: int = 64) -> tuple[DataFrame, int]:
    """One row per shard of ``vec_id, embedding``: its vectors, the ``copies`` smallest ids of each, and its graph.

    Vectors of different length lie in different shards. The second result is the number of shards
    of each length; some can be missing, as they have no vector.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = vectors.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= copies) \
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-distinct.count() // SHARD_VECTORS))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("draw", kind="stable")
        matrix = _matrix(group["embedding"])
        graph = HnswGraph.build(matrix.astype(np.float32), links, beam)
        ids = group["ids"].tolist()
        return pd.DataFrame([{
            "dim": matrix.shape[1], "shard": int(group["shard"].iloc[0]), "vectors": matrix.tobytes(),
            "ids": np.concatenate(ids).astype("<i8").tobytes(), "id_ends": np.cumsum([len(i) for i in ids]).astype("<i8").tobytes(),
            "links": b"".join(t.tobytes() for t in graph.levels), "level_sizes": [len(t) for t in graph.levels]}])

    index = distinct.withColumn("draw", F.xxhash64("embedding")).withColumn("dim", F.size("embedding")) \
        .withColumn("shard", F.pmod(F.col("draw"), F.lit(shards)).cast("int")) \
        .groupBy("dim", "shard").applyInPandas(build, "dim int, shard int, vectors binary, ids binary, id_ends binary, "
                                                      "links binary, level_sizes array<int>").checkpoint()
    return index, shards


class _Shard:
    """One shard of the index, ready to answer queries."""

    def __init__(self, row):
        self.key = row.dim, row.shard
        self.vectors = np.frombuffer(row.vectors).reshape(-1, int(row.dim))
        sizes = list(row.level_sizes)
        table = np.frombuffer(row.links, np.int32).reshape(sum(sizes), -1)
        self.graph = HnswGraph(self.vectors.astype(np.float32), np.split(table, np.cumsum(sizes)[:-1]))
        self.ids, self.ends = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.id_ends, "<i8")
        self.begins = np.append(0, self.ends[:-1])

    def answer(self, queries: np.ndarray, points: np.ndarray, count: int, beam: int) -> pd.DataFrame:
        """The nearest found for each query, with exact distances."""
        # one more than asked for, as the query itself may be among them
        found = self.graph.search(points.astype(np.float32), count + 1, beam)
        q, place = np.nonzero(found >= 0)
        near = found[q, place]
        score = np.sqrt(((self.vectors[near] - points[q]) ** 2).sum(1))
        begins, copies = self.begins[near], self.ends[near] - self.begins[near]
        at = np.repeat(begins, copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        out = pd.DataFrame({"query_id": queries[np.repeat(q, copies)], "vec_id": self.ids[at], "score": np.repeat(score, copies)})
        out = out[out.query_id != out.vec_id].sort_values(["query_id", "score", "vec_id"])
        return out.groupby("query_id").head(count)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, beam: int = 128) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``count`` nearest other vectors found.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance; ties go to
    the smaller id. Unusable vectors (see ``usable``) and NULL ids take no part on either side;
    fewer candidates give fewer rows, an empty table none. A repeated row of ``vectors`` counts once.
    """
    shared_dir(vectors.sparkSession)
    clean = [t.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
             .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").dropDuplicates(["vec_id"]) for t in (vectors, queries)]
    index, shards = build_index(clean[0], count + 1)
    asked = clean[1].checkpoint()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("dim", F.size("embedding")) \
        .groupBy("dim", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")) \
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("q")) \
        .select("dim", F.col("q.vec_id").alias("queries"), F.col("q.embedding").alias("points"), "block",
                F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    # a shard has no block, so it sorts before the blocks of queries that it answers
    meetings = index.withColumn("block", F.lit(None).cast("long")).unionByName(asked, allowMissingColumns=True) \
        .repartition("dim", "shard").sortWithinPartitions("dim", "shard", F.col("block").asc_nulls_first())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = None
        for batch in batches:
            for row in batch.itertuples():
                if row.vectors is not None:
                    shard = _Shard(row)
                elif shard is not None and shard.key == (row.dim, row.shard):
                    yield shard.answer(np.asarray(row.queries), np.stack(row.points).astype(np.float64), count, beam)

    found = meetings.mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one (by id), among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
