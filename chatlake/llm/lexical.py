"""Ranked search for the terms of many items in a corpus, exact to the last document.

Only terms that an item asks for matter, so each document shrinks to a vector of those terms and
their counts. A task lays its vectors, terms in order of frequency, into a trie: documents that begin
with the same common terms share a path. Each branch knows the largest count of every term and the
smallest length factor below it, so no document of it can score more than a document with those would.
For every item the trie is searched depth first, best branch first, and a branch that can't
beat the documents found so far is left out.

A term that ``df`` of ``N`` documents hold weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document
scores ``weight * (10^9 tf div (1000 tf + 20 m))`` for each distinct term of the item, where
``m = 50 + 50 n N div L`` grows with its length ``n`` against the mean ``L / N``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.session import new_output_dir

# ASCII digits and letters and everything beyond ASCII, as UTF-8 bytes.
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

TOP = 50
# Items that are searched for in one pass over the corpus.
ITEMS_AT_ONCE = 1000
# A trie holds so many documents or term counts; a branch of a few documents isn't divided further.
TRIE_DOCS = 20_000
TRIE_COUNTS = 1_500_000
BRANCH_DOCS = 64
# Cells of the table of largest counts (branches x terms).
TABLE_CELLS = 8_000_000


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A-Z in small letters."""
    return _TERM.findall((text or "").encode().lower())


@dataclass
class Query:
    """The items of one pass: ``terms[i]`` and ``weights[i]`` belong to ``items[i]``.

    Terms are numbered by frequency, the most frequent first; ``rank`` gives that number for each
    number in the vectors.
    """

    items: list[int]
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    rank: np.ndarray


class Trie:
    """Documents as term vectors in a prefix tree with flat arrays.

    ``docs`` numbers the documents; document ``i`` has ``counts[starts[i]:starts[i + 1]]`` of the
    terms at the same places. ``factors`` are the documents' length factors.
    """

    def __init__(self, docs: np.ndarray, factors: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int):
        sizes = np.diff(starts)
        owner = np.repeat(np.arange(len(docs)), sizes)
        by_term = np.lexsort((terms, owner))
        terms, counts = terms[by_term], counts[by_term]
        raw = terms.astype(">u4").tobytes()
        ends = (starts * 4).tolist()
        order = sorted(range(len(docs)), key=[raw[a:b] for a, b in zip(ends, ends[1:])].__getitem__)
        # lay documents and their terms out in the order of the trie's paths
        order = np.array(order, np.int64)
        self.docs, sizes = docs[order], sizes[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts[order] - self.starts[:-1], sizes) + np.arange(self.starts[-1])
        self.terms, counts, factors = terms[at], counts[at], factors[order]
        self.gains = 10 ** 9 * counts // (1000 * counts + 20 * np.repeat(factors, sizes))

        least = max(BRANCH_DOCS, 4 * len(docs) * size // TABLE_CELLS)
        self.ranges: list[tuple[int, int]] = []
        self.below: list[list[int]] = []
        self._grow(0, len(docs), least)
        self.most = np.zeros((len(self.ranges), size), np.int64 if counts.max(initial=0) >= 1 << 31 else np.int32)
        self.shortest = np.empty(len(self.ranges), np.int64)
        for branch in range(len(self.ranges) - 1, -1, -1):
            lo, hi = self.ranges[branch]
            self.shortest[branch] = factors[lo:hi].min()
            if self.below[branch]:
                for child in self.below[branch]:
                    np.maximum(self.most[branch], self.most[child], out=self.most[branch])
            else:
                a, b = self.starts[lo], self.starts[hi]
                np.maximum.at(self.most[branch], self.terms[a:b], counts[a:b])

    def _grow(self, lo: int, hi: int, least: int) -> None:
        """Add the branch of documents ``lo`` to ``hi`` and all branches below it; a parent stands before its children."""
        self.ranges.append((lo, hi))
        self.below.append([])
        todo = [(0, lo, hi, 0)]
        while todo:
            branch, lo, hi, depth = todo.pop()
            cuts = []
            while hi - lo > least and not len(cuts):
                at = self.starts[lo:hi] + depth
                inside = at < self.starts[lo + 1:hi + 1]
                if not inside.any():
                    break
                term = np.where(inside, self.terms[np.minimum(at, len(self.terms) - 1)], -1)
                cuts = np.flatnonzero(np.diff(term)) + lo + 1
                depth += 1
            if not len(cuts):
                continue
            # neighbouring paths with few documents make one branch
            edges, start = [], lo
            for end in [*cuts.tolist(), hi]:
                if edges and end - edges[-1][0] <= least:
                    edges[-1] = (edges[-1][0], end, False)
                else:
                    edges.append((start, end, end - start > least))
                start = end
            for a, b, divide in edges:
                self.below[branch].append(len(self.ranges))
                if divide:
                    todo.append((len(self.ranges), a, b, depth))
                self.ranges.append((a, b))
                self.below.append([])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and documents, best first) with the better ones of this trie taken in."""
        most = self.most[:, terms].astype(np.int64)
        bounds = (weights * (10 ** 9 * most // (1000 * most + 20 * self.shortest[:, None]))).sum(1).tolist()
        weight = np.zeros(self.most.shape[1], np.int64)
        weight[terms] = weights
        todo = [0]
        while todo:
            branch = todo.pop()
            # documents of equal score may still come first by their number
            if bounds[branch] < (best[0][top - 1] if len(best[0]) == top else 1):
                continue
            if self.below[branch]:
                todo += sorted(self.below[branch], key=bounds.__getitem__)
                continue
            lo, hi = self.ranges[branch]
            a, b = self.starts[lo], self.starts[hi]
            scores = np.add.reduceat(weight[self.terms[a:b]] * self.gains[a:b], self.starts[lo:hi] - a)
            good = scores >= (best[0][top - 1] if len(best[0]) == top else 1)
            if good.any():
                scores, docs = np.append(best[0], scores[good]), np.append(best[1], self.docs[lo:hi][good])
                order = np.lexsort((docs, -scores))[:top]
                best = scores[order], docs[order]
        return best


def term_vectors(text: Column, known: dict[bytes, int], spark: SparkSession) -> Column:
    """``struct<n: long, terms: array<int>, counts: array<long>>``: all terms of a text, and those in ``known`` with their counts."""
    shared = spark.sparkContext.broadcast(known)

    @F.arrow_udf("n long, terms array<int>, counts array<long>")
    def vectors(texts: pa.Array) -> pa.Array:
        number = shared.value
        sizes, ends, terms, counts = [], [0], [], []
        for text in texts:
            found = Counter(terms_of(text.as_py()))
            sizes.append(found.total())
            own = found.keys() & number.keys()
            terms.extend(map(number.__getitem__, own))
            counts.extend(map(found.__getitem__, own))
            ends.append(len(terms))
        ends = pa.array(ends, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["n", "terms", "counts"])

    return vectors(text)


def _tries(batches: Iterable[pa.RecordBatch], rank: np.ndarray) -> Iterator[Trie]:
    """Tries of the documents in ``doc_id, factor, terms, counts``, each of a bounded size."""
    held: list[pa.RecordBatch] = []

    def trie() -> Trie:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
        starts = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]).astype(np.int64)
        return Trie(table["doc_id"].to_numpy(), table["factor"].to_numpy(), starts,
                    rank[terms.flatten().to_numpy()], counts.flatten().to_numpy(), len(rank))

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TRIE_DOCS or sum(len(b["terms"].flatten()) for b in held) >= TRIE_COUNTS:
            yield trie()
            held = []
    if sum(b.num_rows for b in held):
        yield trie()


def _search_pass(docs: DataFrame, items: list, top: int, out: str) -> DataFrame:
    """``item_id, doc_id, score``: for each of ``items`` (id and distinct terms) the best documents of every task."""
    spark = docs.sparkSession
    known = {t: i for i, t in enumerate(sorted({t for _, terms in items for t in terms}))}
    docs.select("doc_id", term_vectors(F.col("text"), known, spark).alias("v")).select("doc_id", "v.*").write.parquet(out)
    vectors = spark.read.parquet(out)
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(known), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        held[r.term] = r.n
    rank = np.empty(len(known), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(known))
    weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    asked = [np.array([known[t] for t in terms], np.int64) for _, terms in items]
    query = spark.sparkContext.broadcast(Query([i for i, _ in items], [rank[t] for t in asked], [weight[t] for t in asked], rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = query.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.items)
        for trie in _tries(batches, asked.rank):
            best = [trie.search(t, w, b, top) for t, w, b in zip(asked.terms, asked.weights, best)]
        for item, (scores, found) in zip(asked.items, best):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int64()), pa.array(found), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])

    factor = F.lit(50).cast("long") + F.expr(f"(50 * n * {total.docs}L) div {max(1, total.terms)}L")
    return vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()) \
        .select(F.col("doc_id").cast("long").alias("doc_id"), factor.alias("factor"), "terms", "counts") \
        .mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item its ``top`` best documents with a score above 0.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Equal scores rank by ``doc_id``.
    Rows of ``items`` with one id are one item with all their terms; rows without an id are left out,
    and an item without a term finds nothing. Documents without an id count in the statistics, but
    can't be found; of repeated rows, each has a rank of its own. The items are taken to the driver
    ``items_at_once`` at a time, and each such part costs one pass over the texts.
    """
    spark = docs.sparkSession
    out = new_output_dir(spark, "lexical_search")
    items = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = -(-items.select("item_id").distinct().count() // items_at_once) or 1
    found = None
    for part in range(parts):
        terms: dict[int, set[bytes]] = {}
        for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toLocalIterator():
            terms.setdefault(r.item_id, set()).update(terms_of(r.text))
        some = _search_pass(docs, [(i, sorted(t)) for i, t in sorted(terms.items()) if t], top, f"{out}/{part}")
        found = some if found is None else found.unionByName(some)
    best_first = [F.col("score").desc(), F.col("doc_id")]
    # first among a share of the documents, so that no task gets an item's results of all tasks
    share = Window.partitionBy("item_id", F.pmod("doc_id", F.lit(64))).orderBy(*best_first)
    found = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best_first))) \
        .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item, best first."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
