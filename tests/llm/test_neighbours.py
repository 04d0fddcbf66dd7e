"""Nearest neighbours against brute force: exact scores and order, and recall."""

import math
import re

import numpy as np

from chatlake.llm import neighbours
from chatlake.llm.hnsw import HnswGraph


def test_graph_recall_on_clusters():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 32)) * 3
    vectors = (centres[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 32)) * 0.5).astype(np.float32)
    graph = HnswGraph.build(vectors)
    found = graph.search(vectors[:200], 10)
    exact = ((vectors[:200, None] - vectors[None]) ** 2).sum(2).argsort(1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found.tolist(), exact.tolist())]) > 0.95


def test_answers_with_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 150)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8)]) for i in range(600)]
    rows += [(1000 + i, rows[7][1]) for i in range(100)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [math.nan] * 8), (2003, [1.0, None] * 4), (None, [1.0] * 8), (2004, [math.inf] * 8), (2005, [])]
    vectors = spark.createDataFrame(rows + odd + rows[:3] + [(3000, [1.0, 2.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0 or vec_id = 7")).collect()
    answers = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        answers.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(answers[r.query_id])
    table = dict(rows)
    hits = total = 0
    for q, near in answers.items():
        exact = sorted((math.dist(table[q], v), i) for i, v in table.items() if i != q)[:10]
        hits += len({i for _, i in near} & {i for _, i in exact})
        total += 10
        assert near == sorted(near) and all(abs(s - math.dist(table[q], table[i])) < 1e-9 for s, i in near)
    assert set(answers) == {i for i in table if i % 20 == 0 or i == 7} and hits >= 0.97 * total
    assert [i for _, i in answers[7]] == list(range(1000, 1010))
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_each_shard_travels_once_to_its_queries(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<float>")
    plan = neighbours.nearest_neighbours(vectors, vectors)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert re.search(r"RepartitionByExpression \[dim#\d+, shard#\d+\]", plan)
