"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from chatlake.llm.lexical import Trie, rank_documents

DOCS, ITEMS = "doc_id long, text string, score long", "item_id long, text string, rank int"


def terms(text):
    small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def plain_ranks(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, t in items:
        if i is not None:
            asked.setdefault(i, set()).update(terms(t))
    out = []
    for item, own in asked.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(1, n_terms)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in own)
            if s > 0 and doc is not None:
                scores.append((-s, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def made_up_words(rng, n, common=0.02):
    return " ".join(f"w{int(rng.expovariate(common))}" for _ in range(n))


@pytest.mark.parametrize(("top", "at_once"), [(5, 1000), (50, 4)])
def test_ranks_equal_scoring_everything(spark, top, at_once):
    rng = random.Random(8)
    docs = [(i, made_up_words(rng, rng.randrange(60))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(300)]  # copies, so ties
    docs += [(3, docs[3][1]), (5000, None), (5001, ""), (None, "w1 w2 w3"), (5002, "W1 É漢 ½, w1_W1"), (5003, made_up_words(rng, 50_000))]
    items = [(i, made_up_words(rng, 20)) for i in range(8)] + [(8, None), (9, "É漢 nowhere"), (9, "w1"), (None, "w2"), (10, docs[7][1])]
    got = rank_documents(spark.createDataFrame([(i, t, 0) for i, t in docs], DOCS),
                         spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS), top, at_once)
    assert sorted(map(tuple, got.collect())) == sorted((i, r, d, s) for i, r, d, s in plain_ranks(docs, items, top))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def test_branches_share_paths_and_bound_their_documents():
    rng = np.random.default_rng(1)
    vectors = [np.flatnonzero(rng.random(40) < 1 / (1 + np.arange(40) / 4)) for _ in range(3000)]
    vectors = [v if len(v) else np.array([0]) for v in vectors]
    starts = np.cumsum([0, *map(len, vectors)])
    found = np.concatenate(vectors)
    trie = Trie(np.arange(3000), rng.integers(50, 200, 3000), starts, found, rng.integers(1, 9, len(found)), 40)
    assert trie.ranges[0] == (0, 3000)
    for (lo, hi), below in zip(trie.ranges, trie.below):
        if below:
            assert [trie.ranges[below[0]][0], trie.ranges[below[-1]][1]] == [lo, hi]
            assert all(trie.ranges[a][1] == trie.ranges[b][0] for a, b in zip(below, below[1:]))
    assert sum(not b for b in trie.below) > 20
    scores, _ = trie.search(np.array([30, 35]), np.array([900, 1000]), (np.zeros(0, int), np.zeros(0, int)), 5)
    assert len(scores) == 5 and (np.diff(scores) <= 0).all()
