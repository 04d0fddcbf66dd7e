"""The mix against targets computed source by source, and its rounding."""

import random

from chatlake.llm import mixing


def shares(sizes, weights=(3, 1, 2), share=1.5, cap=2.0):
    """Share by weight, cut at the cap and share the excess again until nothing is above."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, share * sum(sizes.values())
    while True:
        rest = total - sum(full.values())
        open_ = [s for s in names if s not in full]
        now = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if now[s] > cap * sizes[s]]
        if not above:
            return {**full, **now}
        full.update({s: cap * sizes[s] for s in above})


def test_mix_meets_targets_and_reruns_agree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 40)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 40])) if i % 50 else None,
             rng.choice(["big"] * 6 + ["a", "é", "Z", "b", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    assert len(got) == len(rows)
    for source, target in shares(sizes).items():
        mine = [r for r in got if r.source == source]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sizes[source] for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - target) <= 40
        assert {r.copies for r in mine if r.size} <= {int(target / sizes[source] + 1e-9), int(target / sizes[source] + 1e-9) + 1}


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).count() == 0
    out = mixing.mix_sources(spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.size) for r in out) == [(0, 0), (1, 4)]
