"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(60))


def test_quality_rules_keep_rows_as_they_are(spark):
    good = [(i, made_up_text(i), "en", "web", i) for i in range(40)] + [(None, made_up_text(50), None, None, None)]
    bad = [(90, "few words", "en", "web", 9), (91, "again and again we say " * 30, "en", "web", 9), (92, None, "en", None, 0)]
    got = corpus_pipeline.quality_rules(spark, spark.createDataFrame([*good, *bad, good[0]], SCHEMA), "")
    assert got.columns == corpus_pipeline.COLUMNS
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [*good, good[0]]))


def test_line_dedup_leaves_a_shared_line_once(spark):
    line = "All rights reserved by nobody in particular."
    docs = [(i, f"{made_up_text(i)}\n{line}", "en", f"site{i}", 0) for i in range(30)]
    got = {r.doc_id: r for r in corpus_pipeline.line_dedup(spark, spark.createDataFrame(docs, SCHEMA), "").collect()}
    assert [i for i in got if line in got[i].text] == [0]
    assert all(got[i].text == made_up_text(i) and got[i].n_chars == len(got[i].text) for i in range(1, 30))


def test_source_mix_repeats_whole_rows_towards_the_targets(spark):
    docs = [(i, made_up_text(i), "en", "ab"[i % 2], i) for i in range(400)]
    got = corpus_pipeline.source_mix(spark, spark.createDataFrame(docs, SCHEMA), "").collect()
    taken = {s: sum(r.source == s for r in got) for s in "ab"}
    # 1.5 times all rows, shared 3 to 1; no source gives more than twice its rows
    assert abs(taken["a"] - 400) <= 2 and abs(taken["b"] - 200) <= 2
    assert set(map(tuple, got)) <= set(docs)


def test_all_stages_over_a_folder(spark, data_root):
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert got.columns == ["doc_id", "n_tokens", "token_ids", "decoded"]
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in got.collect()) and got.count() > 100


def test_near_dedup_keeps_rows_without_id_and_each_text_of_an_id(spark):
    a, b, c, d = map(made_up_text, range(4))
    # 5 has two texts: one repeats the text of 3, the other comes again under 7
    rows = [(None, a), (None, a), (None, b), (None, None), (3, c), (5, c), (5, d), (5, d), (7, d), (8, a), (9, b), (9, b)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    got = corpus_pipeline.near_dedup(spark, docs, "").collect()
    want = [(None, a), (None, a), (None, b), (None, None), (3, c), (5, d), (8, a), (9, b)]
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(i), str(t)) for i, t in want)


def test_encoded_documents_decode_to_their_text(spark):
    texts = {1: "plain words", 2: "ünïcödé 漢字 🙂", 3: ""}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], SCHEMA)
    got = corpus_pipeline.byte_pair_encoding(spark, docs, "").collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == texts
