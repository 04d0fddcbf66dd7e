"""Language prediction on held-out texts of made-up languages, and scores against a plain version of the backoff."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatlake.llm.language import BACKOFF, FLOOR, fit_languages, identify_language

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "yb": ["sch", "er", "ung", "ein"], "zc": ["ção", "nha", "os", "da"]}


def made_up_text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))).capitalize() + rng.choice(["", ","]) for _ in range(n))


def test_held_out_accuracy_and_texts_without_letters(spark):
    rng = random.Random(9)
    train = [(i, made_up_text(rng, lang, 50), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    model = fit_languages(spark.createDataFrame([*train, (500, None, "xa"), (501, "ka", None)], SCHEMA))
    assert model.languages == sorted(SYLLABLES)
    rows = [(i, made_up_text(rng, lang, 8), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900 + i, t, "und") for i, t in enumerate([None, "", " \n", "123 #!", "__", "½", "² ①"])]
    got = spark.createDataFrame(rows, SCHEMA).select("doc_id", "lang", identify_language(spark, F.col("text"), model).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in got) >= 0.98 * len(rows)
    assert all(r.p.lang == "und" and r.p.score == 0 for r in got if r.doc_id >= 900)
    assert all(0 <= r.p.score <= 1 for r in got)


def plain_scores(train, text):
    """Posterior per language, word by word, straight from the definition."""
    words = lambda t: re.findall(r"[^\W\d_]+", t.lower())
    cut = lambda w, n: [w] if n == 0 else [g for i in range(len(w) + 3 - n) if (g := f" {w} "[i:i + n]) != " "]
    counts = {(lang, n): Counter() for _, _, lang in train for n in range(5)}
    for _, t, lang in train:
        for w in words(t):
            for n in range(5):
                counts[lang, n].update(cut(w, n))
    langs = sorted({lang for lang, _ in counts})
    total = dict.fromkeys(langs, 0.0)
    for w in words(text):
        for step, n in enumerate([0, 4, 3, 2, 1]):
            known = [g for g in cut(w, n) if any(g in counts[lang, n] for lang in langs)]
            if known:
                for lang in langs:
                    c = counts[lang, n]
                    total[lang] += sum(math.log1p(c[g] / c.total() / FLOOR) for g in known) * BACKOFF ** step / max(1, n)
                break
    top = max(total.values())
    return {lang: math.exp(s - top) / sum(math.exp(x - top) for x in total.values()) for lang, s in total.items()}


def test_scores_equal_the_plain_backoff(spark):
    rng = random.Random(3)
    mixed = {lang: SYLLABLES[lang] + ["an", "en"] for lang in SYLLABLES}
    text = lambda lang, n: " ".join("".join(rng.choices(mixed[lang], k=rng.randrange(1, 4))) for _ in range(n))
    train = [(i, text(lang, 30), lang) for i, lang in enumerate(list(SYLLABLES) * 5)]
    model = fit_languages(spark.createDataFrame(train, SCHEMA))
    texts = [text(lang, rng.randrange(1, 4)) for lang in list(SYLLABLES) * 30] + ["an", "q", "x7k", "enenenen"]
    for t, (lang, score) in zip(texts, model.predict(texts), strict=True):
        want = plain_scores(train, t)
        assert score == pytest.approx(max(want.values()))
        assert want[lang] == pytest.approx(score)


def test_letters_without_blanks_are_learned_at_any_number_of_documents(spark):
    # random Han letters: hardly any run of them comes twice
    rng = random.Random(5)
    han = lambda n: "，".join("".join(chr(0x4E00 + min(int(rng.expovariate(0.01)), 2000)) for _ in range(12)) for _ in range(n))
    for docs in (90, 150):
        rows = [(i, han(20), "zh") for i in range(docs)] + [(1000 + i, made_up_text(rng, "xa", 50), "xa") for i in range(docs)]
        model = fit_languages(spark.createDataFrame(rows, SCHEMA))
        assert [lang for lang, _ in model.predict([han(5), "ka toto", han(300_000)])] == ["zh", "xa", "zh"]


def test_nothing_to_learn_from(spark):
    model = fit_languages(spark.createDataFrame([], SCHEMA))
    assert list(model.predict(["some text", None])) == [("und", 0.0)] * 2


def test_rare_languages_are_learned_beside_a_large_one(spark):
    rows = [(i, f"common words again and again {i}", "xa") for i in range(3000)]
    rows += [(5000 + i, "seldom heard, seldom read", "yb") for i in range(3)] + [(6000, "einmalig", "zc")]
    model = fit_languages(spark.createDataFrame(rows, SCHEMA), train_docs=30)
    assert model.languages == ["xa", "yb", "zc"]
    assert [lang for lang, _ in model.predict(["common words", "seldom heard", "einmalig"])] == ["xa", "yb", "zc"]
