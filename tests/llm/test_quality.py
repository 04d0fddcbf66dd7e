"""Text statistics and histogram distances against plain Python."""

import math
import random
import re

from chatlake.llm.quality import assess_quality, text_features

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    inside = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_statistics_equal_plain_python(spark):
    rng = random.Random(4)
    vocab = ["the", "of", "Été", "ab#", "x|y", " ", "zz9", "a\x1cb", "🙂"]
    texts = [None, "", " \n\t", "a\n\na\nb\n a", "one two three four five"]
    for n in (3, 5, 6, 30, 200, 3000):
        texts += ["".join(rng.choice(vocab) + rng.choice([" ", " ", "\n", "\t ", "\x0b", "\r\n"]) for _ in range(n)) for _ in range(5)]
    line = "so it goes on and on here\n"
    texts += [line * 3, "Own words come first of all. " + line * 2]
    rows = [(i, t, "en" if i % 3 else None, True) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Kept boolean")
    for r in assess_quality(docs).collect():
        want = statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert assess_quality(docs.limit(0)).count() == 0


def test_symbol_litter_is_rejected_and_prose_is_kept(spark):
    rng = random.Random(6)
    own = ["".join(rng.choices("aeinorst", k=rng.randrange(3, 9))) for _ in range(3000)]
    prose = [" ".join(rng.choice(["the", "of", "and", *rng.sample(own, 4)]) for _ in range(120)) + "." for _ in range(60)]
    litter = [" ".join(w + "%%%" for w in p.split()) for p in prose[:2]]
    docs = spark.createDataFrame([(i, t, None if i == 5 else "en") for i, t in enumerate(prose + litter)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in assess_quality(docs).collect()}
    assert all(got[i].kept and not math.isnan(got[i].char_distance) for i in range(60))
    assert not got[60].kept and not got[61].kept


def test_characters_beyond_ascii_count_once(spark):
    rng = random.Random(8)
    # made-up text of three-byte characters and emoji
    texts = [" ".join("".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(20)) + "🙂" for _ in range(15)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "zh") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert all(r.kept and r.char_distance < 0.01 for r in assess_quality(docs).collect())
    for r in text_features(docs).collect():
        assert {e.key: e.n for e in r["_chars"]} == {"space": 14, "beyond_ascii": 315}


def test_a_language_of_litter_alone_is_rejected(spark):
    rng = random.Random(9)
    # made-up litter: every document of the language is digits and symbols
    litter = [" ".join("".join(rng.choices("0123456789#$%&*+=<>", k=6)) for _ in range(80)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(litter)], "doc_id long, text string, lang string")
    assert not any(r.kept for r in assess_quality(docs).collect())


def test_distances_equal_plain_python(spark):
    rng = random.Random(10)
    vocab = ["the", "of", "and", "Été", "house", "river", "Anna,", "12", "walks", "quietly.", "x=1", "über"]
    texts = [" ".join(rng.choices(vocab, [rng.random() for _ in vocab], k=100)) for _ in range(12)]
    classes = {"capital": "[A-Z]", "digit": "[0-9]", "punctuation": r"""[.,;:!?'"()\-]""", "symbol": "=", "space": " ",
               "beyond_ascii": r"[^\x00-\x7F]", "small": "[a-z]"}
    chars = [{k: len(re.findall(p, t)) for k, p in classes.items()} for t in texts]
    words = [{k: (t.split().count(k) if k else sum(w not in ("the", "of", "and") for w in t.split())) for k in ("the", "of", "and", "")}
             for t in texts]

    def distances(hists):
        pool = {k: sum(h[k] for h in hists) for k in hists[0]}
        share = lambda h: [n / sum(h.values()) for n in h.values()]
        entropy = lambda p: -sum(x * math.log2(x) for x in p if x)
        q = share(pool)
        return [math.sqrt(max(0, entropy([(a + b) / 2 for a, b in zip(share(h), q)]) - (entropy(share(h)) + entropy(q)) / 2))
                for h in hists]

    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in assess_quality(docs).collect():
        assert abs(r.char_distance - distances(chars)[r.doc_id]) < 1e-6
        assert abs(r.word_distance - distances(words)[r.doc_id]) < 1e-6
