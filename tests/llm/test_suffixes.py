"""Repeated passages against a window-by-window search, and suffix arrays against sorting."""

import random

import numpy as np
import pytest

from chatlake.llm import suffixes
from chatlake.llm.suffixes import remove_repeats, suffix_array


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(600):
        text = [rng.randrange(1, rng.choice([2, 3, 9])) for _ in range(rng.randrange(0, 40))] if _ % 9 else [1] * (_ % 31)
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("busy", [suffixes.BUSY, 1, 12])
def test_removal_equals_window_search(spark, monkeypatch, busy):
    monkeypatch.setattr(suffixes, "BUSY", busy)
    monkeypatch.setattr(suffixes, "TASK_BYTES", 3000)
    rng = random.Random(2)
    passage = ["".join(rng.choices("abcdé ", k=rng.choice([99, 100, 101, 260, 700]))) for _ in range(8)]
    texts = {i: "".join(rng.choice([rng.choice(passage), "".join(rng.choices("xyz ", k=30))]) for _ in range(rng.randrange(7)))
             for i in range(60)}
    texts.update({60: "a" * 350, 61: "a" * 150, 62: None, 63: "", 64: texts[5], 65: "ab" * 200})
    seen, want = set(), {}
    for doc, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[doc] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    docs = spark.createDataFrame(list(texts.items()) + [(None, texts[5])], "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got.pop(None)[1] == 0
    assert got == want
    assert remove_repeats(docs.limit(0)).count() == 0
