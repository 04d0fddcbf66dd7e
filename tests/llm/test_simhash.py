"""SimHash groups against fingerprints and links computed one by one."""

import random

import xxhash

from chatlake.llm.simhash import near_duplicates


def one_by_one(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    vocab = [f"w{i}É" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "two words", "Two\twords"]
    for _ in range(12):
        base = [rng.choice(vocab) for _ in range(rng.choice([5, 200, 600]))]
        for _ in range(8):
            copy = list(base)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts)) + [(3, "One"), (None, "one")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    bits = [one_by_one(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(len(texts)):
                if bin(bits[i] ^ bits[j]).count("1") <= 2:
                    group[i] = min(group[i], group[j])
    for r in got:
        if r.doc_id is not None:
            assert (int(r.fingerprint, 16), r.component_id) == (bits[r.doc_id], group[r.doc_id])
    assert len(set(group)) < len(texts) - 10


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
