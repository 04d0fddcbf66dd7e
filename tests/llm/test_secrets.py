"""The combined automaton against Python's regular expressions. All secrets here are made up for the test."""

import random
import re

from chatlake.llm.secrets import RULES, Scanner, find_secrets
from pyspark.sql import functions as F

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)


def one_by_one(text):
    data, out = text.encode(), []
    at = lambda i: len(data[:i].decode())
    out += [(at(m.start()), at(m.end()), 0) for m in ASSIGN.finditer(data) if len(m[2]) >= 12]
    out += [(at(m.start()), at(m.end()), 1) for m in re.finditer(rb"AKIA[A-Z0-9]+", data) if len(m[0]) >= 18]
    out += [(at(m.start()), at(m.end()), 2) for m in re.finditer(rb"[0-9a-f]+", data) if len(m[0]) >= 16]
    return sorted(out, key=lambda s: (s[0], s[2]))


def test_spans_equal_regular_expressions():
    rng = random.Random(8)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "=", ":", " ", "  ", '"', "'", "AKIA", "AKIAAKIA",
             "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "x", "é", "ſecret", "\n", ".", "-", "zzzzzzzzzzzz", "passwd:"]
    scanner = Scanner(RULES)
    hits = 0
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randrange(0, 14)))
        want = one_by_one(text)
        assert [s for s in scanner.spans(text) if s[2] < 3] == want, text
        hits += len(want)
    assert hits > 1000
    assert [RULES[r].kind for _, _, r in scanner.spans("é ghp_" + "Ab1" * 12 + " -----BEGIN RSA PRIVATE KEY-----")] \
        == ["github", "private_key"]
    assert len(scanner.search.table) // scanner.search.width < 2000


def test_nulls_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "token=abcdefabcdefabcdef"), (3, "token=abcdefabcdefabcdef")], "doc_id long, text string")
    got = sorted((r.doc_id, [tuple(s) for s in r.s]) for r in docs.select("doc_id", find_secrets(F.col("text")).alias("s")).collect())
    hit = [(0, 24, "assign"), (6, 24, "hex")]
    assert got == [(1, []), (2, []), (3, hit), (3, hit)]
