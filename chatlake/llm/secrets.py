"""Secret scans: all rules in one pass over the bytes of a text.

The rules' patterns are compiled into one minimal deterministic automaton that follows all of
them at once (``chatlake.llm.automaton``). Where it reports that a rule is complete, the rule's own
automata find the span: read backwards for the leftmost start, then forwards for the longest end.
Per rule, matches are leftmost and do not overlap; too short ones are dropped but still use up
their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``trigger`` is the shortest beginning of ``pattern`` worth a closer look.

    ``min_length`` applies to the whole match or, with ``tail`` set, to the characters of that set at its end.
    """

    kind: str
    pattern: str
    trigger: str
    min_length: int
    tail: str = ""
    any_case: bool = False


_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
RULES = (
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]+", _ASSIGN + "[A-Za-z0-9+/_.=-]", 12, "[A-Za-z0-9+/_.=-]+", True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]", 18),
    Rule("hex", "[0-9a-f]{16,}", "[0-9a-f]{16}", 16),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]", 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]", 20),
    Rule("google", "AIza[A-Za-z0-9_-]+", "AIza[A-Za-z0-9_-]", 39),
    Rule("private_key", "-----BEGIN (RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----",
         "-----BEGIN (RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----", 1),
)


class Scanner:
    """The automata of a set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.search = Automaton([r.trigger for r in rules], search=True, fold_case=[r.any_case for r in rules])
        self.back = [Automaton([r.trigger], reverse=True, fold_case=[r.any_case]) for r in rules]
        self.forth = [Automaton([r.pattern], fold_case=[r.any_case]) for r in rules]
        # the value follows the last separator, which no value holds before its first character
        self.heads = [re.compile((r.pattern[:-len(r.tail)]).encode(), re.I if r.any_case else 0) if r.tail else None
                      for r in rules]

    def _ends(self, data: bytes) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Every position after which some rules' triggers are complete, with the rules."""
        table, accepting, accepts = self.search.table, self.search.accepting, self.search.accepts
        state = self.search.start
        for i, c in enumerate(data.translate(self.search.classes), 1):
            state = table[state + c]
            if state >= accepting:
                yield i, accepts[state]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, end, rule number)`` of all secrets in ``text`` in code points, in this order."""
        data = text.encode()
        free = [0] * len(self.rules)  # where each rule may match next
        found = []
        for end, rules in self._ends(data):
            for r in rules:
                if end <= free[r]:
                    continue
                start = self._start(data, self.back[r], end, free[r])
                if start < 0:
                    continue
                stop = self._stop(data, self.forth[r], start)
                if stop < 0:
                    continue
                free[r] = stop
                head = self.heads[r]
                value = start if head is None else head.match(data, start, stop).end()
                if stop - value >= self.rules[r].min_length:
                    found.append((start, stop, r))
        if len(text) != len(data):
            found = [(len(data[:a].decode()), len(data[:b].decode()), r) for a, b, r in found]
        return sorted(found, key=lambda s: (s[0], s[2], s[1]))

    @staticmethod
    def _start(data: bytes, back: Automaton, end: int, first: int) -> int:
        """The smallest start from ``first`` on of a trigger that ends at ``end``; -1 if none."""
        state, found = back.start, -1
        for i in range(end - 1, first - 1, -1):
            state = back.table[state + back.classes[data[i]]]
            if state >= back.accepting:
                found = i
            elif state == back.dead:
                break
        return found

    @staticmethod
    def _stop(data: bytes, forth: Automaton, start: int) -> int:
        """The end of the longest match that starts at ``start``; -1 if none."""
        state, found = forth.start, -1
        for i in range(start, len(data)):
            state = forth.table[state + forth.classes[data[i]]]
            if state >= forth.accepting:
                found = i + 1
            elif state == forth.dead:
                break
        return found


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``array<struct<start, end, kind>>`` of the secrets in ``text``, by start, then in the order of ``rules``.

    Positions are code points, ``end`` is exclusive. NULL and empty texts have none; texts are
    scanned whole, whatever their length.
    """
    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(texts: pd.Series) -> pd.Series:
        scanner = _scanner(rules)
        return pd.Series([[{"start": a, "end": b, "kind": rules[r].kind} for a, b, r in scanner.spans(t or "")]
                          for t in texts], index=texts.index, dtype=object)

    return scan(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds, a digest of those, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("found"))
    basic = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
