"""Deterministic byte automata from regular expressions.

Patterns may use literals, escapes, classes, groups, ``|`` and the repeats ``? * + {n} {n,}``.
A pattern becomes a nondeterministic automaton, the subset construction makes it deterministic,
and states that nothing tells apart are merged. The result is one flat transition array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_DOT = frozenset(range(256)) - {10}


class _Parser:
    """Builds the nondeterministic automaton: per state, its moves by byte set and its free moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        self.text, self.at = pattern, 0
        ends = self._choice()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} in {pattern!r}")
        return ends

    def _peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def _choice(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            a, b = self._sequence()
            self.free[start].append(a)
            self.free[b].append(end)
            if self._peek() != "|":
                return start, end
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        start = end = self.state()
        while self._peek() not in ("", "|", ")"):
            begin = self.at
            a, b = self._atom()
            after = self.at
            least, more = self._repeat()
            done = self.at
            for i in range(max(least, 1) - 1):  # the same atom again for each further required copy
                self.free[end].append(a)
                end, self.at = b, begin
                a, b = self._atom()
            self.at = done if after <= done else after
            self.free[end].append(a)
            if least == 0:
                self.free[a].append(b)
            if more:
                self.free[b].append(a)
            end = b
        return start, end

    def _repeat(self) -> tuple[int, bool]:
        found = {"?": (0, False), "*": (0, True), "+": (1, True)}.get(self._peek())
        if found:
            self.at += 1
            return found
        if self._peek() == "{":
            inner = self.text[self.at + 1:self.text.index("}", self.at)]
            self.at += len(inner) + 2
            return int(inner.rstrip(",")), inner.endswith(",")
        return 1, False

    def _atom(self) -> tuple[int, int]:
        c = self.text[self.at]
        if c == "(":
            self.at += 1
            ends = self._choice()
            self.at += 1
            # own ends, so that repeats of the group do not leak into its inner loops
            start, end = self.state(), self.state()
            self.free[start].append(ends[0])
            self.free[ends[1]].append(end)
            return start, end
        if c == "[":
            stop = self.text.index("]", self.at + 2)
            body, self.at = self.text[self.at + 1:stop], stop + 1
            chars: set[int] = set()
            i = 0
            while i < len(body):
                if body[i + 1:i + 2] == "-" and i + 2 < len(body):
                    chars |= set(range(ord(body[i]), ord(body[i + 2]) + 1))
                    i += 3
                else:
                    chars.add(ord(body[i]))
                    i += 1
            accepted = frozenset(chars)
        elif c == "\\":
            accepted, self.at = frozenset([ord(self.text[self.at + 1])]), self.at + 2
        else:
            accepted, self.at = _DOT if c == "." else frozenset([ord(c)]), self.at + 1
        start, end = self.state(), self.state()
        self.moves[start].append((accepted, end))
        return start, end


class Automaton:
    """A minimal deterministic automaton for one or several patterns.

    ``classes`` maps bytes to columns (for ``bytes.translate``), and ``table`` holds the next state for
    state + column; states are multiples of the number of columns. State ``start`` is the
    first, ``dead`` (if any) never accepts again. All states from ``accepting`` on accept, and
    ``accepts`` names the patterns for each.

    ``search`` lets a match begin at any byte and reports where a pattern is first complete.
    ``reverse`` reads the patterns backwards. ``fold_case`` makes ASCII letters match either case.
    """

    def __init__(self, patterns: Sequence[str], search: bool = False, reverse: bool = False,
                 fold_case: Sequence[bool] = ()) -> None:
        nfa = _Parser()
        ends = []
        for i, pattern in enumerate(patterns):
            first = len(nfa.moves)
            ends.append(nfa.add(pattern))
            if i < len(fold_case) and fold_case[i]:
                for state in range(first, len(nfa.moves)):
                    nfa.moves[state] = [(s | {b ^ 32 for b in s if chr(b).isalpha() and b < 128}, t)
                                        for s, t in nfa.moves[state]]
        if reverse:
            moves: list[list] = [[] for _ in nfa.moves]
            free: list[list[int]] = [[] for _ in nfa.moves]
            for s in range(len(nfa.moves)):
                for chars, t in nfa.moves[s]:
                    moves[t].append((chars, s))
                for t in nfa.free[s]:
                    free[t].append(s)
            nfa.moves, nfa.free, ends = moves, free, [(b, a) for a, b in ends]
        finals = {b: i for i, (_, b) in enumerate(ends)}
        sets = {chars for moves in nfa.moves for chars, _ in moves}
        signature = [tuple(b in s for s in sets) for b in range(256)]
        columns = {sig: i for i, sig in enumerate(dict.fromkeys(signature))}
        sample = {columns[signature[b]]: b for b in range(256)}
        self.classes = bytes(columns[signature[b]] for b in range(256))
        self.width = len(columns)

        def closed(states: set[int]) -> frozenset[int]:
            todo, seen = list(states), set(states)
            while todo:
                for t in nfa.free[todo.pop()]:
                    if t not in seen:
                        seen.add(t)
                        todo.append(t)
            return frozenset(seen)

        start = closed({a for a, _ in ends})
        names, rows, queue = {start: 0}, [], [start]
        for subset in queue:
            row = []
            grow = [m for s in subset for m in nfa.moves[s]]
            for c in range(self.width):
                to = {t for chars, t in grow if sample[c] in chars}
                target = closed(to) | start if search else closed(to)
                if target not in names:
                    names[target] = len(names)
                    queue.append(target)
                row.append(names[target])
            rows.append(row)
        accepts = [tuple(sorted(finals[s] for s in subset if s in finals)) for subset in queue]
        self._minimise(np.array(rows), accepts)

    def _minimise(self, rows: np.ndarray, accepts: list[tuple[int, ...]]) -> None:
        kinds = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
        label = np.array([kinds[a] for a in accepts])
        while True:
            _, new = np.unique(np.column_stack([label, label[rows]]), axis=0, return_inverse=True)
            new = new.ravel()
            if new.max() == label.max():
                break
            label = new
        one_of = {int(k): i for i, k in enumerate(label)}
        order = sorted(one_of, key=lambda k: (bool(accepts[one_of[k]]), k))
        number = {k: i * self.width for i, k in enumerate(order)}
        shared = [number[k] for k in range(len(order))]
        self.table = [shared[int(label[t])] for k in order for t in rows[one_of[k]]]
        self.start = number[int(label[0])]
        self.accepts = {number[k]: accepts[one_of[k]] for k in order if accepts[one_of[k]]}
        self.accepting = min(self.accepts, default=len(self.table))
        self.dead = next((s for s in shared if s < self.accepting
                          and all(t == s for t in self.table[s:s + self.width])), -1)
