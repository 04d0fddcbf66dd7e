"""Splitting text at single blanks, so that the encodings of repeated pieces can be reused.

Byte-level tokenizers split a text by a pattern before they merge bytes:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Between a visible character and a blank there is always a split, and what follows does not
depend on what came before. So " word," has the same tokens wherever it stands, and each
distinct piece needs encoding once. The exception are blanks inside longer white space; texts
with such a place are split by the caller as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Characters of text whose pieces are encoded together, and pieces that a worker remembers.
BLOCK_CHARS = 2_000_000
MEMORY_PIECES = 250_000

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

class PairTable:
    """Which two tokens join to which third, as a hash table that looks up whole arrays at once.

    Tokens are numbers from 0 to below 2**31.
    """

    def __init__(self, joins: list[tuple[int, int, int]]):
        left, right, joined = np.array(joins, np.int64).reshape(-1, 3).T
        self._bits = max(4, (8 * len(joins)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._joined = np.full(1 << self._bits, -1, np.int64)
        keys = left << 32 | right
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self._keys[slot[todo]] == -1]
            self._keys[slot[free]] = keys[free]
            todo = todo[self._keys[slot[todo]] != keys[todo]]
            slot[todo] = (slot[todo] + 1) % len(self._keys)
        self._joined[slot] = joined

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.int64(-7046029254386353131) >> np.int64(64 - self._bits)) & ((1 << self._bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined token of each pair, or -1 where there is none; tokens below 0 join with nothing."""
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        slot = self._slot(keys)
        held = self._keys[slot]
        out = np.where(held == keys, self._joined[slot], -1)
        missed = np.nonzero((held != keys) & (held != -1) & (keys != -1))
        if len(missed[0]):
            wanted, at = keys[missed], slot[missed]
            found, todo = np.full(len(at), -1, np.int64), np.arange(len(at))
            while len(todo):
                at[todo] = (at[todo] + 1) % len(self._keys)
                held = self._keys[at[todo]]
                hit = held == wanted[todo]
                found[todo[hit]] = self._joined[at[todo[hit]]]
                todo = todo[~hit & (held != -1)]
            out[missed] = found
        return np.where(keys == -1, -1, out)


# A blank after white space that is followed by more white space or the end.
_INSIDE_SPACE = re.compile(r" (?<=\s )(?=\s|\Z)")

def text_blocks(batch: pa.RecordBatch, chars: int = BLOCK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive rows of a batch with about ``chars`` characters of text, and their texts ("" for NULL).

    What is made of a block can be handed on before the next one, so long texts don't add up.
    """
    start, size, texts = 0, 0, []
    for row, text in enumerate(batch["text"], 1):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= chars or row == batch.num_rows:
            yield batch.slice(start, row - start), texts
            start, size, texts = row, 0, []


class WordMemory:
    """Encodings of the words of the last texts: up to ``limit`` in ``recent``, and those from before.

    A word that comes again moves to ``recent``. When that is full, it replaces the older words.
    """

    def __init__(self, limit: int = MEMORY_PIECES):
        self._limit, self.recent, self._older = limit, {}, {}

    def missing(self, words: set[str]) -> list[str]:
        """The words without an encoding; all others are in ``recent`` afterwards."""
        if len(self.recent) > self._limit:
            self._older, self.recent = self.recent, {}
        absent = words - self.recent.keys()
        again = absent & self._older.keys()
        self.recent.update([(w, self._older[w]) for w in again])
        return list(absent - again)


class PieceMemory:
    """Encodings of pieces, filled block by block by ``encode_pieces``.

    ``encode_pieces`` maps a list of distinct pieces (with their leading blank) to the bytes of
    their ids; ``encode_whole`` does the same for one text of any form. The memory stays bounded on
    any corpus.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], encode_whole: Callable[[str], bytes]):
        self._encode_pieces, self._encode_whole = encode_pieces, encode_whole
        self._memory = WordMemory()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; none for None."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[str]) -> Iterator[bytes]:
        # a leading blank makes the first piece like all others; its own encoding is done apart
        split = [None if _INSIDE_SPACE.search(t) or t[:1].isspace() else t.split(" ") for t in block]
        new = self._memory.missing(set().union(*[pieces[1:] for pieces in split if pieces]))
        known = self._memory.recent
        firsts = {pieces[0] for pieces in split if pieces}
        known.update(zip(new, self._encode_pieces([" " + p for p in new])))
        first = dict(zip(firsts, self._encode_pieces(list(firsts))))
        for text, pieces in zip(block, split):
            if pieces is None:
                yield self._encode_whole(text)
            else:
                yield first[pieces[0]] + b"".join(map(known.__getitem__, pieces[1:]))
