"""SentencePiece encoding and decoding that knows where in the text every piece comes from.

A text is normalised first: at each place the longest entry of the model's compiled character map
that fits is replaced, blanks become a visible mark, and a mark is put in front. For every
normalised character the byte of the source at which it starts is recorded. The normalised text is
then joined to pieces, best-scored neighbours first, and the record turns the end of every piece
into a byte of the source. Consecutive pieces meet, so their ends alone give all spans.

No piece holds a mark behind another character, so words are encoded one by one and remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.bpe import tokenizer_file
from chatlake.llm.pieces import PairTable, WordMemory, text_blocks

MARK = "▁"
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
_NONE = 1 << 40

# Symbols of characters that are no piece: this number and their code point.
BEYOND = 1 << 24

# Characters of text and array cells worked on at once, and the length of a word from which on a heap
# picks its next pair.
BLOCK_CHARS = 1_000_000
BLOCK_CELLS = 200_000
LONG_WORD = 64


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 bytes that points to replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self._texts = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[str | None, int]:
        """Replacement and length of the longest entry that ``source`` holds from ``at`` on; (None, 0) if none."""
        units, found, length = self._units, -1, 0
        node = self._step(units[0])
        for i in range(at, len(source)):
            node ^= source[i]
            if node >= len(units) or units[node] & 0x800000FF != source[i]:
                break
            unit = units[node]
            node ^= self._step(unit)
            if unit >> 8 & 1:
                found, length = units[node] & 0x7FFFFFFF, i + 1 - at
        if found < 0:
            return None, 0
        return self._texts[found:self._texts.index(b"\0", found)].decode(), length

    @staticmethod
    def _step(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


def _character_starts(source: bytes) -> np.ndarray:
    """The first byte of every character, and the end of the text."""
    first = np.flatnonzero((np.frombuffer(source, np.uint8) & 0xC0) != 0x80)
    return np.append(first, len(source)).astype(np.int32)


class SentencePieces:
    """Encoder and decoder for one model file: a BPE model with byte fallback."""

    def __init__(self, model_file: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(model_file)
        kind = type(model.pieces[0])
        inner = [p.piece for p in model.pieces if MARK in p.piece.lstrip(MARK)]
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or inner
                or model.trainer_spec.treat_whitespace_as_suffix or not model.normalizer_spec.escape_whitespaces
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) or len(p.piece) > 0xFF for p in model.pieces)):
            raise ValueError("only BPE models with byte fallback, leading blanks and no pieces of the user are supported")
        rules = model.normalizer_spec
        self._prefix, self._trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self._map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self._ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        # equal scores share a rank, so that the leftmost of equals is joined first
        order = {x: r for r, x in enumerate(sorted({p.score for p in model.pieces if p.type == kind.NORMAL}, reverse=True))}
        self._scores = {p: order[model.pieces[i].score] for p, i in self._ids.items()}
        self._ranks = np.array([self._scores.get(p.piece, 0) for p in model.pieces], np.int64)
        self._lengths = np.array([len(p.piece) for p in model.pieces], np.int64)
        # a character is the piece that it makes alone, or a symbol beyond all pieces
        self._symbols = np.arange(0x110000, dtype=np.int64) + BEYOND
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        symbol = {chr(c): int(self._symbols[c]) for c in {ord(c) for p in self._ids for c in p}} | self._ids
        self._pairs = PairTable([(symbol[p[:k]], symbol[p[k:]], i) for p, i in self._ids.items()
                                 for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol])
        self._bytes = np.zeros(256, np.int64)
        self._surface = []
        for i, p in enumerate(model.pieces):
            if p.type == kind.BYTE:
                self._bytes[int(p.piece[3:5], 16)] = i
                self._surface.append(bytes([int(p.piece[3:5], 16)]))
            elif p.type == kind.NORMAL:
                self._surface.append(p.piece.replace(MARK, " ").encode())
            else:
                self._surface.append(b"" if p.type == kind.CONTROL else model.trainer_spec.unk_surface.encode())
        self._memory = WordMemory()

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters the byte of ``text`` where it starts.

        One more entry gives the byte where the last character ends.
        """
        source = text.encode()
        if not source:
            return "", np.zeros(1, np.int32)
        if self._map is None and not self._trim:
            starts = _character_starts(source)
            if self._prefix:
                return MARK + text.replace(" ", MARK), np.concatenate([starts[:1], starts])
            return text.replace(" ", MARK), starts
        out: list[str] = []
        starts: list[int] = []
        at, after_blank = 0, self._trim
        while at < len(source):
            new, length = self._map.longest(source, at) if self._map else (None, 0)
            if new is None:
                first = source[at]
                length = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                new = source[at:at + length].decode()
            if after_blank:
                new = new.lstrip(" ")
            if self._prefix and not out and (new or not self._trim):
                out.append(MARK)
                starts.append(at)
            out.extend(new.replace(" ", MARK))
            starts.extend([at] * len(new))
            if self._trim and new:
                after_blank = new.endswith(" ")
            at += length
        end = at
        while self._trim and out and out[-1] == MARK:
            out.pop()
            end = starts.pop()
        return "".join(out), np.array([*starts, end], np.int32)

    def _join_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words, one after another, and how many each word has.

        In every step each word joins its best-scored pair, the leftmost of equals, so all rows of
        the array lose one column. A word without a pair to join leaves the array.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        parts = np.full((len(words), width), -1, np.int64)
        parts[inside] = self._symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        found = self._pairs.find(parts[:, :-1], parts[:, 1:])
        ranks = np.where(found < 0, _NONE, self._ranks[found])
        row, done = np.arange(len(words)), []
        while len(row):
            if ranks.shape[1]:
                at = ranks.argmin(1)
                live = ranks[np.arange(len(row)), at] != _NONE
            else:
                live = np.zeros(len(row), bool)
            done.append((row[~live], parts[~live]))
            row, parts, ranks = row[live], parts[live], ranks[live]
            if not len(row):
                break
            at, n = at[live], np.arange(len(row))
            joined = self._pairs.find(parts[n, at], parts[n, at + 1])
            keep = np.ones(parts.shape, bool)
            keep[n, at + 1] = False
            parts = parts[keep].reshape(len(row), -1)
            parts[n, at] = joined
            keep = np.ones(ranks.shape, bool)
            keep[n, at] = False
            ranks = ranks[keep].reshape(len(row), -1)
            for left, some in ((at - 1, at > 0), (at, at < ranks.shape[1])):
                k, i = n[some], left[some]
                found = self._pairs.find(parts[k, i], parts[k, i + 1])
                ranks[k, i] = np.where(found < 0, _NONE, self._ranks[found])
        sizes = np.zeros(len(words), np.int64)
        for rows, left in done:
            sizes[rows] = (left >= 0).sum(1)
        starts = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), np.int64)
        for rows, left in done:
            spot = starts[rows][:, None] + np.arange(left.shape[1])
            out[spot[left >= 0]] = left[left >= 0]
        return out, sizes

    def _join_long(self, parts: list[str]) -> list[str]:
        """The pieces of a long word, with its pairs in a heap: an entry counts while both parts are as it saw them."""
        n, rank = len(parts), self._scores.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a + b)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = a + b, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n and (r := rank(parts[left] + parts[right])) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p]

    def _remember(self, words: list[str]) -> None:
        """Put the pieces of every word into the memory, each as a 32-bit integer of its id and its length in characters.

        A character without a piece becomes one piece per byte, of which the last has its length.
        """
        words.sort(key=len)
        start = 0
        while start < len(words):
            limit = max(8, len(words[start]) * 3 // 2)
            end = start + 1
            while end < len(words) and len(words[end]) <= limit and (end - start) * limit < BLOCK_CELLS:
                end += 1
            some = words[start:end]
            start = end
            if limit > LONG_WORD:
                parts = [self._join_long(list(w)) for w in some]
                symbols = np.array([self._ids[p] if p in self._ids else BEYOND + ord(p) for ps in parts for p in ps], np.int64)
                sizes = np.array([len(ps) for ps in parts])
            else:
                symbols, sizes = self._join_words(some)
            spelled = symbols >= BEYOND
            lengths = self._lengths[np.where(spelled, 0, symbols)]
            if spelled.any():
                code = np.where(spelled, symbols - BEYOND, 0)
                count = np.where(spelled, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
                last = np.cumsum(count) - 1
                raw = "".join(map(chr, code[spelled].tolist())).encode()
                ids, spread = np.zeros(int(count.sum()), np.int64), np.zeros(int(count.sum()), np.int64)
                ids[np.repeat(spelled, count)] = self._bytes[np.frombuffer(raw, np.uint8)]
                ids[last[~spelled]] = symbols[~spelled]
                spread[last] = np.where(spelled, 1, lengths)
                sizes = np.add.reduceat(count, np.cumsum(sizes) - sizes)
                symbols, lengths = ids, spread
            ends = (np.cumsum(sizes) * 4).tolist()
            packed = (symbols << 8 | lengths).astype(np.int32).tobytes()
            self._memory.recent.update(zip(some, [packed[a:b] for a, b in zip([0, *ends], ends)]))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and for each id the byte of the text where its piece ends."""
        normal = list(map(self.normalise, texts))
        words = [_WORDS.findall(n) for n, _ in normal]
        self._remember(self._memory.missing(set().union(*words)))
        memory = self._memory.recent
        for (_, starts), own in zip(normal, words):
            packed = np.frombuffer(b"".join(map(memory.__getitem__, own)), np.int32)
            yield packed >> 8, starts[np.cumsum(packed & 0xFF)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        raw = b"".join(map(self._surface.__getitem__, ids.tolist()))
        if (self._prefix or self._trim) and raw.startswith(b" "):
            raw = raw[1:]
        return raw.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(model_file: bytes) -> SentencePieces:
    return SentencePieces(model_file)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *parts]))


def encode_documents(docs: DataFrame, model_file: bytes) -> DataFrame:
    """``doc_id, ids, ends, decoded`` for every row of ``docs``; repeated rows get equal results.

    ``ids`` holds the pieces of the whole text, and ``ends`` the byte of the UTF-8 text behind each;
    a piece starts where the one before it ends. Of a character spelled out in bytes, the last one has
    the span. ``decoded`` is the text that the ids stand for. A NULL or empty text has no ids. Other
    columns of ``docs`` are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            for rows, texts in text_blocks(batch, BLOCK_CHARS):
                found = list(codec.encode(texts))
                ids, ends = ([f[i] for f in found] for i in (0, 1))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], _lists(ids), _lists(ends), pa.array(map(codec.decode, ids), pa.string())],
                                                 ["doc_id", "ids", "ends", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, ends array<int>, decoded string")


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of pieces of every document, and SHA-256 of its ids and of the text they decode to."""
    with open(tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as f:
        model_file = f.read()
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
