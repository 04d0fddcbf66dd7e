"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

A piece of text starts as one token per byte. Of all neighbouring pairs that the vocabulary
joins, the one with the lowest rank (the leftmost of equals) is merged, until none is left. A
segment tree over the byte positions keeps the smallest (rank, position) at its root; a merge
changes the pairs of the merged token and of its live left neighbour, so it costs a logarithmic
number of point updates instead of a scan. The trees of many pieces of similar length are rows
of one numpy array and take their merges in step.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.pieces import SPLIT_PATTERN, PairTable, PieceMemory, text_blocks

# No merge: larger than any (rank, position).
_NONE = np.iinfo(np.int64).max
_BLOCK_CELLS = 200_000
# Marks that often stand behind a word. None of them starts a match of several characters alone.
_MARKS = frozenset(".,;:!?")


def read_ranks(path: str) -> bytes:
    """The content of a rank file (a base64 token and its rank per line), read where the job starts."""
    with open(path, "rb") as f:
        return f.read()


class SegmentTreeBpe:
    """Encoder and decoder for one vocabulary of byte strings and ranks."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self._whole = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self._byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # every way to join two tokens into a third
        self._pairs = PairTable([(self.ranks[t[:i]], self.ranks[t[i:]], r) for t, r in self.ranks.items()
                                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks])
        import regex

        self._split = regex.compile(SPLIT_PATTERN).findall
        self.memory = PieceMemory(self._encode_pieces, lambda text: self._encode_pieces([text])[0])

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers; each match of the pattern on its own.

        A blank and letters, perhaps with one mark behind, need no pattern to be split.
        """
        split: dict[str, tuple[str, ...]] = {}
        texts = set()
        for p in pieces:
            if p[1:].isalpha() and (p[0] == " " or p[0].isalpha()):
                texts.add(p)
            elif p[-1:] in _MARKS and p[1:-1].isalpha() and (p[0] == " " or p[0].isalpha()):
                split[p] = p[:-1], p[-1]
            else:
                split[p] = tuple(self._split(p))
        texts.update(chain.from_iterable(split.values()))
        ids = {t: self._whole.get(t.encode()) for t in texts}
        merge = sorted([t.encode() for t, known in ids.items() if known is None], key=len)
        start = 0
        while start < len(merge):
            # pieces of up to twice the length share an array of bounded size
            width = max(8, 1 << (len(merge[start]) - 1).bit_length())
            end = start
            while end < len(merge) and len(merge[end]) <= width and (end == start or (end - start) * width < _BLOCK_CELLS):
                end += 1
            some = merge[start:end]
            ids.update(zip(map(bytes.decode, some), self._merge(some, width)))
            start = end
        ids.update([(p, b"".join(map(ids.__getitem__, found))) for p, found in split.items()])
        return list(map(ids.__getitem__, pieces))

    def _rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree entries of the pairs (left, right) at byte positions ``at``; ids below 0 are no tokens."""
        joined = self._pairs.find(left, right)
        return np.where(joined < 0, _NONE, joined << 32 | at)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        at = np.arange(width)
        token = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        token[:, :width] = np.where(at < lengths[:, None], self._byte[raw], -1)
        after = np.minimum(np.tile(at + 1, (n, 1)), width)
        before = np.tile(np.append(at - 1, width - 1), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = self._rank(token[:, :-1], token[:, 1:], at)
        half = width
        while half > 1:
            level = tree[:, half:2 * half]
            half //= 2
            tree[:, half:2 * half] = np.minimum(level[:, ::2], level[:, 1::2])
        # rows of the flat arrays start at multiples of their widths
        flat_tree, flat_token, flat_after, flat_before = tree.ravel(), token.ravel(), after.ravel(), before.ravel()
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            root, slot, link = rows * (2 * width), rows * (width + 1), rows * width
            best = flat_tree[root + 1]
            here, joined = best & 0xFFFFFFFF, best >> 32
            gone = flat_after[link + here]
            then, prior = flat_after[link + gone], flat_before[slot + here]
            flat_token[slot + here] = joined
            flat_token[slot + gone] = -1
            flat_after[link + here] = then
            inside = then < width
            flat_before[(slot + then)[inside]] = here[inside]
            self._update(flat_tree, root, gone, np.full(len(rows), _NONE), width)
            self._update(flat_tree, root, here, self._rank(joined, flat_token[slot + then], here), width)
            has_prior = prior < width
            self._update(flat_tree, root[has_prior], prior[has_prior],
                         self._rank(flat_token[slot + prior], joined, prior)[has_prior], width)
            rows = rows[flat_tree[root + 1] != _NONE]
        live = token[:, :width] >= 0
        flat = token[:, :width][live].astype("<u4").tobytes()
        ends = np.cumsum(live.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    @staticmethod
    def _update(tree: np.ndarray, root: np.ndarray, leaf: np.ndarray, value: np.ndarray, width: int) -> None:
        """Set one leaf of each tree that starts at ``root`` and renew the minima on its way up."""
        node = leaf + width
        at = root + node
        tree[at] = value
        while width > 1:
            value = np.minimum(value, tree[at ^ 1])
            node >>= 1
            at = root + node
            tree[at] = value
            width //= 2

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> SegmentTreeBpe:
    return SegmentTreeBpe(rank_file)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, n_tokens, token_ids, decoded`` for every row of ``docs``.

    ``token_ids`` holds the ids of the whole text as little-endian unsigned 32-bit integers, without
    special tokens, and ``decoded`` the bytes they decode to, which equal the UTF-8 text. A NULL or
    empty text has no ids. Repeated rows get equal results; other columns of ``docs`` are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in batches:
            for rows, texts in text_blocks(batch):
                ids = list(codec.memory.encode(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(codec.decode, ids), pa.binary())], ["doc_id", "n_tokens", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, token_ids binary, decoded binary")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and SHA-256 of its ids and of the text they decode to."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
