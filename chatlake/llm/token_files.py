"""Token-id files: one wavelet matrix per shard, which answers queries without unpacking.

A shard holds the ids of consecutive documents as bit planes, highest bit first. Before each
next plane the ids are sorted stably by the bit just stored; with running counts of ones per
block, any id can then be read, counted up to a position, or located, in one step per plane.

The corpus is range-partitioned by ``doc_id`` and encoded where it lies, so shards follow each
other in document order. Each shard is one row of a Parquet file of its own, written by Spark, so
the files can lie on any storage and survive lost executors.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.llm.bpe import read_ranks, tokenizer_file
from chatlake.session import new_output_dir

# Ids after which a shard is closed (at the end of a document), and bits per counted block.
SHARD_TOKENS = 2_000_000
BLOCK_BITS = 512
END_ID = 2

# Characters of text that are encoded together, and words that the library's model gets in one text.
BLOCK_CHARS = 4_000_000
GROUP_WORDS = 50

# Kinds of characters; 0 stands for one not yet asked for.
LETTER, NUMBER, MARK, SPACE, EDGE = range(1, 6)

SHARD_SCHEMA = ("part int, shard int, first long, n_tokens long, doc_ids binary, null_ids binary, ends binary, bits int, "
                "zeros binary, planes binary, ones binary")


class WaveletMatrix:
    """A sequence of non-negative integers below ``2 ** bits``."""

    def __init__(self, length: int, bits: int, zeros: np.ndarray, planes: np.ndarray, ones: np.ndarray):
        self.length, self.bits, self.zeros, self.planes, self.ones = length, bits, zeros, planes, ones

    @classmethod
    def build(cls, values: np.ndarray, bits: int | None = None) -> WaveletMatrix:
        bits = bits or max(1, int(values.max(initial=0)).bit_length())
        words = -(-max(1, len(values)) // BLOCK_BITS) * (BLOCK_BITS // 64)
        planes = np.zeros((bits, words), np.uint64)
        zeros = np.zeros(bits, np.int64)
        # half the memory to move, and positions are taken faster than a mask of random bits
        values = values.astype(np.uint16 if bits <= 16 else values.dtype)
        for level in range(bits):
            one = (values & values.dtype.type(1 << (bits - 1 - level))).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes[level].view(np.uint8)[:len(packed)] = packed
            low = np.flatnonzero(~one)
            zeros[level] = len(low)
            values = np.concatenate([values.take(low), values.take(np.flatnonzero(one))])
        per_block = np.bitwise_count(planes).reshape(bits, -1, BLOCK_BITS // 64).sum(2, dtype=np.uint32)
        ones = np.zeros((bits, per_block.shape[1] + 1), np.uint32)
        np.cumsum(per_block, axis=1, out=ones[:, 1:])
        return cls(len(values), bits, zeros, planes, ones)

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block = at // BLOCK_BITS
        words = self.planes[level, block * (BLOCK_BITS // 64):at // 64]
        count = int(self.ones[level, block]) + int(np.bitwise_count(words).sum())
        rest = at % 64
        return count + (int(self.planes[level, at // 64]) & ((1 << rest) - 1)).bit_count() if rest else count

    def __getitem__(self, at: int) -> int:
        value = 0
        for level in range(self.bits):
            ones = self._rank(level, at)
            bit = int(self.planes[level, at // 64]) >> at % 64 & 1
            at = int(self.zeros[level]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end`` (by default, anywhere)."""
        begin, end = 0, self.length if end is None else end
        for level in range(self.bits):
            a, b = self._rank(level, begin), self._rank(level, end)
            if value >> (self.bits - 1 - level) & 1:
                begin, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                begin, end = begin - a, end - b
        return end - begin

    def locate(self, value: int, nth: int) -> int:
        """Position of occurrence number ``nth`` (from 0) of ``value``; -1 if there are fewer."""
        if nth >= self.count(value):
            return -1
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            if self.count(value, middle + 1) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing the sorts from the last plane to the first."""
        out = np.zeros(self.length, np.uint32)
        for level in reversed(range(self.bits)):
            one = np.unpackbits(self.planes[level].view(np.uint8), count=self.length, bitorder="little").astype(bool)
            merged = np.empty_like(out)
            merged[~one] = out[:self.zeros[level]]
            merged[one] = out[self.zeros[level]:] | np.uint32(1 << (self.bits - 1 - level))
            out = merged
        return out


class LibraryEncoder:
    """Encodes texts with the tokenizers library; special tokens' strings in a text are ordinary text.

    The library spends most of its time on following each character while it splits a text and
    spells its bytes as letters. So a block of texts is split here, by arrays, and the library's
    model joins the letters of each distinct word once, many words per call. Which characters are
    letters, numbers or spaces is asked of the library.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        library = Tokenizer.from_str(tokenizer_json.decode())
        model, splitter, vocabulary = library.model, library.pre_tokenizer, library.get_vocab(with_added_tokens=False)
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        if (library.normalizer or not isinstance(splitter, pre_tokenizers.ByteLevel) or splitter.add_prefix_space or not splitter.use_regex
                or model.continuing_subword_prefix or model.end_of_word_suffix or not vocabulary.keys() >= set(alphabet)):
            raise ValueError("only byte-level models that split by the usual pattern are supported")
        self._split = splitter.pre_tokenize_str
        # visible characters spell their own byte, letters from 256 on the other bytes in order
        self._letters = np.zeros(256, "<u2")
        self._letters[sorted(range(256), key=lambda b: chr(b) not in alphabet)] = list(map(ord, alphabet))
        # no letter is a blank, so blanks can stand between words
        self._joiner = Tokenizer(model)
        self._joiner.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._kinds = np.zeros(0x110000, np.uint8)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text and the end id, in order; None has the end id alone."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        if block:
            yield from self._encode_block(block)

    def _encode_block(self, block: list[str]) -> list[np.ndarray]:
        text = "\0".join(block) + "\0"
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        edges = np.cumsum([len(t) + 1 for t in block]) - 1
        starts = np.flatnonzero(self._word_starts(chars, edges))
        raw = text.encode()
        offsets = starts if len(raw) == len(chars) else np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)[starts]
        offsets = np.append(offsets, len(raw))
        coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw)).dictionary_encode()
        ids, sizes = self._encode_words(coded.dictionary)
        # the end id comes last and stands at the edges
        codes = coded.indices.to_numpy().copy()
        last = np.searchsorted(starts, edges)
        codes[last] = len(sizes)
        ids, sizes = np.append(ids, np.uint32(END_ID)), np.append(sizes, 1)
        count = sizes[codes]
        ends = np.cumsum(count)
        at = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends + count, count) + np.arange(ends[-1])
        return np.split(ids[at], ends[last[:-1]])

    def _word_starts(self, chars: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where matches of the split pattern start in texts that each end at an edge; an edge is a word of its own.

            's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
        """
        kinds = self._kinds[chars]
        if not kinds.all():
            new = np.unique(chars[kinds == 0])
            self._kinds[new] = list(map(self._kind, map(chr, new.tolist())))
            kinds = self._kinds[chars]
        kinds[edges] = EDGE
        start = np.ones(len(chars), bool)
        np.not_equal(kinds[1:], kinds[:-1], out=start[1:])
        start[edges] = True
        # the last space before something visible stands alone, and a blank belongs to what follows
        space = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != EDGE))
        start[space] = True
        start[space[chars[space] == ord(" ")] + 1] = False
        # short forms are cut off the letters behind them; every text has an edge behind it
        quote = np.flatnonzero((chars == ord("'")) & start)
        quote = quote[kinds[quote] != EDGE]
        for form in ("s", "t", "re", "ve", "m", "ll", "d"):
            found = quote[quote + len(form) < len(chars)]
            for i, c in enumerate(form, 1):
                found = found[chars[found + i] == ord(c)]
            start[found + 1] = False
            start[found + len(form) + 1] = True
        return start

    def _kind(self, char: str) -> int:
        """Whether the library takes a character for a letter, a number, a mark or a space."""
        return next((kind for kind, other in enumerate("a1!", LETTER) if len(self._split(other + char)) == 1), SPACE)

    def _encode_words(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each word has."""
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int64)[1:len(words) + 1]
        spelled = np.insert(self._letters[np.frombuffer(data, np.uint8)[:ends[-1]]], ends, ord(" ")).tobytes().decode("utf-16-le")
        cuts = [0, *(ends + np.arange(1, len(ends) + 1))[GROUP_WORDS - 1:-1:GROUP_WORDS].tolist(), len(spelled)]
        found = self._joiner.encode_batch_fast([spelled[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        last = np.searchsorted(np.cumsum(self._lengths[ids]), ends)
        return ids, np.diff(last, prepend=-1)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> LibraryEncoder:
    return LibraryEncoder(tokenizer_json)


def _shard(first: int, docs: list[int | None], ids: list[np.ndarray]) -> dict:
    values = np.concatenate(ids)
    matrix = WaveletMatrix.build(values)
    ends = np.cumsum(list(map(len, ids)))
    return {"first": first, "n_tokens": len(values), "doc_ids": np.array([d or 0 for d in docs], "<i8").tobytes(),
            "null_ids": np.array([d is None for d in docs]).tobytes(), "ends": ends.astype("<i8").tobytes(),
            "bits": matrix.bits, "zeros": matrix.zeros.tobytes(), "planes": matrix.planes.tobytes(), "ones": matrix.ones.tobytes()}


def open_shard(row) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """A shard's documents, where each one's ids end in it, and the matrix of the ids."""
    zeros = np.frombuffer(row.zeros, np.int64)
    matrix = WaveletMatrix(int(row.n_tokens), int(row.bits), zeros, np.frombuffer(row.planes, np.uint64).reshape(row.bits, -1),
                           np.frombuffer(row.ones, np.uint32).reshape(row.bits, -1))
    docs = [None if null else d for d, null in zip(np.frombuffer(row.doc_ids, "<i8").tolist(), np.frombuffer(row.null_ids, bool))]
    return docs, np.frombuffer(row.ends, "<i8"), matrix


def write_token_files(docs: DataFrame, path: str, tokenizer_json: bytes, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``text`` of every row, close each with the end id, and write the shards below ``path``.

    Documents follow each other by ``doc_id``, NULL first; rows with equal ids by the hash of
    their text. A NULL or empty text consists of the end id alone.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("part", F.spark_partition_id())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_json)
        ids: list[np.ndarray] = []
        keys: list[int | None] = []
        part, shard, first, size = 0, 0, 0, 0
        for batch in batches:
            for doc, part, encoded in zip(batch["doc_id"], batch["part"], encoder.encode(batch["text"])):
                keys.append(None if pd.isna(doc) else int(doc))
                ids.append(encoded)
                size += len(encoded)
                if size >= shard_tokens:
                    yield pd.DataFrame([{"part": part, "shard": shard, **_shard(first, keys, ids)}])
                    ids, keys, shard, first, size = [], [], shard + 1, first + size, 0
        if ids:
            yield pd.DataFrame([{"part": part, "shard": shard, **_shard(first, keys, ids)}])

    ordered.mapInPandas(encode, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` of every document in the files below ``path``.

    ``start`` is the number of ids before the document in the whole corpus.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                docs, ends, matrix = open_shard(row)
                starts = np.append(0, ends[:-1])
                data = matrix.values().astype("<u4").tobytes()
                yield pd.DataFrame({"doc_id": pd.array(docs, dtype="Int64"), "part": row.part, "at": row.first + starts,
                                    "n_tokens": ends - starts,
                                    "token_ids": [data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # one row per range partition, in order
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rows = shards.mapInPandas(decode, "doc_id long, part int, at long, n_tokens long, token_ids binary")
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "token_ids")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back where each one starts, its length and a checksum."""
    path = new_output_dir(spark, "token_files")
    tokenizer = read_ranks(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
