"""Wavelet matrices against plain arrays, and token files against the tokenizers library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from chatlake.llm.bpe import read_ranks, tokenizer_file
from chatlake.llm.token_files import LibraryEncoder, WaveletMatrix, open_shard, read_documents, write_token_files

PATH = tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])


def test_matrix_answers_like_an_array():
    rng = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (64, 2), (513, 9), (3000, 50_000)):
        values = rng.integers(0, top, n).astype(np.uint32)
        m = WaveletMatrix.build(values)
        assert m.values().tolist() == values.tolist()
        for i in rng.integers(0, n, 30) if n else []:
            v = int(values[i])
            assert m[int(i)] == v and m.count(v, int(i)) == int((values[:i] == v).sum())
            assert m.locate(v, m.count(v, int(i))) == i and m.locate(v, n) == -1


def test_texts_are_split_like_the_library_does():
    # made-up texts of everything that the split pattern treats in its own way, and of characters new to Unicode
    parts = ["'", "'s", "'re", "'ll", "'v", "e", "s", "t", " ", " ", "  ", "\n", "\t", "\0", "a", "Z", "é", "ж", "中", "\x1c", "\x85", "1", "²", "٣",
             "!", ".", "’", "\u0301", "\u180e", "\u3000", "\U0001f600", "\U00031350", "<|endoftext|>"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)] + ["", None, "'", "'r", "'s"]
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    for text, ids in zip(texts, LibraryEncoder(read_ranks(PATH)).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids + [2], repr(text)


def test_a_word_is_encoded_once_whatever_stands_behind_it(monkeypatch):
    encoder, words = LibraryEncoder(read_ranks(PATH)), []
    encode_words = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda some: words.extend(some.to_pylist()) or encode_words(some))
    list(encoder.encode(["a tree, a tree. A tree!", "the tree\nand a tree's tree"]))
    assert words.count(" tree") == 1 and len(words) == len(set(words))


def test_files_hold_every_document_in_order(spark, scratch):
    rng = random.Random(7)
    texts = {i * 3: " ".join(rng.choices(["the", "été", "x9", "\n", "  ", "<|endoftext|>", "don't"], k=rng.randrange(60))) for i in range(400)}
    texts[1], texts[2] = None, ""
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    write_token_files(docs, f"{scratch}/ids", read_ranks(PATH), shard_tokens=500)
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    start = 0
    got = sorted(read_documents(spark, f"{scratch}/ids").collect(), key=lambda r: r.doc_id)
    for r in got:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want
        assert (r.start, r.n_tokens) == (start, len(want))
        start += len(want)
    assert len(got) == len(texts)
    ids, ends, matrix = open_shard(spark.read.parquet(f"{scratch}/ids").orderBy("part", "shard").first())
    assert ids[0] == 0 and matrix[int(ends[0]) - 1] == 2 and matrix.count(2) >= len(ids)


def test_null_and_repeated_ids_and_empty_table(spark, scratch):
    docs = spark.createDataFrame([(None, "a"), (4, "b"), (4, "b")], "doc_id long, text string")
    write_token_files(docs, f"{scratch}/odd", read_ranks(PATH))
    assert sorted((r.doc_id or 0, r.start) for r in read_documents(spark, f"{scratch}/odd").collect()) == [(0, 0), (4, 2), (4, 4)]
    write_token_files(docs.limit(0), f"{scratch}/none", read_ranks(PATH))
    assert read_documents(spark, f"{scratch}/none").count() == 0
