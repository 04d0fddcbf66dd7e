"""Segment-tree BPE against the tiktoken library, and exact round trips."""

import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlake.llm.bpe import SegmentTreeBpe, encode_documents, read_ranks, tokenizer_file
from chatlake.llm.pieces import SPLIT_PATTERN

RANKS = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", os.environ["TOKENIZER_DIR"]))
CODEC = SegmentTreeBpe(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=CODEC.ranks, special_tokens={})

ODD_TEXTS = [None, "", " ", "  ", "a  b", "a \n b", "a\n b\n", " lead", "trail ", "\n\n  x", "a  b", "x   y",
             "don't we'll", "ünïcödé ß 漢字 🙂🙂", "a" * 5000, "ab" * 3000 + " " + "9" * 700, "<|endoftext|>", "\x00\x1f\x85"]


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_odd_texts_equal_the_library_and_round_trip():
    for text, got in zip(ODD_TEXTS, CODEC.memory.encode(ODD_TEXTS)):
        assert ids(got) == LIBRARY.encode_ordinary(text or ""), text
        assert CODEC.decode(got) == (text or "").encode()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'asthelr.,9"), st.characters(exclude_categories=["Cs", "Cn"])))))
def test_random_texts_equal_the_library(texts):
    for text, got in zip(texts, CODEC.memory.encode(texts)):
        assert ids(got) == LIBRARY.encode_ordinary(text)


def test_documents_with_nulls_and_repeated_rows(spark):
    rows = [(1, "the cat", 5), (1, "the cat", 5), (None, "x", None), (2, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    out = encode_documents(docs, RANKS).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in out) == [(0, b"x"), (1, b"the cat"), (1, b"the cat"), (2, b"")]
    assert encode_documents(docs.limit(0), RANKS).count() == 0
