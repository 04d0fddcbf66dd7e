"""SentencePiece encoding against the library, with its own normalisation rules and without."""

import itertools
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from chatlake.llm.sentencepieces import SentencePieces, encode_documents

PARTS = ["a", "b", "the", " ", "  ", "\n", "▁", "é", "é", "漢", "🙂", " ", "　", "<s>", "12", "\t", "x" * 70, "ing", "\0",
         "ﬁ", "<0x41>", "‍", "ー"]


@pytest.fixture(scope="module")
def model_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def check(model, texts):
    own, library = SentencePieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, (ids, ends) in zip(texts, own.encode(texts), strict=True):
        want = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in want], text
        assert ends.tolist() == [p.end for p in want], text
        assert own.decode(ids) == library.decode(ids.tolist()), text


def random_texts(n):
    rng = random.Random(4)
    return ["", " ", *["".join(rng.choices(PARTS, k=rng.randrange(1, 25))) for _ in range(n)]]


def test_ids_spans_and_decoded_text_equal_the_library(model_file):
    check(model_file, [*random_texts(2000), "no blank" * 20_000, "ab " * 50_000])


def test_character_map_and_blank_rules(model_file):
    rules = sentencepiece_model_pb2.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(model_file)
    model.normalizer_spec.CopyFrom(rules.normalizer_spec)
    model.normalizer_spec.escape_whitespaces = True
    for trim, prefix in itertools.product([True, False], repeat=2):
        model.normalizer_spec.remove_extra_whitespaces = trim
        model.normalizer_spec.add_dummy_prefix = prefix
        check(model.SerializeToString(), random_texts(500))


def test_documents_with_nulls_and_repeats(spark, model_file):
    rows = [(1, "plain words", "x"), (1, "plain words", "x"), (None, "漢字 🙂", None), (3, None, "y"), (4, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_documents(docs, model_file).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    for r in got:
        assert len(r.ids) == len(r.ends) and r.ends == sorted(r.ends)
        assert (r.ends or [0])[-1] == len(r.decoded.encode())
    assert encode_documents(docs.limit(0), model_file).collect() == []


def test_other_kinds_of_models_are_refused(model_file):
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(model_file)
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError):
        SentencePieces(model.SerializeToString())
