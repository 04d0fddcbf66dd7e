"""The corpus jobs run over whole folders of tables, with one row per document."""

import os

import pytest

from chatlake.llm import bpe, language, lines, mixing, quality, secrets, simhash, suffixes, token_files

JOBS = [quality.quality_verdicts, mixing.mixed_documents, simhash.document_fingerprints, secrets.document_secrets,
        bpe.token_digests, lines.documents_without_boilerplate, suffixes.documents_without_repeats,
        token_files.document_token_files, language.document_languages]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_per_document(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.001")
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    assert sorted(r.doc_id for r in job(spark, folder).collect()) == ids


def test_secret_counts_follow_the_spans(spark, data_root):
    for r in secrets.document_secrets(spark, os.path.join(data_root, "sf0.001")).collect():
        kinds = [s.split(":")[0] for s in r.spans.split(",")]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
