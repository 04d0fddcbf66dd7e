"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes the session, the rows that the stage before it kept, and the folder of tables.
All but the last return the columns of ``documents``. ``run`` writes every stage's result as
Parquet below the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.bpe import encode_documents, read_ranks, tokenizer_file
from chatlake.llm.lines import remove_boilerplate
from chatlake.llm.mixing import mix_sources
from chatlake.llm.quality import keep_good_documents
from chatlake.llm.simhash import drop_near_duplicates
from chatlake.session import new_output_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return keep_good_documents(docs).select(*COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share; ``n_chars`` follows the new text."""
    cleaned = remove_boilerplate(docs)
    chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; rows without an id stay."""
    return drop_near_duplicates(docs).select(*COLUMNS)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target; copies are equal rows."""
    mix = mix_sources(docs).where(F.col("copies") > 0).select(
        F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), "copies")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(mix, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with their number and the bytes that they decode to."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encode_documents(docs, ranks)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources to target weights", source_mix),
    ("byte-level BPE encoding and decoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; returns the encoded corpus."""
    out = new_output_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
