"""The operators of this subpackage applied to a folder of tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables
``documents``, ``labels`` and ``benchmark``, and reads all their rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe,
    decontaminate,
    exact_copies,
    fill_in_middle,
    fuzzy_lines,
    licences,
    ngram_join,
    phrases,
    repeated_passages,
    secrets,
    simhash,
    surrogates,
    toxicity,
)
from tessera.session import read_table

#: Session setting with the secret key of surrogates. Without it every run draws its own.
SURROGATE_KEY = "spark.tessera.surrogateKey"


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that another document, or the same one, has already."""
    return fuzzy_lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a classifier trained on the labels outside the held-out fifth."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, and which."""
    return decontaminate.find_benchmark_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with made-up personal data in place of the real."""
    key = spark.conf.get(SURROGATE_KEY, None) or uuid.uuid4().hex
    return surrogates.replace_personal_data(read_table(spark, data_dir, "documents"), key)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has passwords, keys and signed tokens."""
    return secrets.secrets_report(read_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are or name a known licence."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), default_vocabulary(), keep_ids=False)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_copy_groups(read_table(spark, data_dir, "documents"))


def exact_copy_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the exact copies of every document stays."""
    return exact_copies.mark_exact_copies(read_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that repeat."""
    return repeated_passages.drop_repeated_passages(read_table(spark, data_dir, "documents"), keep_text=False)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for training on its middle, with digests of the new and the restored text."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), "restored_sha256"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of similar documents of every document."""
    return ngram_join.similar_groups(read_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language in the documents whose words belong together."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
