"""From raw documents to token ids, in five stages.

Toxic documents go, then exact copies, near copies and documents with benchmark texts;
what is left is encoded. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import bpe, decontaminate, exact_copies, reports, simhash, toxicity
from tessera.session import read_table, scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier does not find toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every distinct text."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_copies(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontaminate.drop_benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return bpe.encode_documents(docs, reports.default_vocabulary())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark texts", without_benchmark_texts),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the encoded documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
