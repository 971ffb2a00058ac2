"""Durable versioned result tables fed by ``foreachBatch``."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_versions(batch_df: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's updated rows as partition ``batch=<batch_id>`` of ``path``.

    Dynamic partition overwrite makes a replay of the same micro-batch
    rewrite the same partition instead of appending twice.
    """
    (
        batch_df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values of its row from the greatest batch."""
    versions = spark.read.parquet(path)
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
