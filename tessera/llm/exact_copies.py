"""Exact duplicate texts, found by skew-safe combining.

Copies are combined three times, each time comparing the whole text beside its
digest: within every input partition, within salted digest groups, and over the
winners of the salts. However many copies a text has, no task ever receives
more than one row per input partition and salt of it.

All of it is DataFrame code. A digest shared by two different texts stops the
job with an error, so texts are never merged by digest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the copies of one text are spread over before the last combining.
SALTS = 16


def _winners(keyed: DataFrame, best: Column, salts: int) -> DataFrame:
    """One row per distinct text: ``digest``, ``best`` (its largest) and ``copies``.

    ``keyed`` has ``digest``, ``text`` and what ``best`` reads. The salt follows the
    input partition, so that the map-side aggregation removes all local copies.
    """
    local = keyed.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    salted = local.groupBy("digest", "text", "salt").agg(F.max(best).alias("best"), F.count("*").alias("copies"))
    merged = (
        salted.repartition("digest")
        .groupBy("digest", "text")
        .agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))
    )
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest")))
    return (
        merged.groupBy("digest")
        .agg(F.count("*").alias("texts"), F.max("best").alias("best"), F.max("copies").alias("copies"))
        .select("digest", F.when(F.col("texts") == 1, F.col("best")).otherwise(clash).alias("best"), "copies")
    )


def mark_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """Say for every document which of its exact copies stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id among the
    rows with this text), ``group_size``, ``kept`` and ``text_sha256``. Other columns
    of ``docs`` are ignored, whatever their names.

    A null text counts as an empty one. Rows without an id lose against rows with
    one; a group without any id keeps all its rows, with a null ``keep_id``. Rows
    that repeat an id and its text are the same document and are marked alike.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = rows.withColumn("digest", F.sha2("text", 256))
    repeated = _winners(keyed, F.col("doc_id"), salts).where("copies > 1")
    # Every salt gets the winner, so that the rows of a very common text meet it in several tasks.
    spread = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    documents = keyed.select(
        "doc_id", "digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt")
    )
    alone = F.col("copies").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("best"))
    return documents.join(spread, ["digest", "salt"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """Keep one row of every distinct text: the one with the largest id, with all its columns.

    A null text counts as an empty one. Ties between equal ids go to the largest of
    the other columns in their order, nulls lowest, so one row is left of repeated
    rows. All columns must be orderable. An empty table stays empty.
    """
    rows = docs.select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct(F.col(id_col).alias("id"), F.struct(*[docs[c] for c in docs.columns]).alias("row")).alias("ranked"),
    )
    keyed = rows.withColumn("digest", F.sha2("text", 256))
    return _winners(keyed, F.col("ranked"), salts).select("best.row.*")
