"""An index that tells for every word where it stands, laid out so that one word is found quickly.

Postings lie in folders by a hash of their word, which a lookup finds without opening the
others. Within a folder they are sorted by word, so the statistics of the files skip most of
what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.text import lines_by_document, tokens

#: Folders of an index, if its writer names no other number. Each one should hold at least some megabytes.
BUCKETS = 64

SCHEMA = "word string, path string, lines array<int>, buckets int, bucket int"


def postings(lines: DataFrame, path: str = "path", line_no: str = "line_no", text: str = "line") -> DataFrame:
    """``word, path, lines``: the ascending, distinct numbers of the lines of a document that hold the word.

    Whole lines are shuffled, by document, for they take much less room than their words with a path each.
    """
    together = lines_by_document(lines.select(path, line_no, text), path, text)
    found = tokens(together, text, path, line_no).groupBy("word", F.col(path).alias("path"))
    return found.agg(F.array_sort(F.collect_set(line_no)).alias("lines"))


def _bucket(word: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(word), buckets).cast("int")


def write_index(lines: DataFrame, out: str, buckets: int = BUCKETS) -> None:
    """Index all words of ``lines`` (``path``, ``line_no``, ``line``) into ``out``, which is replaced.

    Rows are dealt out by ranges of bucket, word and path, so a word in very many documents is
    written by several tasks. The number of buckets is part of the layout, and readers find it there.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    placed = postings(lines).withColumn("buckets", F.lit(buckets)).withColumn("bucket", _bucket(F.col("word"), F.lit(buckets)))
    ordered = placed.repartitionByRange("bucket", "word", "path").sortWithinPartitions("bucket", "word", "path")
    writer = ordered.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("buckets", "bucket").parquet(out)


def read_index(spark: SparkSession, out: str) -> DataFrame:
    """All postings of an index: ``word, path, lines``."""
    return spark.read.schema(SCHEMA).parquet(out).select("word", "path", "lines")


def look_up(spark: SparkSession, out: str, word: str) -> DataFrame:
    """The postings of one word: ``path, lines``. Only the files of its bucket are opened."""
    index = spark.read.schema(SCHEMA).parquet(out)
    here = F.col("bucket") == _bucket(F.lit(word), F.col("buckets"))
    return index.where(here & (F.col("word") == word)).select("path", "lines")
