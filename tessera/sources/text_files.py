"""Reader for folders of plain-text documents: one row per line with its file.

Lines end at a line feed, a carriage return or CR LF (Spark's text source),
and a final terminator does not add an empty line. Large files are split
across tasks by the text source, so a single huge document is still read in
parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_folder(spark: SparkSession, folder: str, file_column: str | None = None) -> DataFrame:
    """``path, line`` for every line of every file under ``folder``.

    ``path`` is the file's URI, or, for folders laid out as
    ``<file_column>=<value>/`` partitions, the partition value.
    """
    if file_column is not None:
        df = spark.read.format("text").schema(f"value string, {file_column} string").load(folder)
        return df.select(F.col(file_column).alias("path"), F.col("value").alias("line"))
    df = spark.read.option("recursiveFileLookup", "true").text(folder)
    return df.select(F.input_file_name().alias("path"), F.col("value").alias("line"))
