"""Writers for the text formats of the jobs, and the matching candle reader.

* Count lines ``key<TAB>n``, written in key order into a folder that must not exist.
* Candle lines ``symbol,moment,open,high,low,close`` in one folder per symbol.
* Sparse matrices: a ``size`` folder holding ``rows<TAB>cols`` and a ``data``
  folder of ``tag<TAB>i<TAB>j<TAB>v`` lines.

Lines are built with ``concat_ws`` and written with the text source, so empty
tags and words with quote marks are written as they are (the CSV writer would
quote them). Ordered outputs are range-partitioned then sorted within each
partition, so reading part files in name order gives the whole order without
funnelling the data through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.candles import candle_line, sort_into_parts


def write_ordered_candles(candle_df: DataFrame, out: str, parts: int) -> None:
    """Write candles as ``parts`` Parquet part files ordered by ``(symbol, moment)``."""
    sort_into_parts(candle_df, parts).write.mode("overwrite").parquet(out)


def write_candle_folders(candle_text_df: DataFrame, out: str, parts: int | None = None) -> None:
    """Write text candles as lines in ``out/symbol=<symbol>/``, replacing ``out``.

    Lines are ordered by symbol then moment across ``parts`` ordered parts (None:
    as many as the session's shuffles have), so within each symbol folder the files in name order list the
    candles by moment. A busy symbol spans several parts instead of one.
    """
    lines = candle_text_df.select("symbol", "moment", candle_line(candle_text_df).alias("value"))
    keys = ["symbol", "moment"]
    ordered = lines.repartitionByRange(*([parts] if parts else []), *keys).sortWithinPartitions("symbol", "moment")
    writer = ordered.select("symbol", "value").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("symbol").text(out)


def read_candle_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read candle lines back: ``symbol`` (from the folder name), ``line``."""
    back = spark.read.format("text").schema("value string, symbol string").load(path)
    return back.select("symbol", F.col("value").alias("line"))


def split_candle_line(line: Column) -> list[Column]:
    """``moment, open, high, low, close`` from the last five fields of a candle line."""
    parts = F.split(line, ",")
    return [F.element_at(parts, k) for k in (-5, -4, -3, -2, -1)]


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths exists, whatever file system it is on."""
    jvm = spark.sparkContext._jvm
    for path in paths:
        place = jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
            raise FileExistsError(f"output folder exists: {path}")


def write_count_lines(counts: DataFrame, key: str, out: str, parts: int | None = None) -> None:
    """Write ``key<TAB>n`` lines in ascending key order into the new folder ``out``.

    Fails before writing when ``out`` exists. String keys are ordered by their
    UTF-8 bytes, numeric keys numerically.
    """
    ordered = counts.repartitionByRange(parts, key) if parts else counts.orderBy(key)
    if parts:
        ordered = ordered.sortWithinPartitions(key)
    ordered.select(F.concat_ws("\t", F.col(key).cast("string"), F.col("n").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(out)


def read_count_lines(spark: SparkSession, path: str, key: str, key_type: str = "string") -> DataFrame:
    """Read ``key<TAB>n`` lines back into ``key, n``."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(parts[0].cast(key_type).alias(key), parts[1].cast("bigint").alias("n"))


def write_matrix(
    cells: DataFrame,
    n_rows: int,
    n_cols: int,
    out: str,
    tag: str | None = "",
    value_text: Column | None = None,
    parts: int | None = None,
    compression: str = "none",
) -> None:
    """Write a sparse matrix as ``out/size`` and ``out/data``, replacing both.

    ``value_text`` formats ``v``; by default the shortest round-trip decimal. Cell lines take
    about a third of the space with the ``compression`` ``gzip``, which readers recognise.
    """
    spark = cells.sparkSession
    text = value_text if value_text is not None else F.col("v").cast("string")
    lines = cells.select(
        F.concat_ws(
            "\t",
            F.lit(tag or ""),
            F.col("i").cast("string"),
            F.col("j").cast("string"),
            F.coalesce(text, F.lit("")),
        ).alias("value")
    )
    if parts:
        lines = lines.repartition(parts)
    lines.write.mode("overwrite").text(f"{out}/data", compression=compression)
    spark.createDataFrame([(f"{int(n_rows)}\t{int(n_cols)}",)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{out}/size")
