"""Reader for delivered trade CSV files, by position.

Each file starts with a header line that is skipped unread; the first five
fields are ``symbol, board, moment, deal_id, price`` and later fields are
ignored. Quote marks are ordinary characters. Empty fields read as null and ``NaN`` as NaN. Numbers that cannot be
read are not dropped silently: the line is kept with a null in that field, and
:func:`unreadable_lines` reports it with its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RAW_SCHEMA = "symbol string, board string, moment string, deal_id_text string, price_text string"


def read_trade_csv(spark: SparkSession, folder: str) -> DataFrame:
    """``symbol, board, moment, deal_id, price, bad_number, file, fields`` for every data line.

    Files are found at any depth under ``folder`` (deliveries are usually
    nested by date).

    Numbers are read as text and typed with ``try_cast`` so one malformed line
    never fails the scan; ``bad_number`` flags a non-empty field that is not a
    number. ``file`` is the URI of the line's file and ``fields`` the five fields as they
    stand there, joined by commas.
    """
    raw = (
        spark.read.option("header", "true")
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .schema(_RAW_SCHEMA)
        .csv(folder)
    )
    deal = F.col("deal_id_text").try_cast("bigint")
    price = F.col("price_text").try_cast("double")
    bad = (F.col("deal_id_text").isNotNull() & deal.isNull()) | (F.col("price_text").isNotNull() & price.isNull())
    return raw.select(
        "symbol",
        "board",
        "moment",
        deal.alias("deal_id"),
        price.alias("price"),
        bad.alias("bad_number"),
        F.col("_metadata.file_path").alias("file"),
        F.array_join(F.array(*raw.columns), ",", "").alias("fields"),
    )


def unreadable_lines(scanned: DataFrame) -> DataFrame:
    """The scanned lines whose deal id or price could not be read as a number."""
    return scanned.where(F.col("bad_number"))
