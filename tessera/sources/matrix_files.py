"""Reader for sparse matrices stored as ``<dir>/size`` and ``<dir>/data``.

``size`` holds one line ``rows<TAB>cols`` (a plain file or a one-file folder);
``data`` holds ``tag<TAB>i<TAB>j<TAB>v`` lines. An empty tag or value reads as
null. The cells stay distributed; only the one-line shape is read on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = "tag string, i bigint, j bigint, v double"


@dataclass(frozen=True)
class StoredMatrix:
    """Cells ``tag, i, j, v`` as written, with the shape from the size file."""

    cells: DataFrame
    n_rows: int
    n_cols: int


def read_shape(spark: SparkSession, folder: str) -> tuple[int, int]:
    """``(rows, cols)`` from ``<folder>/size``."""
    line = spark.read.text(f"{folder}/size").where(F.length("value") > 0).first()
    if line is None:
        raise ValueError(f"empty size file in {folder}")
    rows, cols = line["value"].strip().split("\t")
    return int(rows), int(cols)


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The tagged cell lines of ``<folder>/data`` as ``tag, i, j, v``."""
    return (
        spark.read.option("sep", "\t")
        .option("mode", "PERMISSIVE")
        .option("quote", "")
        .option("nanValue", "NaN")
        .schema(CELL_SCHEMA)
        .csv(f"{folder}/data")
    )


def read_matrix_folder(spark: SparkSession, folder: str) -> StoredMatrix:
    """Read one stored matrix folder."""
    rows, cols = read_shape(spark, folder)
    return StoredMatrix(read_cells(spark, folder), rows, cols)


def read_matrix_folders(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """``matrix, tag, i, j, v, n_rows, n_cols`` for the named folders under ``root``."""
    out = None
    for name in names:
        m = read_matrix_folder(spark, f"{root}/{name}")
        df = m.cells.select(
            F.lit(name).alias("matrix"),
            "tag",
            "i",
            "j",
            "v",
            F.lit(m.n_rows).cast("bigint").alias("n_rows"),
            F.lit(m.n_cols).cast("bigint").alias("n_cols"),
        )
        out = df if out is None else out.unionByName(df)
    if out is None:
        raise ValueError("no matrix folders given")
    return out
