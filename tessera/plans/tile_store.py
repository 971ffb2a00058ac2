"""Matrices stored so that any rectangle of one can be read without the rest.

Cells lie in the order of a Z-shaped curve through their matrix. Neighbours on it are
neighbours in both directions, so each stretch of a file covers a compact area, and the
statistics of its row groups let a reader skip those outside a rectangle, wide or tall.

Every run writes a version of its own. Readers see it once its shapes are stored, which
happens last, and then no longer see the version before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tiles on each side of a matrix.
TILES = 10
#: Steps of the curve on each side of a matrix, as a power of two.
CURVE_BITS = 16
#: Shifts and masks that put a zero before every bit of a 16-bit number.
SPREAD = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))

CELLS = "matrix string, bi int, bj int, i bigint, j bigint, v double"
SHAPES = "matrix string, n_rows bigint, n_cols bigint, version string, number bigint"


def _spread_bits(number: Column) -> Column:
    for shift, mask in SPREAD:
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask).cast("bigint"))
    return number


def curve_place(i: Column, j: Column, n_rows: Column, n_cols: Column) -> Column:
    """Where a cell lies on the curve through a matrix of that shape."""
    steps = 1 << CURVE_BITS
    down, across = (F.floor(at / size * steps).cast("bigint") for at, size in ((i, n_rows), (j, n_cols)))
    return F.shiftleft(_spread_bits(down), 1).bitwiseOR(_spread_bits(across))


def _tile(at: Column, size: Column) -> Column:
    return F.floor(at / F.ceil(size / TILES)).cast("int")


def write_tiles(cells: DataFrame, sizes: DataFrame, root: str, row_group_bytes: int = 16 << 20) -> None:
    """Store clean cells (``matrix, i, j, v``) with their shapes (``matrix, n_rows, n_cols``) under ``root``.

    What was stored there before is no longer read, and its files stay for readers that began earlier.
    Cells are dealt out by ranges of the curve, so one very large matrix is written by many tasks.
    Smaller row groups let readers skip more, but cost more to list.
    """
    spark = cells.sparkSession
    shapes = sizes.select("matrix", F.col("n_rows").cast("bigint"), F.col("n_cols").cast("bigint"))
    placed = cells.join(shapes, "matrix").select(
        "matrix",
        _tile(F.col("i"), F.col("n_rows")).alias("bi"),
        _tile(F.col("j"), F.col("n_cols")).alias("bj"),
        F.col("i").cast("bigint").alias("i"),
        F.col("j").cast("bigint").alias("j"),
        "v",
        curve_place(F.col("i"), F.col("j"), F.col("n_rows"), F.col("n_cols")).alias("place"),
    )
    order = ["matrix", "place", "i", "j"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place")
    version = uuid.uuid4().hex
    ordered.write.option("parquet.block.size", row_group_bytes).parquet(f"{root}/cells/{version}")
    number = (_versions(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    stamped = shapes.withColumns({"version": F.lit(version), "number": F.lit(number).cast("bigint")})
    # One file, so that all shapes of a version appear at once.
    stamped.coalesce(1).write.mode("append").parquet(f"{root}/shapes")


def _versions(spark: SparkSession, root: str) -> DataFrame:
    # Makes the folder of a new store, and adds nothing to that of an old one.
    spark.createDataFrame([], SHAPES).write.mode("ignore").parquet(f"{root}/shapes")
    return spark.read.schema(SHAPES).parquet(f"{root}/shapes")


def stored_shapes(spark: SparkSession, root: str) -> DataFrame:
    """``matrix, n_rows, n_cols`` and ``version`` of the matrices that are stored now."""
    shapes = spark.read.schema(SHAPES).parquet(f"{root}/shapes")
    newest = shapes.agg(F.max_by("version", F.struct("number", "version"))).first()[0]
    return shapes.where(F.col("version") == newest).drop("number")


def read_tiles(spark: SparkSession, root: str) -> DataFrame:
    """All stored cells: ``matrix, bi, bj, i, j, v``."""
    found = stored_shapes(spark, root).select("version").first()
    if found is None:
        return spark.createDataFrame([], CELLS)
    return spark.read.schema(CELLS).parquet(f"{root}/cells/{found[0]}")


def read_rectangle(spark: SparkSession, root: str, matrix: str, rows: tuple[int, int], cols: tuple[int, int]) -> DataFrame:
    """The cells of one matrix in the rows and columns from the first number up to, but without, the second."""
    inside = (F.col("i") >= rows[0]) & (F.col("i") < rows[1]) & (F.col("j") >= cols[0]) & (F.col("j") < cols[1])
    return read_tiles(spark, root).where((F.col("matrix") == matrix) & inside)
