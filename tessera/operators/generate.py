"""Reproducible random sparse matrices with exact per-band sparsity.

Rows are cut into ``bands`` bands of ``floor(n_rows / bands)`` rows, the last
band taking the rest. A band of ``c`` cells holds exactly ``c - floor(c·s)``
non-zeros when the sparsity ``s`` is at most one half, else ``floor(c·(1 - s))``,
computed in double precision.

Exact counts without a sort: a keyed shuffle puts a band's cells in a random order
that can be worked out for each cell alone. The first cells in it are the chosen ones
(non-zeros of a sparse request, zeros of a dense one):

* sparse requests generate only the chosen cells (``spark.range(nnz)``),
* dense requests enumerate the cells and drop the chosen zeros,

so neither needs a shuffle and the draws do not depend on partitioning.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.draws import nonzero_uniform, shuffled
from tessera.functions.fixed_point import FIXED_PATTERN

CELLS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class MatrixRequest:
    """One generation request; ``draw_key`` None means any draw."""

    n_rows: int
    n_cols: int
    sparsity: float = 0.0
    low: float = 0.0
    high: float = 1.0
    bands: int = 1
    draw_key: int | None = None
    spec_id: int = 0
    tag: str | None = None
    float_format: str = "%.3f"

    def problem(self) -> str | None:
        """First failing check, as in :func:`validate_requests` but for the format, or None."""
        if self.n_rows is None or self.n_cols is None or self.n_rows < 1 or self.n_cols < 1:
            return "shape"
        if self.sparsity is None or math.isnan(self.sparsity) or not 0.0 <= self.sparsity <= 1.0:
            return "sparsity"
        if self.low is None or self.high is None or not self.low < self.high:
            return "range"
        if self.bands is None or self.bands < 1:
            return "bands"
        return None

    def band_rows(self) -> tuple[int, int]:
        """Rows of each early band and of the last band."""
        per = self.n_rows // self.bands
        return per, self.n_rows - (self.bands - 1) * per


def quota(cells: int, sparsity: float) -> int:
    """Non-zero cells of a band of ``cells`` cells at ``sparsity`` (double precision)."""
    if sparsity <= 0.5:
        return cells - int(math.floor(cells * sparsity))
    return int(math.floor(cells * (1.0 - sparsity)))


def validate_requests(specs: DataFrame) -> DataFrame:
    """``spec_id, valid, reason`` with the first failing check of every request.

    Checks in order: shape, sparsity (NaN or outside [0, 1]), range (low >= high),
    bands (< 1), format (not one fixed-point pattern such as ``%.3f``).
    """
    reason = (
        F.when(F.col("n_rows").isNull() | F.col("n_cols").isNull() | (F.col("n_rows") < 1) | (F.col("n_cols") < 1), F.lit("shape"))
        .when(
            F.col("sparsity").isNull() | F.isnan("sparsity") | (F.col("sparsity") < 0) | (F.col("sparsity") > 1),
            F.lit("sparsity"),
        )
        .when(F.col("low").isNull() | F.col("high").isNull() | (F.col("low") >= F.col("high")), F.lit("range"))
        .when(F.col("bands").isNull() | (F.col("bands") < 1), F.lit("bands"))
        .when(~F.coalesce(F.col("float_format").rlike(FIXED_PATTERN), F.lit(False)), F.lit("format"))
    )
    return specs.select("spec_id", reason.isNull().alias("valid"), reason.alias("reason"))


def requests_from_rows(rows) -> list[MatrixRequest]:
    """Requests from collected ``matrix_specs`` rows."""
    return [
        MatrixRequest(
            n_rows=int(r["n_rows"]),
            n_cols=int(r["n_cols"]),
            sparsity=float(r["sparsity"]),
            low=float(r["low"]),
            high=float(r["high"]),
            bands=int(r["bands"]),
            draw_key=None if r["draw_key"] is None else int(r["draw_key"]),
            spec_id=int(r["spec_id"]),
            tag=r["tag"],
            float_format=r["float_format"],
        )
        for r in rows
    ]


def _idiv(a: Column, b: Column) -> Column:
    """Exact integer division (operands are never negative here)."""
    return F.call_function("div", a, b)


def generate(spark: SparkSession, req: MatrixRequest, partitions: int | None = None) -> DataFrame:
    """``i, j, v``: the non-zero cells of one valid request."""
    problem = req.problem()
    if problem is not None:
        raise ValueError(f"invalid request ({problem}): {req}")
    key_value = req.draw_key if req.draw_key is not None else random.getrandbits(62)
    key = F.lit(key_value).cast("bigint")
    per, last_rows = req.band_rows()
    n_cols, bands = req.n_cols, req.bands
    c0, c_last = per * n_cols, last_rows * n_cols
    q0, q_last = quota(c0, req.sparsity), quota(c_last, req.sparsity)
    value = nonzero_uniform(F.lit(req.low), F.lit(req.high), key, F.col("i"), F.col("j"))

    if req.sparsity > 0.5:
        total = (bands - 1) * q0 + q_last
        if total == 0:
            return spark.createDataFrame([], "i bigint, j bigint, v double")
        parts = partitions or total // CELLS_PER_PARTITION + 1
        ids = spark.range(0, total, numPartitions=parts)
        band = F.least(_idiv(F.col("id"), F.lit(q0)), F.lit(bands - 1)) if q0 > 0 else F.lit(bands - 1).cast("bigint")
        rows = ids.withColumn("band", band)
        last = F.col("band") == bands - 1
        rows = rows.withColumn("t", F.col("id") - F.col("band") * q0)
        c = F.when(last, F.lit(c_last)).otherwise(F.lit(c0)).cast("bigint")
        pos = shuffled(F.col("t"), c, F.xxhash64(key, F.lit("pos"), F.col("band")))
        rows = rows.withColumn("pos", pos).withColumn("start_row", F.col("band") * per)
        cells = rows.select(
            (F.col("start_row") + _idiv(F.col("pos"), F.lit(n_cols))).alias("i"),
            (F.col("pos") % n_cols).cast("bigint").alias("j"),
        )
        return cells.select("i", "j", value.alias("v"))

    total_cells = req.n_rows * n_cols
    parts = partitions or total_cells // CELLS_PER_PARTITION + 1
    ids = spark.range(0, total_cells, numPartitions=parts)
    i = _idiv(F.col("id"), F.lit(n_cols))
    rows = ids.withColumn("i", i).withColumn("j", (F.col("id") % n_cols).cast("bigint"))
    band = F.least(_idiv(F.col("i"), F.lit(per)), F.lit(bands - 1)) if per > 0 else F.lit(bands - 1).cast("bigint")
    rows = rows.withColumn("band", band)
    last = F.col("band") == bands - 1
    c = F.when(last, F.lit(c_last)).otherwise(F.lit(c0)).cast("bigint")
    z = F.when(last, F.lit(c_last - q_last)).otherwise(F.lit(c0 - q0)).cast("bigint")
    pos = F.col("id") - F.col("band") * (per * n_cols)
    if q0 == c0 and q_last == c_last:
        return rows.select("i", "j", value.alias("v"))
    is_zero = shuffled(pos, c, F.xxhash64(key, F.lit("pos"), F.col("band"))) < z
    return rows.where(~is_zero).select("i", "j", value.alias("v"))


def random_matrix(
    spark: SparkSession,
    rows: int,
    cols: int,
    sparsity: float = 0.0,
    low: float = 0.0,
    high: float = 1.0,
    seed: int | None = None,
    bands: int = 1,
) -> DataFrame:
    """``i, j, v`` of a random ``rows × cols`` matrix with exact per-band sparsity.

    The same ``seed`` gives the same matrix on any cluster.
    """
    return generate(spark, MatrixRequest(rows, cols, sparsity=sparsity, low=low, high=high, bands=bands, draw_key=seed))


def generate_many(spark: SparkSession, requests: list[MatrixRequest]) -> DataFrame:
    """``spec_id, i, j, v`` for every request (requests are job parameters)."""
    out = None
    for req in requests:
        df = generate(spark, req).select(F.lit(req.spec_id).cast("bigint").alias("spec_id"), "i", "j", "v")
        out = df if out is None else out.unionByName(df)
    if out is None:
        return spark.createDataFrame([], "spec_id bigint, i bigint, j bigint, v double")
    return out


def standin_like(clean: DataFrame, sizes: DataFrame, draw_key: int = 42) -> DataFrame:
    """``matrix, i, j, v``: a random matrix per stored matrix with the same row counts.

    Every clean cell is moved to another column of its row, by a shuffle of the row's
    columns that ``draw_key`` and the row fix. Row ``i`` so keeps exactly its number of non-zeros, no cell
    appears twice and every column can be chosen, with no grouping of rows:
    a row holding a third of all cells is handled like any other. Values are
    uniform in the matrix's ``[min, max]`` value range and never zero.
    """
    key = F.lit(draw_key).cast("bigint")
    ranges = clean.groupBy("matrix").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    cells = clean.select("matrix", "i", "j").join(sizes.select("matrix", "n_cols"), "matrix").join(ranges, "matrix")
    n = F.col("n_cols").cast("bigint")
    column = shuffled(F.col("j"), n, F.xxhash64(key, F.lit("column"), F.col("matrix"), F.col("i")))
    moved = cells.select("matrix", "i", column.alias("j"), "lo", "hi")
    hi_open = F.when(F.col("hi") > F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.abs(F.col("lo")) * 1e-12 + 1e-300)
    v = nonzero_uniform(F.col("lo"), hi_open, key, F.col("matrix"), F.col("i"), F.col("j"))
    v = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(v)
    return moved.select("matrix", "i", "j", v.alias("v"))
