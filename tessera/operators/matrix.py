"""Sparse matrices in coordinate form and their products.

A matrix is a DataFrame of cells ``i, j, v`` (0-based, absent cells are zero)
plus a declared shape. Products are equi-joins on the contraction index
followed by a sum per result cell: the sum is computed partially right after
the join, so only partial sums cross the network, and adaptive execution splits
a contraction index whose row and column are both dense.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.draws import uniform01
from tessera.operators.joins import spread_join
from tessera.session import cut_lineage, scratch_path, store_pass

# Reasons a raw cell line is rejected, in the order they are checked.
REJECT_UNKNOWN = "unknown_matrix"
REJECT_VALUE = "bad_value"
REJECT_RANGE = "out_of_range"


@dataclass(frozen=True)
class Matrix:
    """Cells ``i, j, v`` with unique coordinates and the declared shape."""

    cells: DataFrame
    n_rows: int
    n_cols: int

    @staticmethod
    def from_cells(cells: DataFrame, n_rows: int, n_cols: int, sum_repeats: bool = False) -> "Matrix":
        """Wrap cells; with ``sum_repeats`` repeated coordinates are added into one cell."""
        c = cells.select(F.col("i").cast("bigint"), F.col("j").cast("bigint"), F.col("v").cast("double"))
        if sum_repeats:
            c = drop_zeros(c.groupBy("i", "j").agg(F.sum("v").alias("v")))
        return Matrix(c, int(n_rows), int(n_cols))

    def transpose(self) -> "Matrix":
        return Matrix(self.cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v"), self.n_cols, self.n_rows)


def shapes(sizes: DataFrame) -> dict[str, tuple[int, int]]:
    """Declared shapes from a ``matrix, n_rows, n_cols`` table (one small row per matrix)."""
    return {r["matrix"]: (int(r["n_rows"]), int(r["n_cols"])) for r in sizes.collect()}


# ---------------------------------------------------------------------------
# Cell lines: validation and cleaning


def with_reject_reason(entries: DataFrame, sizes: DataFrame) -> DataFrame:
    """Raw cell rows with ``n_rows, n_cols`` of their matrix and ``reason`` (null if accepted)."""
    joined = entries.join(sizes.select("matrix", "n_rows", "n_cols"), "matrix", "left")
    reason = (
        F.when(F.col("n_rows").isNull(), F.lit(REJECT_UNKNOWN))
        .when(F.col("v").isNull() | F.isnan("v"), F.lit(REJECT_VALUE))
        .when(
            (F.col("i") < 0) | (F.col("i") >= F.col("n_rows")) | (F.col("j") < 0) | (F.col("j") >= F.col("n_cols")),
            F.lit(REJECT_RANGE),
        )
    )
    return joined.withColumn("reason", reason)


def clean_cells(entries: DataFrame, sizes: DataFrame) -> DataFrame:
    """``matrix, i, j, v``: accepted cells, exact repeats once, distinct values added, zeros dropped."""
    return clean_checked(with_reject_reason(entries, sizes))


def clean_checked(checked: DataFrame) -> DataFrame:
    """:func:`clean_cells` from rows already carrying ``reason``."""
    ok = checked.where(F.col("reason").isNull())
    summed = ok.groupBy("matrix", "i", "j").agg(F.sum_distinct("v").alias("v"))
    return summed.where(F.col("v") != 0)


def clean_matrix(entries: DataFrame, sizes: DataFrame, name: str) -> Matrix:
    """The clean cells of one named matrix with its declared shape."""
    shape = shapes(sizes.where(F.col("matrix") == name))
    if name not in shape:
        raise ValueError(f"no declared shape for matrix {name!r}")
    rows, cols = shape[name]
    cells = clean_cells(entries.where(F.col("matrix") == name), sizes.where(F.col("matrix") == name))
    return Matrix(cells.select("i", "j", "v"), rows, cols)


def drop_zeros(cells: DataFrame) -> DataFrame:
    """Drop cells whose ``v`` is exactly zero (0.0 or -0.0) or null; NaN is kept."""
    return cells.where(F.col("v") != 0)


def sum_repeats(entries: DataFrame) -> DataFrame:
    """``matrix, i, j, v, copies``: all values of repeated coordinates added, zero sums dropped."""
    return (
        entries.where(F.col("v").isNotNull())
        .groupBy("matrix", "i", "j")
        .agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("v") != 0)
    )


def operand_side(tag: Column) -> Column:
    """``left`` for the tag ``A`` exactly (case-sensitive, untrimmed), else ``right``."""
    return F.when(tag.eqNullSafe("A"), F.lit("left")).otherwise(F.lit("right"))


def split_by_tag(entries: DataFrame) -> DataFrame:
    """Every row with ``side``, the operand its tag routes it to."""
    return entries.withColumn("side", operand_side(F.col("tag")))


def union_tagged(left: DataFrame, right: DataFrame) -> DataFrame:
    """All cell lines of both operands, repeats kept."""
    return left.unionByName(right)


# ---------------------------------------------------------------------------
# Products


def _check_conformable(a: Matrix, b: Matrix) -> None:
    if a.n_cols != b.n_rows:
        raise ValueError(f"shapes do not agree: {a.n_rows}x{a.n_cols} times {b.n_rows}x{b.n_cols}")


def _joined_terms(a: Matrix, b: Matrix) -> DataFrame:
    left = a.cells.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("av"))
    right = b.cells.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("bv"))
    return spread_join(left, right, "k")


def multiply(a: Matrix, b: Matrix, groups: int | None = None) -> Matrix:
    """``C = A·B`` over the contraction indices present in both; zero sums are absent.

    ``groups`` selects the block-wise product with that many tiles per side;
    None joins directly on the contraction index.
    """
    if groups is not None:
        return multiply_blocked(a, b, groups)
    _check_conformable(a, b)
    terms = _joined_terms(a, b)
    c = terms.groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("v")).where(F.col("v") != 0)
    return Matrix(c, a.n_rows, b.n_cols)


def gram(m: Matrix) -> Matrix:
    """``MᵀM``: a self-product joined on the row index of ``m``.

    The result is symmetric: only pairs with ``i <= j`` are summed, and the
    strict upper triangle is mirrored. A row with very many cells is split over tasks.
    """
    left = m.cells.select(F.col("i").alias("r"), F.col("j").alias("i"), F.col("v").alias("x"))
    right = m.cells.select(F.col("i").alias("r"), "j", F.col("v").alias("y"))
    upper = (
        spread_join(left, right, "r")
        .where(F.col("i") <= F.col("j"))
        .groupBy("i", "j")
        .agg(F.sum(F.col("x") * F.col("y")).alias("v"))
        .where(F.col("v") != 0)
    )
    return Matrix(mirror_upper(upper, "i", "j", "v"), m.n_cols, m.n_cols)


def mirror_upper(upper: DataFrame, a: str, b: str, value: str) -> DataFrame:
    """Both orientations of a symmetric result given its upper triangle (``a <= b``).

    Off-diagonal rows are emitted twice by one ``explode`` in the same pass, so
    the upper triangle is computed once (a ``union`` would compute it twice).
    """
    both = F.when(
        F.col(a) < F.col(b),
        F.array(F.struct(F.col(a).alias("x"), F.col(b).alias("y")), F.struct(F.col(b).alias("x"), F.col(a).alias("y"))),
    ).otherwise(F.array(F.struct(F.col(a).alias("x"), F.col(b).alias("y"))))
    return upper.select(F.explode(both).alias("p"), value).select(
        F.col("p.x").alias(a), F.col("p.y").alias(b), value
    )


def tile_widths(a: Matrix, b: Matrix, groups: int) -> tuple[int, int, int]:
    """Tile widths ``(wi, wk, wj)`` by ceiling division, so every cell lies in a tile."""
    if groups < 1:
        raise ValueError("groups must be at least 1")
    return (
        max(1, math.ceil(a.n_rows / groups)),
        max(1, math.ceil(a.n_cols / groups)),
        max(1, math.ceil(b.n_cols / groups)),
    )


def block_assign(a: Matrix, b: Matrix, groups: int) -> DataFrame:
    """``operand, row, col, v, bi, bj, bk``: each cell copied to the ``groups`` tile products using it."""
    _check_conformable(a, b)
    wi, wk, wj = tile_widths(a, b, groups)
    every = F.sequence(F.lit(0), F.lit(groups - 1))
    a_rows = a.cells.select(
        F.lit("a").alias("operand"),
        F.col("i").alias("row"),
        F.col("j").alias("col"),
        "v",
        F.floor(F.col("i") / wi).cast("int").alias("bi"),
        F.explode(every).alias("bj"),
        F.floor(F.col("j") / wk).cast("int").alias("bk"),
    )
    b_rows = b.cells.select(
        F.lit("b").alias("operand"),
        F.col("i").alias("row"),
        F.col("j").alias("col"),
        "v",
        F.explode(every).alias("bi"),
        F.floor(F.col("j") / wj).cast("int").alias("bj"),
        F.floor(F.col("i") / wk).cast("int").alias("bk"),
    )
    return a_rows.unionByName(b_rows)


def block_partials(a: Matrix, b: Matrix, groups: int) -> DataFrame:
    """``bk, i, j, partial``: per contraction tile, the non-zero partial products."""
    _check_conformable(a, b)
    _, wk, _ = tile_widths(a, b, groups)
    terms = _joined_terms(a, b).withColumn("bk", F.floor(F.col("k") / wk).cast("int"))
    return (
        terms.groupBy("bk", "i", "j")
        .agg(F.sum(F.col("av") * F.col("bv")).alias("partial"))
        .where(F.col("partial") != 0)
    )


def multiply_blocked(a: Matrix, b: Matrix, groups: int = 10) -> Matrix:
    """Block-wise ``A·B`` with ``groups`` tiles per side; equal to :func:`multiply`.

    Each cell of A is replicated to the ``groups`` tiles ``(bi, bj, bk)`` of its
    tile row and each cell of B to those of its tile column, and tiles meet in
    a join on ``(bi, bj, bk, k)``. Replication spreads a hot contraction index
    over ``groups`` join keys at the price of ``groups``-fold input.
    """
    _check_conformable(a, b)
    assigned = block_assign(a, b, groups)
    left = assigned.where(F.col("operand") == "a").select(
        "bi", "bj", "bk", F.col("row").alias("i"), F.col("col").alias("k"), F.col("v").alias("av")
    )
    right = assigned.where(F.col("operand") == "b").select(
        "bi", "bj", "bk", F.col("row").alias("k"), F.col("col").alias("j"), F.col("v").alias("bv")
    )
    terms = left.join(right, ["bi", "bj", "bk", "k"])
    c = terms.groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("v")).where(F.col("v") != 0)
    return Matrix(c, a.n_rows, b.n_cols)


def gram_of_rows(rows: DataFrame, row_id: str, values: Column) -> DataFrame:
    """``i, j, v`` of ``EᵀE`` for a matrix stored one row per record as an array.

    The cells of one row already sit in one record, so the self-join on the
    row index becomes two ``posexplode``s inside the record followed by a
    partially aggregated sum: no join shuffle, only partial Gram cells move.
    Null elements contribute nothing.
    """
    arr = rows.select(row_id, values.alias("vals"))
    one = arr.select("vals", F.posexplode("vals").alias("i", "vi")).where(F.col("vi").isNotNull() & (F.col("vi") != 0))
    two = one.select("i", "vi", F.posexplode("vals").alias("j", "vj")).where(F.col("vj").isNotNull() & (F.col("vj") != 0))
    return (
        two.groupBy(F.col("i").cast("bigint").alias("i"), F.col("j").cast("bigint").alias("j"))
        .agg(F.sum(F.col("vi") * F.col("vj")).alias("v"))
        .where(F.col("v") != 0)
    )


def gram_of_rows_blocks(rows: DataFrame, values: Column) -> DataFrame:
    """``i, j, v`` of ``EᵀE`` for a matrix stored as arrays, one dense product per Arrow batch.

    Each task turns its batches into dense blocks and adds ``blockᵀ·block`` into one
    ``d × d`` table, ``d`` being the longest array; the tables of all tasks are summed by a
    partially aggregated ``groupBy``. Missing and null elements count as zero.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def partial_grams(batches):
        total = np.zeros((0, 0))
        for batch in batches:
            arrays = batch.column(0).drop_null()
            if not len(arrays):
                continue
            lengths = pc.list_value_length(arrays).to_numpy(zero_copy_only=False)
            block = np.zeros((len(arrays), max(lengths.max(), len(total))))
            filled = np.arange(block.shape[1]) < lengths[:, None]
            block[filled] = pc.fill_null(pc.list_flatten(arrays), 0.0).to_numpy(zero_copy_only=False)
            grown = block.T @ block
            grown[: len(total), : len(total)] += total
            total = grown
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "v"])

    partials = rows.select(values.cast("array<double>").alias("vals")).mapInArrow(partial_grams, "i bigint, j bigint, v double")
    return partials.groupBy("i", "j").agg(F.sum("v").alias("v")).where(F.col("v") != 0)


# ---------------------------------------------------------------------------
# Reports


def dominant_eigenvalue_of_gram(m: Matrix, precision: float = 1e-8, most_steps: int = 1000) -> float:
    """Largest eigenvalue of ``MᵀM`` (the squared largest singular value of ``M``).

    The Lanczos method from a hashed random start: a step applies ``M`` and its transpose to
    a distributed vector, so ``MᵀM`` is never formed. Only two numbers a step reach the Spark
    driver, where they make up a small tridiagonal matrix whose largest eigenvalue
    approaches the wanted one. The steps end when its estimated error is at most
    ``precision`` of it. Raises ``ArithmeticError`` if ``most_steps`` do not suffice. A
    matrix without cells gives 0.
    """
    import numpy as np

    cells = cut_lineage(m.cells.select("i", "j", F.col("v").cast("double").alias("v")))
    start = cells.select("j").distinct().select("j", (uniform01(F.lit("start"), F.col("j")) - 0.5).alias("x"))
    length = start.agg(F.sqrt(F.sum(F.col("x") * F.col("x")))).first()[0]
    if not length:
        return 0.0
    state = start.select("j", (F.col("x") / length).alias("now"), F.lit(0.0).alias("before"))
    diagonal: list[float] = []
    beside: list[float] = []
    folder = scratch_path(cells.sparkSession, "eigenvalue")
    for step in range(most_steps):
        turned = cells.join(state.select("j", "now"), "j").groupBy("i").agg(F.sum(F.col("v") * F.col("now")).alias("y"))
        back = cells.join(turned, "i").groupBy("j").agg(F.sum(F.col("v") * F.col("y")).alias("next"))
        state = store_pass(state.join(back, "j"), folder, step)
        diagonal.append(state.agg(F.sum(F.col("next") * F.col("now"))).first()[0])
        rest = F.col("next") - diagonal[-1] * F.col("now") - (beside[-1] if beside else 0.0) * F.col("before")
        length = state.agg(F.sqrt(F.sum(rest * rest))).first()[0]
        values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
        top, error = float(values[-1]), length * abs(vectors[-1, -1])
        if len(values) > 1 and values[-1] > values[-2]:
            error = min(error, error**2 / (values[-1] - values[-2]))
        if error <= precision * top:
            return top
        beside.append(length)
        state = state.select("j", (rest / length).alias("now"), F.col("now").alias("before"))
    raise ArithmeticError(f"no eigenvalue to a precision of {precision} after {most_steps} steps")


def product_nnz_estimate(a: Matrix, b: Matrix, lg_k: int = 12) -> DataFrame:
    """``nnz_est, pairs``: estimated cells of ``A·B`` before computing it, and exact join terms.

    Each row ``k`` of B is summarised by a HyperLogLog sketch of its columns
    (bounded size, merged partially), each row ``i`` of A unions the sketches of
    its ``k``s, and the per-row estimates are added. The work is proportional
    to ``nnz(A)`` sketches, never to the number of joined terms.
    """
    _check_conformable(a, b)
    row_sketch = b.cells.groupBy(F.col("i").alias("k")).agg(
        F.hll_sketch_agg("j", lg_k).alias("sk"), F.count(F.lit(1)).alias("b_cnt")
    )
    a_k = a.cells.select("i", F.col("j").alias("k"))
    joined = a_k.join(row_sketch, "k")
    per_row = joined.groupBy("i").agg(
        F.hll_union_agg("sk", True).alias("u"), F.sum("b_cnt").alias("terms")
    )
    return per_row.agg(
        F.coalesce(F.sum(F.hll_sketch_estimate("u")), F.lit(0)).cast("double").alias("nnz_est"),
        F.coalesce(F.sum("terms"), F.lit(0)).cast("bigint").alias("pairs"),
    )


def density_report(entries: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per declared matrix: shape, clean non-zeros, density, value range and rejected lines."""
    clean = clean_cells(entries, sizes).groupBy("matrix").agg(
        F.count(F.lit(1)).alias("nnz"), F.min("v").alias("min_v"), F.max("v").alias("max_v")
    )
    rejected = (
        with_reject_reason(entries, sizes)
        .where(F.col("reason").isNotNull() & (F.col("reason") != REJECT_UNKNOWN))
        .groupBy("matrix")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    return (
        sizes.select("matrix", "n_rows", "n_cols")
        .join(clean, "matrix", "left")
        .join(rejected, "matrix", "left")
        .select(
            "matrix",
            "n_rows",
            "n_cols",
            F.coalesce("nnz", F.lit(0)).cast("bigint").alias("nnz"),
            (F.coalesce("nnz", F.lit(0)) / (F.col("n_rows").cast("double") * F.col("n_cols"))).cast("double").alias("density"),
            "min_v",
            "max_v",
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        )
    )


def low_rank_factors(m: Matrix, rank: int = 4, iterations: int = 15, reg: float = 0.01, seed: int = 42) -> DataFrame:
    """Fit rank-``rank`` factors to the non-zero cells with alternating least squares.

    Returns every non-zero cell with its reconstruction: ``i, j, v, approx``.
    Factor matrices are distributed by Spark ML's blocked ALS; the checkpoint
    interval bounds lineage across iterations.
    """
    from pyspark.ml.recommendation import ALS

    from tessera.session import shared_root

    shared_root(m.cells.sparkSession)
    data = m.cells.select(F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"), "v")
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="i",
        itemCol="j",
        ratingCol="v",
        seed=seed,
        nonnegative=False,
        coldStartStrategy="nan",
        checkpointInterval=5,
    )
    model = als.fit(data)
    pred = model.transform(data)
    return pred.select(
        F.col("i").cast("bigint").alias("i"),
        F.col("j").cast("bigint").alias("j"),
        "v",
        F.col("prediction").cast("double").alias("approx"),
    )
