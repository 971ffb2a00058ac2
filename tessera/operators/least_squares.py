"""Regularised least squares for many right-hand sides at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.matrix import Matrix, gram, multiply
from tessera.operators.tiles import multiply_dense_tiles
from tessera.session import cut_lineage


def least_squares_rows(a: Matrix, b: Matrix, penalty: float = 1.0, precision: float = 1e-10, most_steps: int = 500) -> DataFrame:
    """Express every row of ``a`` as a combination of the columns of ``b``.

    For each row ``y`` of ``a``, ``x`` minimises ``|b·x − y|² + penalty·|x|²``, which solves
    ``(bᵀb + penalty·I)·x = bᵀy``. Returns ``i, j, x`` for every row ``i`` of ``a`` with a cell
    and every column ``j`` of ``b`` with one; all other elements are zero.

    ``bᵀb`` is formed once and may have as many columns as Spark can join. The method of
    conjugate gradients then improves all rows together: one product of two distributed
    matrices a step. Scaling by the diagonal keeps columns of unequal length from slowing it
    down. It ends when what is left of every right-hand side is at most ``precision`` of its
    length, and raises ``ArithmeticError`` if ``most_steps`` do not suffice.
    """
    if a.n_cols != b.n_rows:
        raise ValueError(f"shapes do not agree: {a.n_rows}x{a.n_cols} and {b.n_rows}x{b.n_cols}")
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    squares = gram(b).cells
    used = cut_lineage(b.cells.select("j").distinct())
    identity = used.select(F.col("j").alias("i"), "j", F.lit(float(penalty)).alias("v"))
    system = Matrix.from_cells(cut_lineage(squares.unionByName(identity).groupBy("i", "j").agg(F.sum("v").alias("v"))), b.n_cols, b.n_cols)
    scale = system.cells.where("i = j").select("j", F.col("v").alias("scale"))

    right = multiply(a, b).cells.withColumnRenamed("v", "rest")
    wanted = a.cells.select("i").distinct().select("i", F.explode(F.expr(f"sequence(0L, {b.n_cols - 1}L)")).alias("j"))
    rows = Window.partitionBy("i")
    state = wanted.join(scale, "j").join(right, ["i", "j"], "left").select(
        "i", "j", "scale", F.lit(0.0).alias("x"), F.coalesce("rest", F.lit(0.0)).alias("rest")
    )
    state = state.withColumn("way", F.col("rest") / F.col("scale"))
    state = state.withColumn("size", F.sum(F.col("rest") * F.col("way")).over(rows))
    state = cut_lineage(state.withColumn("first", F.col("size")))
    for _ in range(most_steps):
        if not state.where(F.col("size") > precision**2 * F.col("first")).limit(1).count():
            return state.select("i", "j", "x")
        ways = Matrix(state.where("way <> 0").select("i", "j", F.col("way").alias("v")), a.n_rows, b.n_cols)
        turned = multiply_dense_tiles(ways, system).cells.withColumnRenamed("v", "turned")
        step = state.join(turned, ["i", "j"], "left").withColumn("turned", F.coalesce("turned", F.lit(0.0)))
        # A finished row has no way left to go.
        length = F.coalesce(F.try_divide("size", F.sum(F.col("way") * F.col("turned")).over(rows)), F.lit(0.0))
        step = step.withColumn("length", length)
        step = step.withColumn("x", F.col("x") + F.col("length") * F.col("way"))
        step = step.withColumn("rest", F.col("rest") - F.col("length") * F.col("turned"))
        step = step.withColumn("next", F.sum(F.col("rest") * F.col("rest") / F.col("scale")).over(rows))
        onward = F.coalesce(F.try_divide("next", "size"), F.lit(0.0))
        step = step.withColumn("way", F.col("rest") / F.col("scale") + onward * F.col("way"))
        state = cut_lineage(step.select("i", "j", "scale", "x", "rest", "way", F.col("next").alias("size"), "first"))
    raise ArithmeticError(f"no solution to a precision of {precision} after {most_steps} steps")
