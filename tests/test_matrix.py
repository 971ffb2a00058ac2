"""Sparse products, cleaning, reports and the matrix file format."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import matrix as M
from tessera.plans.jobs import run_multiply
from tessera.sinks.files import write_matrix
from tessera.sources.matrix_files import read_matrix_folder
from tessera.session import scratch_path


def mat(spark, dense):
    a = np.asarray(dense, dtype=float)
    cells = [(int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    df = spark.createDataFrame(cells, "i bigint, j bigint, v double")
    return M.Matrix(df, a.shape[0], a.shape[1])


def cells_of(m):
    return {(r.i, r.j): r.v for r in m.cells.collect()}


def dense_of(m):
    out = np.zeros((m.n_rows, m.n_cols))
    for (i, j), v in cells_of(m).items():
        out[i, j] = v
    return out


@pytest.mark.parametrize("groups", [None, 1, 2, 3, 5])
def test_fixture_products(spark, groups):
    def mul(a, b):
        return M.multiply(a, b) if groups is None else M.multiply_blocked(a, b, groups)

    c = mul(mat(spark, [[1, 1], [0, 3]]), mat(spark, [[2, 4], [-2, 5]]))
    assert cells_of(c) == {(0, 1): 9.0, (1, 0): -6.0, (1, 1): 15.0}
    eye = mul(mat(spark, np.eye(3)), mat(spark, np.eye(3)))
    assert cells_of(eye) == {(0, 0): 1.0, (1, 1): 1.0, (2, 2): 1.0}
    rect = mul(mat(spark, [[1, 2, 3], [0, 0, 4]]), mat(spark, [[1], [0], [2]]))
    assert cells_of(rect) == {(0, 0): 7.0, (1, 0): 8.0} and (rect.n_rows, rect.n_cols) == (2, 1)
    none = mul(mat(spark, [[1, 0], [0, 0]]), mat(spark, [[0, 0], [0, 1]]))
    assert cells_of(none) == {} and (none.n_rows, none.n_cols) == (2, 2)
    with pytest.raises(ValueError):
        mul(mat(spark, np.ones((2, 3))), mat(spark, np.ones((2, 2))))


def test_blocked_equals_numpy_on_random(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(-3, 4, size=(13, 17)) * (rng.random((13, 17)) < 0.3)
    b = rng.integers(-3, 4, size=(17, 11)) * (rng.random((17, 11)) < 0.3)
    a[:, 4] = 2  # a dense contraction column
    b[4, :] = 3  # meeting a dense row
    want = a @ b
    for groups in (1, 4, 10, 40):
        got = dense_of(M.multiply_blocked(mat(spark, a), mat(spark, b), groups))
        assert np.array_equal(got, want)
    partials = M.block_partials(mat(spark, a), mat(spark, b), 4).groupBy("i", "j").agg(F.sum("partial").alias("v"))
    total = np.zeros_like(want, dtype=float)
    for r in partials.collect():
        total[r.i, r.j] = r.v
    assert np.array_equal(total, want)
    assigned = M.block_assign(mat(spark, a), mat(spark, b), 4)
    assert assigned.count() == 4 * (np.count_nonzero(a) + np.count_nonzero(b))


def test_gram_eigen_and_nnz_estimate(spark):
    rng = np.random.default_rng(3)
    b = rng.integers(-9, 10, size=(60, 8)) * (rng.random((60, 8)) < 0.4)
    b[:30, 3] = 9  # a half-filled column gives the Gram matrix a clear leading eigenvalue
    g = M.gram(mat(spark, b))
    assert np.array_equal(dense_of(g), b.T @ b)
    lam = M.dominant_eigenvalue_of_gram(mat(spark, b))
    assert abs(lam - np.linalg.eigvalsh(b.T @ b)[-1]) <= 1e-6 * lam
    # its leading vector is at right angles to the vector of ones
    assert abs(M.dominant_eigenvalue_of_gram(mat(spark, np.array([[1, -1], [1, 0], [0, 1]]))) - 3) <= 1e-6
    with pytest.raises(ArithmeticError):
        M.dominant_eigenvalue_of_gram(mat(spark, b), most_steps=1)
    a = rng.integers(1, 3, size=(40, 60)) * (rng.random((40, 60)) < 0.1)
    est = M.product_nnz_estimate(mat(spark, a), mat(spark, b)).first()
    exact = int(np.count_nonzero((a != 0).astype(int) @ (b != 0).astype(int)))
    assert abs(est.nnz_est - exact) <= 0.1 * exact
    assert est.pairs == int(((a != 0).sum(axis=0) * (b != 0).sum(axis=1)).sum())


def test_cleaning_and_reasons(spark):
    # made-up cell lines: unknown matrix, null and NaN values, indices outside the shape, repeats
    rows = [
        ("a", "A", 0, 0, 1.5), ("a", "A", 0, 0, 1.5), ("a", "", 0, 0, 1.5), ("a", "A", 0, 0, 2.0),
        ("a", "A", 1, 1, 0.0), ("a", "A", 1, 2, -0.0), ("a", None, 0, 1, None), ("a", "A", 0, 2, float("nan")),
        ("a", "A", -1, 0, 1.0), ("a", "A", 0, 3, 1.0), ("z", "A", 0, 0, 1.0), ("a", "A", 1, 0, 3.0), ("a", "A", 1, 0, -3.0),
    ]
    entries = spark.createDataFrame(rows, "matrix string, tag string, i bigint, j bigint, v double")
    sizes = spark.createDataFrame([("a", 2, 3)], "matrix string, n_rows bigint, n_cols bigint")
    reasons = [r.reason for r in M.with_reject_reason(entries, sizes).collect()]
    assert reasons.count(M.REJECT_UNKNOWN) == 1 and reasons.count(M.REJECT_VALUE) == 2 and reasons.count(M.REJECT_RANGE) == 2
    clean = {(r.i, r.j): r.v for r in M.clean_cells(entries, sizes).collect()}
    assert clean == {(0, 0): 3.5}
    report = M.density_report(entries, sizes).first()
    assert (report.nnz, report.rejected, report.min_v, report.max_v) == (1, 4, 3.5, 3.5)
    summed = {(r.matrix, r.i, r.j): (r.v, r.copies) for r in M.sum_repeats(entries).collect()}
    assert summed[("a", 0, 0)] == (6.5, 4) and ("a", 1, 0) not in summed
    kept = M.drop_zeros(entries).collect()
    assert len(kept) == len(rows) - 3 and any(r.v != r.v for r in kept)
    sides = [r.side for r in M.split_by_tag(entries).collect()]
    assert sides.count("right") == 2


def test_matrix_files_roundtrip(spark):
    m = mat(spark, [[1.25, 0, -0.5], [0, 1e-9, 3]])
    out = scratch_path(spark, "test-matrix")
    c = run_multiply(m, mat(spark, [[1], [2], [0.5]]), out)
    back = read_matrix_folder(spark, out)
    assert (back.n_rows, back.n_cols) == (2, 1)
    assert {(r.tag, r.i, r.j, r.v) for r in back.cells.collect()} == {("C", i, j, v) for (i, j), v in cells_of(c).items()}
    out2 = scratch_path(spark, "test-matrix-fixed")
    write_matrix(m.cells, 2, 3, out2, tag="", value_text=F.format_string("%.3f", F.col("v")))
    lines = sorted(r.value for r in spark.read.text(f"{out2}/data").collect())
    assert "\t1\t1\t0.000" in lines and "\t0\t0\t1.250" in lines
    assert read_matrix_folder(spark, out2).cells.where(F.col("tag").isNull()).count() == 4


def test_dense_gram_blocks_equal_row_products(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").where(F.col("embedding").isNotNull())
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1000).cast("double"))
    by_rows = {(r.i, r.j): r.v for r in M.gram_of_rows(emb, "vec_id", scaled).collect()}
    by_blocks = {(r.i, r.j): r.v for r in M.gram_of_rows_blocks(emb.repartition(5), scaled).collect()}
    assert by_rows == by_blocks and len(by_rows) == 64 * 64
    # made-up rows with a null element and a null row
    small = spark.createDataFrame([([1.0, None, 2.0],), ([0.0, 3.0, 1.0],), (None,)], "vals array<double>")
    got = {(r.i, r.j): r.v for r in M.gram_of_rows_blocks(small, F.col("vals")).collect()}
    e = np.array([[1.0, 0.0, 2.0], [0.0, 3.0, 1.0]])
    want = {(i, j): float(v) for (i, j), v in np.ndenumerate(e.T @ e) if v != 0}
    assert got == want


def test_product_job_counts_rejected_lines(spark, sf001):
    from tessera.plans.jobs import run_multiply_from_lines

    entries = spark.read.parquet(f"{sf001}/matrix_entries.parquet")
    sizes = spark.read.parquet(f"{sf001}/matrix_sizes.parquet")
    out = scratch_path(spark, "test-product-job")
    report = run_multiply_from_lines(entries, sizes, "a", "b", out)
    want = M.with_reject_reason(entries.where(F.col("matrix").isin("a", "b")), sizes).where(F.col("reason").isNotNull()).count()
    assert report.rejected == want
    product = read_matrix_folder(spark, out)
    assert (product.n_rows, product.n_cols) == (20, 20) and product.cells.count() > 0
    with pytest.raises(ValueError):
        run_multiply_from_lines(entries, sizes, "a", "a", scratch_path(spark, "test-product-bad"))


def test_unequal_rows_multiply_as_if_padded_with_zeros(spark):
    rows = [([1.0],), ([2.0, None, 3.0],), (None,), ([],), ([4.0, 5.0],)]
    df = spark.createDataFrame(rows, "vals array<double>").coalesce(1)
    padded = np.array([[1, 0, 0], [2, 0, 3], [4, 5, 0]])
    got = {(r.i, r.j): r.v for r in M.gram_of_rows_blocks(df, F.col("vals")).collect()}
    want = padded.T @ padded
    assert got == {(i, j): want[i, j] for i in range(3) for j in range(3) if want[i, j]}
