"""Dense tile products and least squares against NumPy and the plain product."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import matrix as M
from tessera.operators import tiles
from tessera.operators.least_squares import least_squares_rows
from tessera.operators.tiles import multiply_dense_tiles
from tessera.plans.jobs import run_multiply
from tessera.sources.matrix_files import read_matrix_folder


def matrix_of(spark, values):
    i, j = np.nonzero(values)
    rows = [(int(r), int(c), float(values[r, c])) for r, c in zip(i, j, strict=True)]
    return M.Matrix(spark.createDataFrame(rows, "i bigint, j bigint, v double"), *values.shape)


def dense(product):
    out = np.zeros((product.n_rows, product.n_cols))
    for row in product.cells.collect():
        out[row.i, row.j] = row.v
    return out


@pytest.fixture(scope="module")
def operands():
    draw = np.random.default_rng(7)
    a, b = draw.integers(-9, 10, (23, 37)).astype(float), draw.integers(-9, 10, (37, 11)).astype(float)
    a[8:16, 8:24] = 0  # a tile without cells
    b[16:24] = 0
    b[20, 3] = 5  # a tile with one
    return a, b


@pytest.mark.parametrize("side", [1, 8, 10, 37, 500])
def test_tile_product_equals_plain_product(spark, operands, side):
    a, b = operands
    found = multiply_dense_tiles(matrix_of(spark, a), matrix_of(spark, b), side)
    assert (found.n_rows, found.n_cols) == (23, 11)
    assert (dense(found) == a @ b).all()
    assert found.cells.where("v = 0").count() == 0


def test_more_result_tiles_than_a_task_holds(spark, operands, monkeypatch):
    monkeypatch.setattr("tessera.operators.tiles.HELD_TILES", 2)
    a, b = operands
    assert (dense(multiply_dense_tiles(matrix_of(spark, a), matrix_of(spark, b), 4)) == a @ b).all()


def test_absent_cells_add_nothing_to_infinite_ones(spark):
    a, b = np.array([[np.inf, 2.0, 0.0], [0.0, 3.0, 1.0]]), np.array([[0.0, 1.0], [4.0, 0.0], [-np.inf, 5.0]])
    a, b = matrix_of(spark, a), matrix_of(spark, b)
    plain = sorted(map(tuple, M.multiply(a, b).cells.collect()))
    assert sorted(map(tuple, multiply_dense_tiles(a, b, 2).cells.collect())) == plain
    assert plain == [(0, 0, 8.0), (0, 1, np.inf), (1, 0, -np.inf), (1, 1, 5.0)]


@pytest.mark.parametrize("side", [3, 8, 100])
def test_blocks_summed_whole_equal_plain_product(spark, operands, side):
    a, b = operands
    found = tiles.multiply_by_blocks(matrix_of(spark, a), matrix_of(spark, b), side)
    assert (dense(found) == a @ b).all()
    assert found.cells.where("v = 0").count() == 0


def test_products_with_many_terms_shuffle_no_terms(spark, monkeypatch):
    full = matrix_of(spark, np.ones((120, 120)))
    monkeypatch.setattr(tiles, "multiply", None)  # the join of single cells, with a row for every term
    assert (dense(tiles.multiply_by_terms(full, full)) == 120).all()


def test_product_job_sums_many_terms_by_blocks(spark, monkeypatch, tmp_path):
    full = matrix_of(spark, np.full((110, 110), 0.5))
    monkeypatch.setattr(M, "multiply", None)
    monkeypatch.setattr(tiles, "multiply", None)
    run_multiply(full, full, str(tmp_path / "product"))
    written = read_matrix_folder(spark, str(tmp_path / "product"))
    assert (dense(M.Matrix(written.cells, written.n_rows, written.n_cols)) == 27.5).all()


@pytest.mark.parametrize("shape", [(20_000, 1_000), (1_000, 20_000), (3, 5), (5_000, 6_000), (0, 4)])
def test_narrow_results_are_cut_into_long_blocks(shape):
    height, width = tiles.block_shape(*shape, 2_048)
    assert height * width <= 2_048**2
    assert -(-shape[0] // height) * -(-shape[1] // width) <= max(-(-shape[0] * shape[1] // 2_048**2), 9)


def test_product_job_compresses_its_cell_lines_on_request(spark, operands, tmp_path):
    a, b = operands
    run_multiply(matrix_of(spark, a), matrix_of(spark, b), str(tmp_path / "product"), compression="gzip")
    assert {part.suffix for part in (tmp_path / "product/data").glob("part-*")} == {".gz"}
    written = read_matrix_folder(spark, str(tmp_path / "product"))
    assert (dense(M.Matrix(written.cells, written.n_rows, written.n_cols)) == a @ b).all()


def test_shapes_must_agree(spark, operands):
    a = matrix_of(spark, operands[0])
    with pytest.raises(ValueError, match="shapes"):
        multiply_dense_tiles(a, a)
    with pytest.raises(ValueError, match="shapes"):
        least_squares_rows(a, a)


def test_least_squares_equals_direct_solution(spark):
    draw = np.random.default_rng(3)
    a = draw.normal(size=(5, 60)) * (draw.random((5, 60)) < 0.4)
    b = draw.normal(size=(60, 8)) * (draw.random((60, 8)) < 0.3)
    a[2] = 0  # no cell, so no result
    b[:, 5] = 0
    b[:, 6] = 2 * b[:, 1]  # columns that depend on each other
    b[:, 7] *= 1000
    a[4] = 0
    a[4, 59], b[59] = 1.0, 0.0  # a row that no column explains
    found = {(r.i, r.j): r.x for r in least_squares_rows(matrix_of(spark, a), matrix_of(spark, b)).collect()}
    wanted = np.linalg.solve(b.T @ b + np.eye(8), b.T @ a.T).T
    assert set(found) == {(i, j) for i in (0, 1, 3, 4) for j in range(8) if j != 5}
    for (i, j), x in found.items():
        assert abs(x - wanted[i, j]) <= 1e-8 * max(np.abs(wanted[i]).max(), 1e-9)


def test_least_squares_reports_when_steps_run_out(spark, operands):
    a, b = (matrix_of(spark, m) for m in operands)
    with pytest.raises(ArithmeticError, match="after 1 steps"):
        least_squares_rows(a, b, most_steps=1)
