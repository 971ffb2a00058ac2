"""Chains of products: their order, their result, and what is refused."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.chain import cheapest_order, multiply_chain, multiply_in_order
from tessera.operators.matrix import Matrix


def matrix(spark, values: np.ndarray) -> Matrix:
    cells = [(int(i), int(j), float(values[i, j])) for i, j in np.argwhere(values)]
    return Matrix(spark.createDataFrame(cells, "i bigint, j bigint, v double"), *values.shape)


def dense(m: Matrix) -> np.ndarray:
    values = np.zeros((m.n_rows, m.n_cols))
    for r in m.cells.collect():
        values[r.i, r.j] = r.v
    return values


@pytest.mark.parametrize("shapes", [(3, 4), (3, 4, 2), (5, 1, 6, 2, 4), (2, 7, 3, 1, 5, 4)])
def test_chain_equals_numpy(spark, shapes):
    random = np.random.default_rng(len(shapes))
    parts = [random.integers(-2, 3, size=shape).astype(float) for shape in zip(shapes, shapes[1:], strict=False)]
    want = np.linalg.multi_dot(parts) if len(parts) > 1 else parts[0]
    np.testing.assert_allclose(dense(multiply_chain([matrix(spark, p) for p in parts])), want)


def test_a_narrow_end_is_multiplied_first(spark):
    # Left to right, two 40 x 40 matrices are multiplied first; from the right, each product is a single column.
    random = np.random.default_rng(1)
    parts = [random.integers(1, 5, size=s).astype(float) for s in ((40, 40), (40, 40), (40, 1))]
    shapes, cells = [p.shape for p in parts], [float(p.size) for p in parts]
    order, terms = cheapest_order(shapes, cells, [40.0**3, 40.0**2])
    assert order == (0, (1, 2)) and terms == pytest.approx(2 * 40**2, rel=0.5) and terms < 40**3
    chain = [matrix(spark, p) for p in parts]
    np.testing.assert_allclose(dense(multiply_in_order(chain, order)), dense(multiply_in_order(chain, ((0, 1), 2))))


def test_one_frequent_index_counts_more_than_shapes():
    # All matrices have one shape, but the first two meet in one full column and row.
    assert cheapest_order([(100, 100)] * 3, [100.0] * 3, [10_000.0, 100.0])[0] == (0, (1, 2))
    assert cheapest_order([(100, 100)] * 3, [100.0] * 3, [100.0, 10_000.0])[0] == ((0, 1), 2)


def test_shapes_are_checked_before_anything_runs(spark):
    wrong = [Matrix(None, 2, 3), Matrix(None, 3, 4), Matrix(None, 5, 2)]
    with pytest.raises(ValueError, match="matrix 2 has 4 columns, but matrix 3 has 5 rows"):
        multiply_chain(wrong)
    with pytest.raises(ValueError, match="at least one"):
        multiply_chain([])


def test_an_empty_matrix_gives_an_empty_product(spark):
    one, none = matrix(spark, np.ones((2, 2))), matrix(spark, np.zeros((2, 2)))
    assert multiply_chain([one, none, one]).cells.count() == 0
