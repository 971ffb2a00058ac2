"""Random matrices read as an input table."""

from __future__ import annotations

from collections import Counter

import pytest

from tessera.operators.generate import MatrixRequest, quota
from tessera.sources.random_matrix import RandomMatrixSource, read_random_matrix


def load(spark, **options):
    spark.dataSource.register(RandomMatrixSource)
    return spark.read.format("random_matrix").options(**options).load()


@pytest.mark.parametrize("sparsity", [0.0, 0.3, 0.5, 0.51, 0.9, 1.0])
@pytest.mark.parametrize("bands", [1, 4, 20])
def test_every_band_has_its_exact_number_of_cells(spark, sparsity, bands):
    request = MatrixRequest(n_rows=18, n_cols=7, sparsity=sparsity, low=-2.0, high=3.0, bands=bands, draw_key=5)
    rows = read_random_matrix(spark, request).collect()
    assert len({(r.i, r.j) for r in rows}) == len(rows)
    assert all(0 <= r.i < 18 and 0 <= r.j < 7 and -2 <= r.v < 3 and r.v != 0 for r in rows)
    per_band, last_band = request.band_rows()
    found = Counter(min(r.i // per_band, bands - 1) if per_band else bands - 1 for r in rows)
    for band in range(bands):
        height = last_band if band == bands - 1 else per_band
        assert found[band] == quota(height * 7, sparsity)


@pytest.mark.parametrize("sparsity", [0.2, 0.8])
def test_the_split_does_not_change_the_cells(spark, sparsity):
    options = {"n_rows": 300, "n_cols": 40, "sparsity": sparsity, "bands": 3, "draw_key": 11}
    whole, split = load(spark, **options), load(spark, **options, cells_per_partition=700)
    assert split.rdd.getNumPartitions() > 1 == whole.rdd.getNumPartitions()
    cells = sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, split.collect())) == cells
    assert sorted(map(tuple, split.where("i between 20 and 30").collect())) == [c for c in cells if 20 <= c[0] <= 30]
    assert sorted(map(tuple, load(spark, **options | {"draw_key": 12}).collect())) != cells


def test_any_cell_may_be_chosen_and_values_are_uniform(spark):
    chosen, values = Counter(), []
    for key in range(60):
        for r in load(spark, n_rows=4, n_cols=5, sparsity=0.75, draw_key=key).collect():
            chosen[r.i, r.j] += 1
            values.append(r.v)
    assert len(chosen) == 20 and max(chosen.values()) < 35  # 15 expected
    assert 0.42 < sum(values) / len(values) < 0.58 and min(values) < 0.05 and max(values) > 0.95


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"n_rows": 0},
        {"n_rows": 3, "sparsity": 1.1},
        {"n_rows": 3, "sparsity": "nan"},
        {"n_rows": 3, "low": 1},
        {"n_rows": 3, "bands": 0},
        {"n_rows": "three"},
        {"n_rows": 3, "columns": 4},
    ],
)
def test_impossible_requests_are_refused(spark, options):
    with pytest.raises(Exception, match="invalid request|missing|unknown options|invalid literal"):
        load(spark, **options).collect()
