"""Random matrix generation: exact quotas, reproducibility and validation."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from tessera.functions.draws import shuffled_places
from tessera.operators import generate as G


@pytest.mark.parametrize(
    "sparsity,bands,quotas",
    [(0.0, 1, [100]), (0.25, 1, [75]), (0.25, 3, [23, 23, 30]), (0.75, 3, [7, 7, 10]), (0.9, 1, [9]), (1.0, 1, [0])],
)
def test_quotas_per_band(spark, sparsity, bands, quotas):
    req = G.MatrixRequest(10, 10, sparsity=sparsity, low=-1.0, high=1.0, bands=bands, draw_key=11)
    cells = G.generate(spark, req).collect()
    per = 10 // bands
    counts = collections.Counter(min(r.i // per, bands - 1) for r in cells)
    assert [counts.get(b, 0) for b in range(bands)] == quotas
    assert len({(r.i, r.j) for r in cells}) == len(cells)
    assert all(-1.0 <= r.v < 1.0 and r.v != 0 for r in cells)


def test_reproducible_whatever_the_split(spark):
    for s in (0.3, 0.8):
        req = G.MatrixRequest(37, 23, sparsity=s, low=0.0, high=5.0, bands=4, draw_key=99)
        one = sorted(tuple(r) for r in G.generate(spark, req, partitions=1).collect())
        many = sorted(tuple(r) for r in G.generate(spark, req, partitions=7).collect())
        assert one == many


def test_more_bands_than_rows_and_every_cell_possible(spark):
    req = G.MatrixRequest(3, 3, sparsity=0.0, bands=5, draw_key=8)
    assert G.generate(spark, req).count() == 9
    seen = set()
    for key in range(40):
        r = G.MatrixRequest(1, 4, sparsity=0.75, bands=1, draw_key=key)
        seen |= {(c.i, c.j) for c in G.generate(spark, r).collect()}
    assert seen == {(0, j) for j in range(4)}


def test_uniform_values(spark):
    req = G.MatrixRequest(60, 50, sparsity=0.0, low=0.0, high=1.0, draw_key=42)
    vals = sorted(r.v for r in G.generate(spark, req).collect())
    n = len(vals)
    worst = max(max(abs((k + 1) / n - x), abs(k / n - x)) for k, x in enumerate(vals))
    assert n == 3000 and worst <= 2 / n**0.5 and vals[0] > 0


def test_validation(spark):
    rows = [(1, 20, 20, 0.0, 0.0, 1.0, 1, "%.3f"), (8, 20, 20, 0.5, 0.0, 0.0, 1, "%.3f"), (9, 5, 5, 1.5, 0.0, 1.0, 1, "%.3f"),
            (10, 0, 5, 0.5, 0.0, 1.0, 1, "%.3f"), (11, 5, 5, 0.5, 0.0, 1.0, 0, "%.3f"), (12, 5, 5, float("nan"), 0.0, 1.0, 1, "%.3f"),
            (13, 5, 5, 0.5, 0.0, 1.0, 1, "%d"), (14, 2, 2, 0.5, 0.0, 1.0, 9, "%.1f")]
    specs = spark.createDataFrame(rows, "spec_id bigint, n_rows bigint, n_cols bigint, sparsity double, low double, high double, bands int, float_format string")
    got = {r.spec_id: r.reason for r in G.validate_requests(specs).collect()}
    assert got == {1: None, 8: "range", 9: "sparsity", 10: "shape", 11: "bands", 12: "sparsity", 13: "format", 14: None}


def test_standin_keeps_row_counts(spark):
    clean = spark.createDataFrame(
        [("a", 0, j, 0.5) for j in range(7)] + [("a", 2, 1, 0.25), ("a", 2, 3, 0.75)], "matrix string, i bigint, j bigint, v double"
    )
    sizes = spark.createDataFrame([("a", 3, 7)], "matrix string, n_rows bigint, n_cols bigint")
    out = G.standin_like(clean, sizes).collect()
    counts = collections.Counter(r.i for r in out)
    assert counts == {0: 7, 2: 2}
    assert len({(r.i, r.j) for r in out}) == len(out)
    assert all(0.25 <= r.v <= 0.75 and 0 <= r.j < 7 for r in out)


def test_random_matrix_keyword_form(spark):
    df = G.random_matrix(spark, 50, 40, sparsity=0.9, low=1.0, high=2.0, seed=5)
    again = G.random_matrix(spark, 50, 40, sparsity=0.9, low=1.0, high=2.0, seed=5)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == sorted(tuple(r) for r in again.collect())
    assert len(rows) == G.quota(2000, 0.9) == 199 and all(1.0 <= v < 2.0 for _, _, v in rows)


def test_standin_matches_stored_row_counts(spark, sf001):
    from tessera.operators import matrix as M

    entries = spark.read.parquet(f"{sf001}/matrix_entries.parquet")
    sizes = spark.read.parquet(f"{sf001}/matrix_sizes.parquet")
    clean = M.clean_cells(entries, sizes)
    out = G.standin_like(clean, sizes).collect()
    want = collections.Counter((r.matrix, r.i) for r in clean.collect())
    assert collections.Counter((r.matrix, r.i) for r in out) == want
    assert len({(r.matrix, r.i, r.j) for r in out}) == len(out)
    shape = {r.matrix: r.n_cols for r in sizes.collect()}
    assert all(0 <= r.j < shape[r.matrix] and r.v != 0 for r in out)


def test_positions_are_random(spark):
    half = G.MatrixRequest(200, 200, sparsity=0.5, draw_key=3)
    zeros = {(i, j) for i in range(200) for j in range(200)} - {(r.i, r.j) for r in G.generate(spark, half).collect()}
    both = sum((i, j) in zeros and (i, j + 1) in zeros for i in range(200) for j in range(0, 200, 2))
    assert 4700 <= both <= 5300  # of 20,000 pairs of neighbours, a quarter
    row = spark.createDataFrame([("a", 0, j, float(j + 1)) for j in range(5)], "matrix string, i bigint, j bigint, v double")
    sizes = spark.createDataFrame([("a", 1, 1000)], "matrix string, n_rows bigint, n_cols bigint")
    columns = [r.j for r in sorted(G.standin_like(row, sizes).collect(), key=lambda r: r.j)]
    assert len({b - a for a, b in zip(columns, columns[1:])}) > 2


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1001])
def test_shuffle_is_one_to_one(size):
    places = np.arange(size)
    out = shuffled_places(places, np.full(size, size), np.full(size, -5))
    assert sorted(out) == list(places)
