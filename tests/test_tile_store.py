"""Matrices stored by area: rectangles, replacement, and how much a reader has to open."""

from __future__ import annotations

import contextlib
import io

import pyarrow.parquet as pq
import pytest

from tessera.plans import tile_store as S


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    cells = spark.range(400 * 300).selectExpr("'m' AS matrix", "id div 300 AS i", "id % 300 AS j", "id + 1.0D AS v")
    other = spark.range(50).selectExpr("'M' AS matrix", "id AS i", "0L AS j", "1.0D AS v")
    sizes = spark.createDataFrame([("m", 400, 300), ("M", 50, 1), ("none", 5, 5)], "matrix string, n_rows bigint, n_cols bigint")
    S.write_tiles(cells.union(other), sizes, root, row_group_bytes=20_000)
    return root


@pytest.mark.parametrize("rows,cols", [((40, 80), (30, 60)), ((0, 400), (7, 8)), ((399, 400), (0, 300)), ((13, 57), (250, 999))])
def test_a_rectangle_has_exactly_its_cells(spark, store, rows, cols):
    found = {(r.i, r.j): r.v for r in S.read_rectangle(spark, store, "m", rows, cols).collect()}
    assert found == {(i, j): i * 300 + j + 1.0 for i in range(*rows) for j in range(cols[0], min(cols[1], 300))}


def test_names_and_empty_areas(spark, store):
    assert S.read_rectangle(spark, store, "M", (0, 400), (0, 300)).count() == 50
    assert S.read_rectangle(spark, store, "m", (5, 5), (0, 300)).count() == 0
    assert S.read_rectangle(spark, store, "none", (0, 5), (0, 5)).count() == 0
    assert {(r.matrix, r.n_rows, r.n_cols) for r in S.stored_shapes(spark, store).collect()} == {("m", 400, 300), ("M", 50, 1), ("none", 5, 5)}


@pytest.mark.parametrize("rows,cols", [((40, 80), (30, 60)), ((200, 203), (0, 300)), ((0, 400), (100, 103))])
def test_most_row_groups_are_skipped(spark, store, rows, cols):
    """The filters reach the scan, and the statistics of most row groups rule them out: a tile, a wide and a tall part."""
    found = S.read_rectangle(spark, store, "m", rows, cols)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain("formatted")
    pushed = plan.getvalue().split("PushedFilters: [")[1]
    assert all(f in pushed for f in (f"GreaterThanOrEqual(i,{rows[0]})", f"LessThan(j,{cols[1]})", "EqualTo(matrix,m)"))
    needed = total = 0
    for path in found.inputFiles():
        meta = pq.ParquetFile(path.removeprefix("file:").replace("///", "/")).metadata
        for k in range(meta.num_row_groups):
            group = meta.row_group(k)
            stats = {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}
            total += group.num_rows
            if all(stats[name].min < high and stats[name].max >= low for name, (low, high) in (("i", rows), ("j", cols))):
                needed += group.num_rows
    assert total == 400 * 300 + 50 and needed < 0.3 * total


def test_a_second_run_replaces_the_first(spark, tmp_path):
    sizes = spark.createDataFrame([("m", 20, 20)], "matrix string, n_rows bigint, n_cols bigint")
    for value in (1.0, 2.0):
        cells = spark.createDataFrame([("m", 19, int(value), value)], "matrix string, i bigint, j bigint, v double")
        S.write_tiles(cells, sizes, str(tmp_path))
        assert [tuple(r) for r in S.read_tiles(spark, str(tmp_path)).collect()] == [("m", 9, int(value) // 2, 19, int(value), value)]
