"""Matrix products by whole tiles, for matrices that are mostly full.

The cells of each matrix are packed into square tiles, each one row of a DataFrame. Tiles that
meet in a product are joined and multiplied as dense arrays, so that the join handles a
few tiles instead of one row for every single term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.matrix import Matrix, multiply

#: Rows and columns of a tile. A full one takes 2 MB as an array, and a few times that on its way.
SIDE = 512
#: Result tiles that a task adds up before it passes them on: 128 MB at the usual side.
HELD_TILES = 64
#: A result block that one task sums up whole has as many cells as a square of this side: 32 MB as an array.
BLOCK_SIDE = 2048
#: Contraction indices that are multiplied at a time for a result block.
DEPTH = 1024
#: Up to so many blocks of an operand, the list of them is sent to all tasks.
LISTED_BLOCKS = 1_000_000
#: With more terms than this for each cell of the operands, a product is summed by blocks.
TERMS_PER_CELL = 50


def pack_tiles(cells: DataFrame, side: int, tile_row: str, tile_column: str, name: str) -> DataFrame:
    """One row per tile that has a cell: its place in the grid of tiles, and ``name``, its cells ``r, c, v``.

    Coordinates in a tile count from its corner. A tile has at most ``side²`` cells, if those
    of the matrix are unique.
    """
    tile = F.floor(F.col("i") / side).alias(tile_row), F.floor(F.col("j") / side).alias(tile_column)
    cell = F.struct((F.col("i") % side).cast("int").alias("r"), (F.col("j") % side).cast("int").alias("c"), "v")
    return cells.select(*tile, cell.alias("cell")).groupBy(tile_row, tile_column).agg(F.collect_list("cell").alias(name))


def tile_product(left: pa.StructArray, right: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and the array of values of the product of two tiles.

    Only rows, columns and contraction indices with cells are laid out, so a tile with few
    cells costs little. An absent cell adds nothing, not even against an infinite one.
    """
    return _dense_product(*(side.field(n).to_numpy() for side in (left, right) for n in ("r", "c", "v")))


def _dense_product(
    i: np.ndarray, k: np.ndarray, x: np.ndarray, m: np.ndarray, j: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`tile_product` of the cells ``i, k, x`` and ``m, j, y``."""
    shared = np.intersect1d(k, m)
    kept, met = np.isin(k, shared), np.isin(m, shared)
    rows, at_row = np.unique(i[kept], return_inverse=True)
    columns, at_column = np.unique(j[met], return_inverse=True)
    a, b = np.zeros((len(rows), len(shared))), np.zeros((len(shared), len(columns)))
    a[at_row, np.searchsorted(shared, k[kept])] = x[kept]
    b[np.searchsorted(shared, m[met]), at_column] = y[met]
    endless = np.flatnonzero(~(np.isfinite(a).all(axis=0) & np.isfinite(b).all(axis=1)))
    extra = np.zeros((len(rows), len(columns)))
    for index in endless:
        both = (a[:, index, None] != 0) & (b[index] != 0)
        extra += np.multiply(a[:, index, None], b[index], out=np.zeros_like(extra), where=both)
    a[:, endless] = 0
    b[endless] = 0
    return rows, columns, a @ b + extra


def _products(side: int):
    """A function that multiplies joined tiles and gives the cells of their sums over a task."""

    def cells(tile: tuple[int, int], values: np.ndarray) -> pa.RecordBatch:
        i, j = np.nonzero(values)
        columns = i + tile[0] * side, j + tile[1] * side, values[i, j]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", "v"])

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                tile = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                rows, columns, values = tile_product(batch.column(2)[row].values, batch.column(3)[row].values)
                if tile not in sums:
                    if len(sums) == HELD_TILES:
                        oldest = next(iter(sums))
                        yield cells(oldest, sums.pop(oldest))
                    sums[tile] = np.zeros((side, side))
                sums[tile][np.ix_(rows, columns)] += values
        for tile, values in sums.items():
            yield cells(tile, values)

    return multiplied


def multiply_dense_tiles(a: Matrix, b: Matrix, side: int = SIDE) -> Matrix:
    """``A·B`` by dense products of tiles with ``side`` rows and columns; zero sums are absent.

    Equal to the plain product for every ``side``, whether it divides the shapes or exceeds
    them. Tiles without cells do not exist, so they cost nothing. Each task adds up what it has
    for a result tile, and a partially aggregated sum adds up the tasks.
    """
    if a.n_cols != b.n_rows:
        raise ValueError(f"shapes do not agree: {a.n_rows}x{a.n_cols} times {b.n_rows}x{b.n_cols}")
    if side < 1:
        raise ValueError("side must be at least 1")
    left = pack_tiles(a.cells, side, "bi", "bk", "a_cells")
    right = pack_tiles(b.cells, side, "bk", "bj", "b_cells")
    pairs = left.join(right, "bk").select("bi", "bj", "a_cells", "b_cells")
    partial = pairs.mapInArrow(_products(side), "i bigint, j bigint, v double")
    total: Column = F.sum("v").alias("v")
    return Matrix(partial.groupBy("i", "j").agg(total).where(F.col("v") != 0), a.n_rows, b.n_cols)


def block_shape(n_rows: int, n_cols: int, side: int) -> tuple[int, int]:
    """Rows and columns of the blocks of a result, of ``side²`` cells at most.

    The longer a block, the fewer copies of the cells that meet in it. A result narrower than
    ``side`` is therefore cut one way only, into blocks that are as wide as it is.
    """
    if min(n_rows, n_cols) >= side:
        return side, side
    narrow = max(min(n_rows, n_cols), 1)
    return (narrow, side * side // narrow) if n_rows < n_cols else (side * side // narrow, narrow)


def _block_sums(height: int, width: int):
    """A function that gives the cells of every result block, from operand cells sorted by block and contraction range."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = part = None
        total = np.zeros((0, 0))
        held: list[pa.RecordBatch] = []

        def add() -> None:
            cells = pa.Table.from_batches(held)
            of_left = cells["of_left"].to_numpy()
            row, col, v = (cells[n].to_numpy() for n in ("row", "col", "v"))
            rows, columns, values = _dense_product(*(x[of_left] for x in (row, col, v)), *(x[~of_left] for x in (row, col, v)))
            total[np.ix_(rows - block[0] * height, columns - block[1] * width)] += values
            held.clear()

        def summed() -> Iterator[pa.RecordBatch]:
            # Some rows at a time, for a full block has millions of cells.
            step = max(65_536 // width, 1)
            for top in range(0, len(total), step):
                i, j = np.nonzero(total[top : top + step])
                columns = i + top + block[0] * height, j + block[1] * width, total[i + top, j]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", "v"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(n).to_numpy() for n in range(3)])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(starts, starts[1:], strict=False):
                key = tuple(int(x) for x in keys[:, start])
                if key != part:
                    if held:
                        add()
                    if key[:2] != block:
                        if block is not None:
                            yield from summed()
                        block, total = key[:2], np.zeros((height, width))
                    part = key
                held.append(batch.slice(start, end - start))
        if held:
            add()
            yield from summed()

    return sums


def multiply_by_blocks(a: Matrix, b: Matrix, side: int = BLOCK_SIDE) -> Matrix:
    """``A·B`` with every block of the result summed up in one task; zero sums are absent.

    The cells of both operands are copied to the result blocks that need them, so what is
    shuffled are cells and never terms or partial sums, however many terms a result cell has.
    """
    if a.n_cols != b.n_rows:
        raise ValueError(f"shapes do not agree: {a.n_rows}x{a.n_cols} times {b.n_rows}x{b.n_cols}")
    height, width = block_shape(a.n_rows, b.n_cols, side)
    depth = min(side, DEPTH)

    def cut(cells: DataFrame, outer: str, outer_side: int, inner: str, own: str) -> DataFrame:
        of = [F.floor(F.col(c) / size).alias(n) for c, size, n in ((outer, outer_side, own), (inner, depth, "bk"))]
        return cells.select(*of, F.lit(own == "bi").alias("of_left"), F.col("i").alias("row"), F.col("j").alias("col"), "v")

    def listed(cells: DataFrame, own: str, blocks: int) -> DataFrame:
        found = cells.select("bk", own).distinct()
        return F.broadcast(found) if blocks * (a.n_cols // depth + 1) <= LISTED_BLOCKS else found

    left, right = cut(a.cells, "i", height, "j", "bi"), cut(b.cells, "j", width, "i", "bj")
    of_left, of_right = listed(left, "bi", a.n_rows // height + 1), listed(right, "bj", b.n_cols // width + 1)
    copied = left.join(of_right, "bk").unionByName(right.join(of_left, "bk"))
    dealt = copied.select("bi", "bj", "bk", "of_left", "row", "col", "v").repartition("bi", "bj").sortWithinPartitions("bi", "bj", "bk")
    return Matrix(dealt.mapInArrow(_block_sums(height, width), "i bigint, j bigint, v double"), a.n_rows, b.n_cols)


def multiply_by_terms(a: Matrix, b: Matrix) -> Matrix:
    """``A·B`` by the way that suits the operands: a join of single cells, or whole blocks if they make very many terms."""
    if a.n_cols != b.n_rows:
        raise ValueError(f"shapes do not agree: {a.n_rows}x{a.n_cols} times {b.n_rows}x{b.n_cols}")
    above = a.cells.groupBy(F.col("j").alias("k")).agg(F.count("*").alias("above"))
    below = b.cells.groupBy(F.col("i").alias("k")).agg(F.count("*").alias("below"))
    terms = F.sum(F.col("above").cast("double") * F.col("below"))
    found = above.join(below, "k").agg(terms.alias("terms"), F.sum(F.col("above") + F.col("below")).alias("cells")).first()
    many = found["terms"] is not None and found["terms"] > TERMS_PER_CELL * found["cells"]
    return multiply_by_blocks(a, b) if many else multiply(a, b)
