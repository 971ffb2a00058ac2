"""Products of several matrices, multiplied in the order that is expected to cost least."""

from __future__ import annotations

from dataclasses import replace
from math import exp

from pyspark.sql import functions as F

from tessera.operators.matrix import Matrix
from tessera.operators.tiles import TERMS_PER_CELL, multiply_by_terms
from tessera.session import cut_lineage

#: An order of multiplying: the number of a matrix in the chain, or the two orders of a product's sides.
Order = int | tuple["Order", "Order"]


def _expected(chain: list[Matrix]) -> tuple[list[float], list[float]]:
    """The cells of every matrix, and the exact number of terms of every product of two neighbours."""
    cells, terms = [], []
    columns = None
    for m in chain:
        rows = m.cells.groupBy(F.col("i").alias("k")).agg(F.count("*").alias("below"))
        if columns is not None:
            met = columns.join(rows, "k").agg(F.sum(F.col("above").cast("double") * F.col("below"))).first()[0]
            terms.append(met or 0.0)
        columns = m.cells.groupBy(F.col("j").alias("k")).agg(F.count("*").alias("above"))
        cells.append(float(m.cells.count()))
    return cells, terms


def cheapest_order(shapes: list[tuple[int, int]], cells: list[float], neighbour_terms: list[float]) -> tuple[Order, float]:
    """The order with the least expected cost, and that cost: terms to form and result cells to store.

    A product with very many terms for its cells is multiplied by dense blocks, where a term costs
    about a thousandth of one that is joined, but every cell has to be moved.
    ``neighbour_terms`` has the terms of each product of two neighbours. Those of later
    products are estimated as if the cells of both sides were spread evenly, and so is how
    many of the terms fall on the same cell.
    """
    best: dict[tuple[int, int], tuple[float, float, Order]] = {(k, k): (0.0, cells[k], k) for k in range(len(shapes))}
    for length in range(1, len(shapes)):
        for first in range(len(shapes) - length):
            last = first + length
            area = float(shapes[first][0]) * shapes[last][1]
            options = []
            for cut in range(first, last):
                left, right = best[first, cut], best[cut + 1, last]
                terms = neighbour_terms[first] if length == 1 else left[1] * right[1] / max(shapes[cut][1], 1)
                filled = area * (1 - exp(-terms / area)) if area else 0.0
                work = min(terms, TERMS_PER_CELL * (left[1] + right[1]) + terms / 1000)
                options.append((left[0] + right[0] + work + filled, filled, (left[2], right[2])))
            best[first, last] = min(options, key=lambda option: option[0])
    cost, _, order = best[0, len(shapes) - 1]
    return order, cost


def multiply_in_order(chain: list[Matrix], order: Order) -> Matrix:
    """The product of a chain in a given order. Products on the way are stored, for each is read more than once."""
    if isinstance(order, int):
        return chain[order]
    left, right = (multiply_in_order(chain, side) for side in order)
    left, right = (
        m if isinstance(side, int) else replace(m, cells=cut_lineage(m.cells)) for m, side in zip((left, right), order, strict=True)
    )
    return multiply_by_terms(left, right)


def multiply_chain(chain: list[Matrix]) -> Matrix:
    """The product of all matrices of ``chain``, in the order that is expected to be cheapest.

    All shapes are checked before anything is computed. A chain of one matrix is that matrix.
    """
    if not chain:
        raise ValueError("a chain needs at least one matrix")
    for k, (one, two) in enumerate(zip(chain, chain[1:], strict=False), 1):
        if one.n_cols != two.n_rows:
            raise ValueError(f"matrix {k} has {one.n_cols} columns, but matrix {k + 1} has {two.n_rows} rows")
    if len(chain) < 3:
        return multiply_by_terms(*chain) if len(chain) == 2 else chain[0]
    # Each matrix is read for the counts and again for its product.
    chain = [replace(m, cells=cut_lineage(m.cells)) for m in chain]
    cells, terms = _expected(chain)
    order, _ = cheapest_order([(m.n_rows, m.n_cols) for m in chain], cells, terms)
    return multiply_in_order(chain, order)
