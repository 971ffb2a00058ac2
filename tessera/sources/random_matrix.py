"""Random matrices as an input table: ``spark.read.format("random_matrix")``.

Nothing is stored. Options give the shape, the sparsity and the range of values, and each
task works out its own part of the cells::

    spark.dataSource.register(RandomMatrixSource)
    cells = spark.read.format("random_matrix").options(n_rows=1_000_000, n_cols=500, sparsity=0.99, draw_key=7).load()
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tessera.functions.draws import hashed, nonzero_values, shuffled_places
from tessera.operators.generate import CELLS_PER_PARTITION, MatrixRequest, quota

#: Options and their defaults. ``n_rows`` must be given; without ``draw_key`` every read draws anew.
DEFAULTS = {"n_rows": "", "n_cols": "2", "sparsity": "0", "low": "0", "high": "1", "bands": "1", "draw_key": "", "cells_per_partition": ""}
#: Cells that a task works out at a time.
BATCH = 100_000


@dataclass
class CellRange(InputPartition):
    """The draws from ``start`` to ``stop`` (exclusive) of one matrix."""

    start: int
    stop: int
    key: int


class RandomMatrixSource(DataSource):
    """``i, j, v``: the non-zero cells of a random matrix with an exact number of them in every row band.

    Options: ``n_rows``, ``n_cols`` (2), ``sparsity`` (0), ``low`` (0) and ``high`` (1) for values in
    ``[low, high)``, ``bands`` (1), ``draw_key`` (a whole number that fixes all draws) and
    ``cells_per_partition``, which changes how the work is split and nothing else. Unknown
    options and impossible requests are refused before any row is made.
    """

    @classmethod
    def name(cls) -> str:
        return "random_matrix"

    def schema(self) -> str:
        return "i bigint, j bigint, v double"

    def reader(self, schema) -> RandomMatrixReader:
        given = {name.lower(): value for name, value in self.options.items()}
        if unknown := sorted(given.keys() - DEFAULTS.keys()):
            raise ValueError(f"unknown options: {', '.join(unknown)}")
        text = DEFAULTS | given
        if not text["n_rows"]:
            raise ValueError("the option n_rows is missing")
        request = MatrixRequest(
            n_rows=int(text["n_rows"]),
            n_cols=int(text["n_cols"]),
            sparsity=float(text["sparsity"]),
            low=float(text["low"]),
            high=float(text["high"]),
            bands=int(text["bands"]),
            draw_key=int(text["draw_key"]) if text["draw_key"] else None,
        )
        if problem := request.problem():
            raise ValueError(f"invalid request ({problem}): {request}")
        size = int(text["cells_per_partition"] or CELLS_PER_PARTITION)
        if size < 1:
            raise ValueError("cells_per_partition must be at least 1")
        return RandomMatrixReader(request, size)


class RandomMatrixReader(DataSourceReader):
    """Splits the draws of a request into ranges.

    Of a mostly empty matrix only the non-zero cells are drawn, each as a place in its band.
    Of a mostly full one every cell is visited, and those drawn to be zero are left out.
    """

    def __init__(self, request: MatrixRequest, partition_cells: int):
        self.request = request
        self.partition_cells = partition_cells
        per_band, last_band = request.band_rows()
        self.band_rows = per_band
        self.cells = per_band * request.n_cols, last_band * request.n_cols
        self.filled = tuple(quota(cells, request.sparsity) for cells in self.cells)
        self.sparse = request.sparsity > 0.5

    def partitions(self) -> list[CellRange]:
        first, last = self.filled if self.sparse else self.cells
        total = (self.request.bands - 1) * first + last
        # Drawn once for all tasks, so that a task that runs again makes the same cells.
        key = self.request.draw_key if self.request.draw_key is not None else random.getrandbits(62)
        cuts = range(0, total, self.partition_cells)
        return [CellRange(start, min(start + self.partition_cells, total), key) for start in cuts] or [CellRange(0, 0, key)]

    def read(self, partition: CellRange) -> Iterator[pa.RecordBatch]:
        for start in range(partition.start, partition.stop, BATCH):
            draws = np.arange(start, min(start + BATCH, partition.stop), dtype=np.int64)
            i, j = self._places(draws, partition.key)
            v = nonzero_values(self.request.low, self.request.high, hashed(partition.key, i, j))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(v)], ["i", "j", "v"])

    def _places(self, draws: np.ndarray, key: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of those of the draws that give a cell."""
        last = self.request.bands - 1
        first_draws = (self.filled if self.sparse else self.cells)[0]
        band = np.minimum(draws // first_draws, last) if first_draws else np.full(len(draws), last)
        place, cells = draws - band * first_draws, np.where(band == last, self.cells[1], self.cells[0])
        if self.sparse:
            place = shuffled_places(place, cells, hashed(key, band))
        elif self.filled != self.cells:
            zeros = cells - np.where(band == last, self.filled[1], self.filled[0])
            kept = shuffled_places(place, cells, hashed(key, band)) >= zeros
            band, place = band[kept], place[kept]
        return band * self.band_rows + place // self.request.n_cols, place % self.request.n_cols


def read_random_matrix(spark: SparkSession, request: MatrixRequest) -> DataFrame:
    """``i, j, v`` of a request, read through the source."""
    spark.dataSource.register(RandomMatrixSource)
    options = {name: getattr(request, name) for name in ("n_rows", "n_cols", "sparsity", "low", "high", "bands", "draw_key")}
    given = {name: repr(value) for name, value in options.items() if value is not None}
    return spark.read.format(RandomMatrixSource.name()).options(**given).load()
