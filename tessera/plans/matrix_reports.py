"""Sparse matrix and generator reports over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``. ``data_dir`` holds ``matrix_entries``
(raw cell lines of matrices ``a`` and ``b``), ``matrix_sizes`` (declared shapes), ``tile_entries``
and ``tile_sizes`` (the same for ``p`` and ``q``, which are mostly full),
``matrix_specs`` (generation requests), ``lineitem`` or ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fixed_point import format_fixed, pattern_decimals
from tessera.operators import generate as G
from tessera.operators import matrix as M
from tessera.operators.chain import multiply_chain
from tessera.operators.least_squares import least_squares_rows
from tessera.operators.tiles import multiply_dense_tiles
from tessera.plans.tile_store import read_tiles, write_tiles
from tessera.session import read_table, scratch_path
from tessera.sinks.files import write_matrix
from tessera.sources.matrix_files import read_matrix_folder
from tessera.sources.random_matrix import read_random_matrix

GROUPS = 10


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_entries")


def _sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_sizes")


def _operand(spark: SparkSession, data_dir: str, name: str) -> M.Matrix:
    return M.clean_matrix(_entries(spark, data_dir), _sizes(spark, data_dir), name)


def clean_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cells of every declared matrix: bad lines out, repeats resolved, zeros dropped."""
    return M.clean_cells(_entries(spark, data_dir), _sizes(spark, data_dir)).select("matrix", "i", "j", "v")


def nonzero_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell line except those whose value is exactly zero or null."""
    return M.drop_zeros(_entries(spark, data_dir)).select("matrix", "tag", "i", "j", "v")


def summed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated coordinates added into one cell, with the number of lines added."""
    return M.sum_repeats(_entries(spark, data_dir))


def cell_lines_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell line with the operand side its tag routes it to."""
    return M.split_by_tag(_entries(spark, data_dir)).select("matrix", "tag", "i", "j", "v", "side")


def operand_lines_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell lines of ``a`` and of ``b`` as two inputs combined, repeats kept."""
    e = _entries(spark, data_dir).select("matrix", "tag", "i", "j", "v")
    return M.union_tagged(e.where(F.col("matrix") == "a"), e.where(F.col("matrix") == "b"))


def tile_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of ``a`` and ``b`` copied to the tile products that need them (10 tiles per side)."""
    return M.block_assign(_operand(spark, data_dir, "a"), _operand(spark, data_dir, "b"), GROUPS)


def tile_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero partial products of ``a·b`` per contraction tile."""
    return M.block_partials(_operand(spark, data_dir, "a"), _operand(spark, data_dir, "b"), GROUPS)


def product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse product ``a·b``."""
    return M.multiply(_operand(spark, data_dir, "a"), _operand(spark, data_dir, "b")).cells


def blocked_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-wise product ``a·b`` with 10 tiles per side."""
    return M.multiply_blocked(_operand(spark, data_dir, "a"), _operand(spark, data_dir, "b"), GROUPS).cells


def dense_tile_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """``p·q`` by dense products of whole tiles."""
    entries, sizes = read_table(spark, data_dir, "tile_entries"), read_table(spark, data_dir, "tile_sizes")
    return multiply_dense_tiles(M.clean_matrix(entries, sizes, "p"), M.clean_matrix(entries, sizes, "q")).cells


def likeness_of_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a·b·bᵀ·aᵀ``: how alike the rows of ``a`` are as seen through ``b``."""
    a, b = _operand(spark, data_dir, "a"), _operand(spark, data_dir, "b")
    return multiply_chain([a, b, b.transpose(), a.transpose()]).cells


def stored_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean cells of every matrix, stored by area and read back with their tiles."""
    root = scratch_path(spark, "tiles")
    write_tiles(clean_matrix_cells(spark, data_dir), _sizes(spark, data_dir), root)
    return read_tiles(spark, root)


def rows_explained_by_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``a`` as a combination of the columns of ``b``, by regularised least squares."""
    return least_squares_rows(_operand(spark, data_dir, "a"), _operand(spark, data_dir, "b"))


def gram_of_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gram matrix ``bᵀb``."""
    return M.gram(_operand(spark, data_dir, "b")).cells


def dominant_eigenvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest eigenvalue of ``bᵀb``, one row ``n, lambda``."""
    b = _operand(spark, data_dir, "b")
    lam = M.dominant_eigenvalue_of_gram(b)
    return spark.createDataFrame([(int(b.n_cols), float(lam))], "n bigint, lambda double")


def product_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated cells of ``a·b`` and the exact number of joined terms."""
    return M.product_nnz_estimate(_operand(spark, data_dir, "a"), _operand(spark, data_dir, "b"))


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared matrix: shape, non-zeros, density, value range and rejected lines."""
    return M.density_report(_entries(spark, data_dir), _sizes(spark, data_dir))


def low_rank_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-4 factorisation of ``b``'s non-zero cells, each cell with its reconstruction."""
    return M.low_rank_factors(_operand(spark, data_dir, "b"), rank=4)


def lineitem_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``AᵀA`` of the part-by-supplier quantity matrix of ``lineitem``."""
    li = read_table(spark, data_dir, "lineitem").where(
        F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull() & F.col("l_quantity").isNotNull()
    )
    cells = li.groupBy(F.col("l_partkey").alias("i"), F.col("l_suppkey").alias("j")).agg(
        F.sum("l_quantity").alias("v")
    )
    # the shape is not declared; only the cells take part in the product
    return M.gram(M.Matrix(M.drop_zeros(cells), 0, 0)).cells


def embeddings_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``EᵀE`` of the integer-scaled embedding matrix (64 columns)."""
    emb = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1000).cast("double"))
    return M.gram_of_rows_blocks(emb, scaled)


# ---------------------------------------------------------------------------
# Generator


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_specs")


def request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and first failing check of every generation request."""
    return G.validate_requests(_specs(spark, data_dir))


def _valid_requests(spark: SparkSession, data_dir: str, where=None) -> list[G.MatrixRequest]:
    """Requests that can be generated; an unusual text format does not matter to their cells."""
    specs = _specs(spark, data_dir)
    ok = specs.join(G.validate_requests(specs).where("valid or reason = 'format'"), "spec_id")
    if where is not None:
        ok = ok.where(where)
    return G.requests_from_rows(ok.orderBy("spec_id").collect())


def dense_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random matrices of the valid requests with sparsity at most one half."""
    return G.generate_many(spark, _valid_requests(spark, data_dir, F.col("sparsity") <= 0.5))


def sparse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random matrices of the valid requests with sparsity above one half."""
    return G.generate_many(spark, _valid_requests(spark, data_dir, F.col("sparsity") > 0.5))


def requests_as_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random matrices of all valid requests, each read as an input table."""
    found = spark.createDataFrame([], "spec_id bigint, i bigint, j bigint, v double")
    for request in _valid_requests(spark, data_dir):
        cells = read_random_matrix(spark, request)
        found = found.unionByName(cells.select(F.lit(request.spec_id).cast("bigint").alias("spec_id"), "i", "j", "v"))
    return found


def uniform_dense_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of request 1 (fully dense) with its reproducible non-zero value."""
    reqs = _valid_requests(spark, data_dir, F.col("spec_id") == 1)
    if not reqs:
        raise ValueError("request 1 is missing or invalid")
    return G.generate(spark, reqs[0])


def standins(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random stand-in of every stored matrix with the same non-zeros per row."""
    sizes = _sizes(spark, data_dir)
    clean = M.clean_cells(_entries(spark, data_dir), sizes)
    return G.standin_like(clean, sizes, draw_key=42)


def generate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator job: every valid request written as a shape plus cell lines."""
    from tessera.plans.jobs import run_generate

    out = scratch_path(spark, "generated")
    return run_generate(spark, _valid_requests(spark, data_dir), out)


def generate_then_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests 4 and 2 generated and written as text, read back and multiplied.

    The product has far more cells than its operands, so all lines are compressed.
    """
    from tessera.plans.jobs import run_generate, run_multiply

    reqs = {r.spec_id: r for r in _valid_requests(spark, data_dir, F.col("spec_id").isin(2, 4))}
    root = scratch_path(spark, "generate-multiply")
    run_generate(spark, [reqs[4]], f"{root}/left", folder_names={4: ""}, compression="gzip")
    run_generate(spark, [reqs[2]], f"{root}/right", folder_names={2: ""}, compression="gzip")
    left = read_matrix_folder(spark, f"{root}/left")
    right = read_matrix_folder(spark, f"{root}/right")
    a = M.Matrix(M.drop_zeros(left.cells.select("i", "j", "v")), left.n_rows, left.n_cols)
    b = M.Matrix(M.drop_zeros(right.cells.select("i", "j", "v")), right.n_rows, right.n_cols)
    run_multiply(a, b, f"{root}/product", compression="gzip")
    return read_matrix_folder(spark, f"{root}/product").cells.select("i", "j", "v")


def multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product job: ``a·b`` from cell lines and shapes, written with a ``C`` tag."""
    from tessera.plans.jobs import run_multiply_from_lines

    out = scratch_path(spark, "product")
    run_multiply_from_lines(_entries(spark, data_dir), _sizes(spark, data_dir), "a", "b", out)
    return read_matrix_folder(spark, out).cells.select("i", "j", "v")


def matrix_lines_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``a`` written with tag ``A`` and ``%.3f`` values, its cell lines read back."""
    a = _operand(spark, data_dir, "a")
    out = scratch_path(spark, "matrix-a")
    write_matrix(a.cells, a.n_rows, a.n_cols, out, tag="A", value_text=format_fixed(F.col("v"), pattern_decimals("%.3f")))
    return spark.read.text(f"{out}/data").select(F.col("value").alias("line"))


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing of raw cell lines: quarantine, clean cells per matrix and shapes, read back."""
    from tessera.plans.jobs import ingest_matrix_cells

    out = scratch_path(spark, "matrix-ingest")
    return ingest_matrix_cells(_entries(spark, data_dir), _sizes(spark, data_dir), out)


# DuckDB SQL stating the expected result over the same tables (views named after them); the tests compare.

CLEAN_CELLS_SQL = r"""
SELECT e.matrix, e.i, e.j, sum(DISTINCT e.v) AS v
FROM matrix_entries e JOIN matrix_sizes s USING (matrix)
WHERE e.v IS NOT NULL AND NOT isnan(e.v) AND e.i >= 0 AND e.i < s.n_rows AND e.j >= 0 AND e.j < s.n_cols
GROUP BY ALL HAVING sum(DISTINCT e.v) <> 0
"""

PRODUCT_SQL = (
    "WITH c AS (" + CLEAN_CELLS_SQL + ") "
    "SELECT a.i, b.j, sum(a.v * b.v) AS v FROM c a JOIN c b ON a.j = b.i "
    "WHERE a.matrix = 'a' AND b.matrix = 'b' GROUP BY 1, 2 HAVING sum(a.v * b.v) <> 0"
)

DENSE_TILE_PRODUCT_SQL = (
    "WITH c AS (" + CLEAN_CELLS_SQL.replace("matrix_entries", "tile_entries").replace("matrix_sizes", "tile_sizes") + ") "
    "SELECT p.i, q.j, sum(p.v * q.v) AS v FROM c p JOIN c q ON p.j = q.i "
    "WHERE p.matrix = 'p' AND q.matrix = 'q' GROUP BY 1, 2 HAVING sum(p.v * q.v) <> 0"
)

LIKENESS_OF_ROWS_SQL = (
    "WITH p AS (" + PRODUCT_SQL + ") SELECT x.i AS i, y.i AS j, sum(x.v * y.v) AS v "
    "FROM p x JOIN p y ON x.j = y.j GROUP BY 1, 2 HAVING sum(x.v * y.v) <> 0"
)

STORED_TILES_SQL = (
    "SELECT c.matrix, (c.i // ((s.n_rows + 9) // 10))::INT AS bi, (c.j // ((s.n_cols + 9) // 10))::INT AS bj, c.i, c.j, c.v "
    "FROM (" + CLEAN_CELLS_SQL + ") c JOIN matrix_sizes s USING (matrix)"
)

GRAM_OF_B_SQL = (
    "WITH c AS (" + CLEAN_CELLS_SQL + ") "
    "SELECT x.j AS i, y.j AS j, sum(x.v * y.v) AS v FROM c x JOIN c y ON x.i = y.i "
    "WHERE x.matrix = 'b' AND y.matrix = 'b' GROUP BY 1, 2 HAVING sum(x.v * y.v) <> 0"
)

LINEITEM_GRAM_SQL = r"""
WITH a AS (SELECT l_partkey AS r, l_suppkey AS c, sum(l_quantity) AS v FROM lineitem
           WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY 1, 2)
SELECT x.c AS i, y.c AS j, sum(x.v * y.v) AS v
FROM a x JOIN a y USING (r) WHERE x.v <> 0 AND y.v <> 0 GROUP BY 1, 2 HAVING sum(x.v * y.v) <> 0
"""

EMBEDDINGS_GRAM_SQL = r"""
WITH e AS (
  SELECT vec_id AS r, p - 1 AS c, floor(x::DOUBLE * 1000) AS v
  FROM (SELECT vec_id, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS p
        FROM embeddings WHERE embedding IS NOT NULL)
  WHERE x IS NOT NULL)
SELECT x.c::BIGINT AS i, y.c::BIGINT AS j, sum(x.v * y.v) AS v
FROM e x JOIN e y USING (r) WHERE x.v <> 0 AND y.v <> 0 GROUP BY 1, 2 HAVING sum(x.v * y.v) <> 0
"""

DENSITY_SQL = (
    "WITH c AS (" + CLEAN_CELLS_SQL + "), "
    "bad AS (SELECT e.matrix, count(*) AS rejected FROM matrix_entries e JOIN matrix_sizes s USING (matrix) "
    "WHERE e.v IS NULL OR isnan(e.v) OR e.i < 0 OR e.i >= s.n_rows OR e.j < 0 OR e.j >= s.n_cols GROUP BY 1) "
    "SELECT s.matrix, s.n_rows, s.n_cols, coalesce(k.nnz, 0) AS nnz, coalesce(k.nnz, 0) / (s.n_rows * s.n_cols) AS density, "
    "k.min_v, k.max_v, coalesce(bad.rejected, 0) AS rejected FROM matrix_sizes s "
    "LEFT JOIN (SELECT matrix, count(*) AS nnz, min(v) AS min_v, max(v) AS max_v FROM c GROUP BY 1) k USING (matrix) "
    "LEFT JOIN bad USING (matrix)"
)

SUMMED_REPEATS_SQL = (
    "SELECT matrix, i, j, sum(v) AS v, count(*) AS copies FROM matrix_entries WHERE v IS NOT NULL "
    "GROUP BY 1, 2, 3 HAVING sum(v) <> 0"
)


def rejected_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix cell lines that are refused, with the first failing check.

    Reasons, in order: ``unknown_matrix``, ``bad_value`` (null or NaN),
    ``out_of_range`` (an index outside the declared shape).
    """
    checked = M.with_reject_reason(_entries(spark, data_dir), _sizes(spark, data_dir))
    return checked.where(F.col("reason").isNotNull()).select("matrix", "tag", "i", "j", "v", "reason")


REJECTED_CELL_LINES_SQL = r"""
SELECT e.matrix, e.tag, e.i, e.j, e.v,
  CASE WHEN s.matrix IS NULL THEN 'unknown_matrix'
       WHEN e.v IS NULL OR isnan(e.v) THEN 'bad_value'
       ELSE 'out_of_range' END AS reason
FROM matrix_entries e LEFT JOIN matrix_sizes s USING (matrix)
WHERE s.matrix IS NULL OR e.v IS NULL OR isnan(e.v)
   OR e.i < 0 OR e.i >= s.n_rows OR e.j < 0 OR e.j >= s.n_cols
"""

NONZERO_LINES_SQL = "SELECT matrix, tag, i, j, v FROM matrix_entries WHERE v <> 0"

LINES_BY_SIDE_SQL = (
    "SELECT matrix, tag, i, j, v, CASE WHEN tag IS NOT DISTINCT FROM 'A' THEN 'left' ELSE 'right' END AS side FROM matrix_entries"
)

OPERAND_UNION_SQL = (
    "SELECT matrix, tag, i, j, v FROM matrix_entries WHERE matrix = 'a' "
    "UNION ALL SELECT matrix, tag, i, j, v FROM matrix_entries WHERE matrix = 'b'"
)

TILE_PARTIALS_SQL = (
    "WITH c AS (" + CLEAN_CELLS_SQL + "), s AS (SELECT n_cols FROM matrix_sizes WHERE matrix = 'a') "
    "SELECT (a.j // ((s.n_cols + 9) // 10))::INT AS bk, a.i, b.j, sum(a.v * b.v) AS partial "
    "FROM c a JOIN c b ON a.j = b.i, s WHERE a.matrix = 'a' AND b.matrix = 'b' GROUP BY 1, 2, 3 HAVING sum(a.v * b.v) <> 0"
)

REQUEST_CHECKS_SQL = r"""
SELECT spec_id, reason IS NULL AS valid, reason FROM (
  SELECT spec_id,
    CASE WHEN n_rows < 1 OR n_cols < 1 THEN 'shape'
         WHEN isnan(sparsity) OR sparsity < 0 OR sparsity > 1 THEN 'sparsity'
         WHEN low >= high THEN 'range'
         WHEN bands < 1 THEN 'bands'
         WHEN NOT regexp_full_match(float_format, '%(\.[0-9]{1,2})?f') THEN 'format' END AS reason
  FROM matrix_specs)
"""

MATRIX_A_LINES_SQL = (
    "SELECT 'A' || chr(9) || i::VARCHAR || chr(9) || j::VARCHAR || chr(9) || "
    "round(v::VARCHAR::DECIMAL(38,18), 3)::DECIMAL(38,3)::VARCHAR AS line FROM (" + CLEAN_CELLS_SQL + ") WHERE matrix = 'a'"
)

TILE_ASSIGNMENT_SQL = (
    "WITH c AS (" + CLEAN_CELLS_SQL + "), "
    "w AS (SELECT (a.n_rows + 9) // 10 AS wi, (a.n_cols + 9) // 10 AS wk, (b.n_cols + 9) // 10 AS wj "
    "FROM matrix_sizes a, matrix_sizes b WHERE a.matrix = 'a' AND b.matrix = 'b'), g AS (SELECT unnest(range(10)) AS t) "
    "SELECT 'a' AS operand, i AS row, j AS col, v, (i // wi)::INT AS bi, t::INT AS bj, (j // wk)::INT AS bk "
    "FROM c, w, g WHERE matrix = 'a' "
    "UNION ALL SELECT 'b', i, j, v, t::INT, (j // wj)::INT, (i // wk)::INT FROM c, w, g WHERE matrix = 'b'"
)

STORED_MATRICES_SQL = (
    "SELECT e.matrix, nullif(e.tag, '') AS tag, e.i, e.j, e.v, s.n_rows, s.n_cols "
    "FROM matrix_entries e JOIN matrix_sizes s USING (matrix)"
)
