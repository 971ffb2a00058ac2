"""The batch jobs, path to path: word count, word lengths, generator, product, candles,
plus the landing jobs that type raw trades and matrix cells into clean tables.

Every job validates its inputs before it writes anything, and writes with a
save mode that makes a rerun after a failure produce the same files: count
jobs refuse an existing folder, the others replace theirs. Landing jobs keep
a manifest of applied batches so that a restart neither skips nor repeats a
file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fixed_point import format_like
from tessera.operators import candles as C
from tessera.operators import generate as G
from tessera.operators import matrix as M
from tessera.operators import text as X
from tessera.operators import trades as T
from tessera.operators.tiles import multiply_by_terms
from tessera.session import cut_lineage
from tessera.sinks.files import refuse_existing, write_candle_folders, write_count_lines, write_matrix
from tessera.sources.text_files import read_text_folder
from tessera.sources.trade_csv import read_trade_csv, unreadable_lines

# ---------------------------------------------------------------------------
# Text jobs


def run_word_count(lines: DataFrame, out: str, text: str = "line", parts: int | None = None) -> None:
    """Count delimiter words and write ``word<TAB>n`` lines in UTF-8 byte order to new ``out``."""
    write_count_lines(X.word_count(lines, text), "word", out, parts=parts)


def run_word_length(lines: DataFrame, out: str, text: str = "line") -> None:
    """Histogram ASCII word lengths and write ``length<TAB>n`` lines in ascending length to new ``out``."""
    write_count_lines(X.word_length_histogram(lines, text), "word_length", out)


def run_word_files(spark: SparkSession, folder: str, words_out: str, lengths_out: str) -> None:
    """Both text jobs over all files under ``folder``, each into its own new folder.

    Nothing is written if either output folder exists.
    """
    refuse_existing(spark, words_out, lengths_out)
    lines = read_text_folder(spark, folder)
    run_word_count(lines, words_out)
    run_word_length(lines, lengths_out)


# ---------------------------------------------------------------------------
# Candle job


@dataclass
class CandleJobReport:
    """What a candle run did: rejected raw rows and the symbols written."""

    rejected: int
    symbols: DataFrame
    out: str


def run_candles(raw_trades: DataFrame, out: str, spec: C.CandleSpec = C.CandleSpec(), parts: int | None = None) -> CandleJobReport:
    """Candles of raw trade lines written as ``symbol,moment,o,h,l,c`` lines per symbol folder.

    Settings are checked first. Lines are ordered by symbol then moment across
    ``parts`` ordered parts (None: as many as the session's shuffles have); ``out`` is replaced.
    """
    spec.validate(raw_trades.sparkSession)
    if parts is not None and parts < 1:
        raise ValueError("parts must be at least 1")
    # the reject count is gathered while the candles are written: one scan of the input
    seen = Observation("raw trade lines")
    reason = T.reject_reason(F.col("symbol"), F.col("moment"), F.col("deal_id"), F.col("price"))
    observed = raw_trades.observe(seen, F.count_if(reason.isNotNull()).alias("rejected"))
    usable = T.usable_trades(observed, with_time=True)
    write_candle_folders(C.candle_text(C.candles(usable, spec)), out, parts=parts)
    rejected = int(seen.get["rejected"])
    symbols = C.session_buckets(T.usable_trades(raw_trades, with_time=True), spec).select("symbol").distinct()
    return CandleJobReport(rejected=rejected, symbols=symbols, out=out)


def run_candle_files(
    spark: SparkSession, folder: str, out: str, unreadable_out: str, spec: C.CandleSpec = C.CandleSpec(), parts: int | None = None
) -> CandleJobReport:
    """The candle job over all delivered trade CSV files under ``folder``.

    Lines whose deal id or price is not a number are left out, and written to ``unreadable_out``
    as ``file<TAB>fields``. Both output folders are replaced; settings are checked first.
    """
    spec.validate(spark)
    scanned = read_trade_csv(spark, folder)
    report = unreadable_lines(scanned).select(F.concat_ws("\t", "file", "fields").alias("value"))
    report.write.mode("overwrite").text(unreadable_out)
    return run_candles(scanned.where(~F.col("bad_number")), out, spec, parts)


def read_candle_job_output(spark: SparkSession, out: str) -> DataFrame:
    """Written candle lines as ``symbol, moment, open, high, low, close`` strings."""
    from tessera.sinks.files import read_candle_folders, split_candle_line

    back = read_candle_folders(spark, out)
    fields = split_candle_line(F.col("line"))
    names = ["moment", "open", "high", "low", "close"]
    return back.select("symbol", *[f.alias(n) for f, n in zip(fields, names)])


# ---------------------------------------------------------------------------
# Generator and product jobs


def run_generate(
    spark: SparkSession,
    requests: list[G.MatrixRequest],
    out: str,
    folder_names: dict[int, str] | None = None,
    compression: str = "none",
) -> DataFrame:
    """Write each request as ``<out>/<spec_id>/size`` and ``/data``; return the cells.

    All requests are validated before anything is written; then ``out`` is replaced, so no
    request of an earlier run stays. Cell lines are ``tag<TAB>i<TAB>j<TAB>v`` with ``v``
    formatted by the request's pattern, half up. Returns ``spec_id, i, j, v, line``; draws are fixed in the plan,
    so the returned rows equal the written ones. ``compression`` is that of the cell lines.
    """
    for req in requests:
        problem = req.problem()
        if problem is not None:
            raise ValueError(f"request {req.spec_id} is invalid ({problem})")
    spark.createDataFrame([], "value string").write.mode("overwrite").text(out)
    outputs = []
    for req in requests:
        cells = G.generate(spark, req)
        line = F.concat_ws(
            "\t",
            F.lit(req.tag or ""),
            F.col("i").cast("string"),
            F.col("j").cast("string"),
            format_like(F.col("v"), req.float_format),
        )
        rows = cells.select(F.lit(req.spec_id).cast("bigint").alias("spec_id"), "i", "j", "v", line.alias("line"))
        name = (folder_names or {}).get(req.spec_id, str(req.spec_id))
        folder = f"{out}/{name}" if name else out
        rows.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{folder}/data", compression=compression)
        spark.createDataFrame([(f"{req.n_rows}\t{req.n_cols}",)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{folder}/size")
        outputs.append(rows)
    if not outputs:
        return spark.createDataFrame([], "spec_id bigint, i bigint, j bigint, v double, line string")
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result


def run_multiply(a: M.Matrix, b: M.Matrix, out: str, groups: int | None = None, compression: str = "none") -> M.Matrix:
    """Write ``a·b`` to ``out`` as a shape line and ``C``-tagged full-precision cell lines.

    The shapes are checked before anything is written; ``groups`` selects the
    block-wise product, None what suits the operands. ``compression`` is that of the cell lines.
    """
    product = multiply_by_terms(a, b) if groups is None else M.multiply_blocked(a, b, groups)
    write_matrix(product.cells, product.n_rows, product.n_cols, out, tag="C", compression=compression)
    return product


@dataclass
class ProductJobReport:
    rejected: int
    out: str


def run_multiply_from_lines(
    entries: DataFrame, sizes: DataFrame, left: str, right: str, out: str, groups: int | None = None
) -> ProductJobReport:
    """The product job over raw cell lines: clean both operands, check shapes, multiply, write.

    Shapes are checked before anything is read or written. Rejected lines of
    each operand are counted by an observation while its clean cells are stored,
    so the cell lines are read once.
    """
    shape = M.shapes(sizes.where(F.col("matrix").isin(left, right)))
    for name in (left, right):
        if name not in shape:
            raise ValueError(f"no declared shape for matrix {name!r}")
    if shape[left][1] != shape[right][0]:
        raise ValueError(f"shapes do not agree: {shape[left]} times {shape[right]}")
    operands, seen = [], []
    for name in (left, right):
        rows, cols = shape[name]
        bad = (
            F.col("v").isNull()
            | F.isnan("v")
            | (F.col("i") < 0)
            | (F.col("i") >= rows)
            | (F.col("j") < 0)
            | (F.col("j") >= cols)
        )
        watch = Observation(f"cell lines of {name}")
        observed = entries.where(F.col("matrix") == name).observe(watch, F.count_if(bad).alias("rejected"))
        clean = M.clean_matrix(observed, sizes, name)
        # Stored, for the product reads its operands twice and an observation counts every reading.
        operands.append(M.Matrix(cut_lineage(clean.cells), clean.n_rows, clean.n_cols))
        seen.append(watch)
    run_multiply(operands[0], operands[1], out, groups)
    rejected = sum(int(w.get["rejected"]) for w in seen)
    return ProductJobReport(rejected=rejected, out=out)


# ---------------------------------------------------------------------------
# Landing jobs


def ingest_matrix_cells(entries: DataFrame, sizes: DataFrame, out: str) -> DataFrame:
    """Validate raw cell lines, quarantine bad ones and store clean cells per matrix.

    Writes ``<out>/quarantine`` (rejected lines with their reason), ``<out>/cells``
    partitioned by matrix, and ``<out>/shapes`` beside them. Returns the clean
    cells as read back.
    """
    spark = entries.sparkSession
    # validated once; the quarantine and the clean cells are both written from it
    checked = M.with_reject_reason(entries, sizes).persist()
    try:
        checked.where(F.col("reason").isNotNull()).select("matrix", "tag", "i", "j", "v", "reason").write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine")
        M.clean_checked(checked).select("matrix", "i", "j", "v").write.mode("overwrite").partitionBy(
            "matrix"
        ).parquet(f"{out}/cells")
    finally:
        checked.unpersist()
    sizes.select("matrix", "n_rows", "n_cols").write.mode("overwrite").parquet(f"{out}/shapes")
    return spark.read.schema("i bigint, j bigint, v double, matrix string").parquet(f"{out}/cells").select(
        "matrix", "i", "j", "v"
    )


#: Trades that one task puts into the candles of all settings, which takes it some 450 bytes for each.
TASK_TRADES = 500_000


@dataclass
class SettingsRunReport:
    """Settings that were refused (``config_id, reason``) and where candles were written."""

    refused: DataFrame
    out: str


def run_candles_per_config(
    raw_trades: DataFrame, configs: DataFrame, out: str, task_trades: int = TASK_TRADES
) -> SettingsRunReport:
    """Candles for every valid setting row, each written to ``<out>/config_id=<id>``.

    All settings are checked before the trades are read; refused ones are
    reported with their reason. A setting without a positive number of parts gets one. The trades are scanned once for all settings,
    the candles are materialised in the shared checkpoint folder, and each
    setting's candles are then written as ``num_reducers`` range-ordered parts.
    Trades are dealt out by symbol and day, about ``task_trades`` to a task.
    """
    checks = C.validate_configs(configs)
    usable_setting = F.col("valid") | (F.col("reason") == "reducers")
    refused = checks.where(~usable_setting).select("config_id", "reason")
    one_part = F.greatest(F.coalesce("num_reducers", F.lit(1)), F.lit(1))
    valid_rows = configs.join(checks.where(usable_setting), "config_id").withColumn("num_reducers", one_part).collect()
    settings = C.config_rows_to_specs(valid_rows)
    if not settings:
        columns = "config_id bigint, symbol string, moment timestamp_ntz, open double, high double, low double, close double"
        configs.sparkSession.createDataFrame([], columns).write.mode("overwrite").parquet(out)
        return SettingsRunReport(refused=refused, out=out)
    usable = T.usable_trades(raw_trades, with_time=True).drop("ts")
    # A task sorts its trades once for every setting that keeps them, so it gets a share of bounded size.
    usable = usable.repartition(raw_trades.count() // task_trades + 1, "symbol", "day")
    every = cut_lineage(C.candles_for_configs(usable, [(cid, spec) for cid, _, spec in settings]))
    for cid, parts, _ in settings:
        one = every.where(F.col("config_id") == cid).drop("config_id")
        C.sort_into_parts(one, parts).write.mode("overwrite").parquet(f"{out}/config_id={cid}")
    return SettingsRunReport(refused=refused, out=out)
