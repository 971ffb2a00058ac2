"""Physical plans: pruning, pushed filters, partial aggregation and no Python per row."""

from __future__ import annotations

import contextlib
import io

from tessera.operators import candles as C
from tessera.operators import text as X
from tessera.operators import trades as T
from tessera.plans import candle_reports as CR
from tessera.plans import matrix_reports as MR
from tessera.plans import text_reports as TR
from tessera.plans.landing import land_trades
from tessera.session import scratch_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_only_partial_sums_leave_the_dense_gram(spark, sf0001):
    text = plan(MR.embeddings_gram(spark, sf0001))
    # Read from the bottom: one Python stage adds up its rows, then its sums are combined and shuffled once.
    assert text.count("MapInArrow") == 1 and text.count("Exchange") == 1
    assert text.index("Exchange") < text.index("partial_sum") < text.index("MapInArrow")


def test_word_count_reads_one_column_and_combines_before_the_shuffle(spark, sf0001):
    text = plan(TR.word_counts(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in text
    assert "partial_count" in text and text.index("partial_count") > text.index("Exchange")


def test_candles_aggregate_partially_before_the_shuffle(spark, sf0001):
    text = plan(CR.hourly_candles(spark, sf0001))
    assert "partial_min" in text and "partial_max" in text
    assert "ReadSchema: struct<symbol:string,moment:string,deal_id:bigint,price:double>" in text


def test_date_bounds_reach_the_scan_of_a_landed_table(spark, sf0001):
    root = scratch_path(spark, "test-plan-landing")
    land_trades(spark, spark.read.parquet(f"{sf0001}/trades.parquet"), root)
    typed = spark.read.parquet(f"{root}/typed")
    text = plan(T.filter_dates(typed, "20250301", "20250308"))
    assert "PartitionFilters: [isnotnull(trade_date" in text and "2025-03-08" in text
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2025-03-01T00:00), LessThan(ts,2025-03-08T00:00)]" in text


def test_date_bounds_reach_the_scan_of_raw_lines(spark, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        CR.trades_in_march(spark, sf0001).explain("formatted")
    pushed = out.getvalue().split("PushedFilters: [")[1]
    assert "GreaterThanOrEqual(moment,20250301)" in pushed and "LessThan(moment,20250401)" in pushed


def test_moment_pattern_runs_once_per_row(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/trades.parquet")
    text = plan(C.session_buckets(T.usable_trades(raw, with_time=True), C.CandleSpec()))
    assert text.count("RLIKE") == 1


def test_top_k_does_not_sort_everything(spark, sf0001):
    text = plan(X.top_words(X.word_count(spark.read.parquet(f"{sf0001}/text_lines.parquet")), 100))
    assert "TakeOrderedAndProject" in text
