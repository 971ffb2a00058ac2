"""Queries against DuckDB SQL stating their expected result, at scale 0.01 and on the odd tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.plans import candle_reports as CR
from tessera.plans import matrix_reports as MR
from tessera.plans import text_reports as TR

from .conftest import assert_same_rows, duck

CASES = [
    (CR.hourly_candles, CR.HOURLY_CANDLES_SQL),
    (CR.events_hourly_candles, CR.EVENTS_HOURLY_CANDLES_SQL),
    (CR.trade_projection, CR.TRADE_PROJECTION_SQL),
    (CR.trades_in_session, CR.SESSION_TRADES_SQL),
    (CR.trades_in_march, CR.MARCH_TRADES_SQL),
    (CR.trades_matching_symbols, CR.H_DIGIT_TRADES_SQL),
    (CR.session_symbols, CR.SESSION_SYMBOLS_SQL),
    (CR.current_deal_versions, CR.CURRENT_DEALS_SQL),
    (TR.word_counts, TR.WORD_COUNT_SQL),
    (TR.word_lengths, TR.WORD_LENGTHS_SQL),
    (TR.document_word_counts, TR.DOCUMENT_WORD_COUNT_SQL),
    (TR.document_word_lengths, TR.DOCUMENT_WORD_LENGTHS_SQL),
    (TR.word_counts_per_path, TR.WORD_COUNT_PER_PATH_SQL),
    (TR.document_frequencies, TR.DOCUMENT_FREQUENCY_SQL),
    (TR.word_counts_per_shelf, TR.WORD_COUNT_PER_SHELF_SQL),
    (TR.indexed_words, TR.WORD_INDEX_SQL),
    (MR.lineitem_gram, MR.LINEITEM_GRAM_SQL),
    (MR.embeddings_gram, MR.EMBEDDINGS_GRAM_SQL),
    (MR.product, MR.PRODUCT_SQL),
    (MR.blocked_product, MR.PRODUCT_SQL),
    (MR.dense_tile_product, MR.DENSE_TILE_PRODUCT_SQL),
    (MR.likeness_of_rows, MR.LIKENESS_OF_ROWS_SQL),
    (MR.stored_tiles, MR.STORED_TILES_SQL),
    (TR.document_keywords, TR.DOCUMENT_KEYWORDS_SQL),
    (MR.gram_of_b, MR.GRAM_OF_B_SQL),
    (MR.density, MR.DENSITY_SQL),
    (MR.summed_repeats, MR.SUMMED_REPEATS_SQL),
    (MR.clean_matrix_cells, MR.CLEAN_CELLS_SQL),
    (CR.compacted_landing, CR.LANDED_TRADES_SQL),
    (CR.rejected_trade_lines, CR.REJECTED_TRADE_LINES_SQL),
    (MR.rejected_cell_lines, MR.REJECTED_CELL_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    got = query(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).df()
    for column in got:  # arrays compare as lists
        if len(got) and isinstance(got[column].iloc[0], np.ndarray | list):
            got[column], want[column] = (df[column].map(lambda v: str(np.asarray(v).tolist())) for df in (got, want))
    assert_same_rows(got, want)


def test_derived_reports_agree(spark, sf001):
    """Queries defined by others: rollup, buckets, bucket job text and the count sink."""
    direct = sorted(tuple(r) for r in CR.hourly_candles(spark, sf001).collect())
    assert sorted(tuple(r) for r in CR.hourly_candles_from_minutes(spark, sf001).collect()) == direct
    text = {(r.symbol, r.moment, r.open, r.high, r.low, r.close) for r in CR.candle_job_hourly(spark, sf001).collect()}
    lines = {(r.symbol, r.line) for r in CR.candle_files_roundtrip(spark, sf001).collect()}
    assert {(s, ",".join((s, m, o, h, lo, c))) for s, m, o, h, lo, c in text} == lines
    counts = {r.word: r.n for r in TR.word_counts(spark, sf001).collect()}
    sink = dict(r.line.split("\t") for r in TR.count_lines_roundtrip(spark, sf001).collect())
    assert {w: int(n) for w, n in sink.items()} == counts
    job = {r.word: r.n for r in TR.word_count_job(spark, sf001).collect()}
    assert job == counts
    ranked = TR.counts_in_byte_order(spark, sf001).collect()
    assert [r.word for r in sorted(ranked, key=lambda r: r.ord)] == sorted(counts, key=lambda w: w.encode())
    parts = CR.candles_in_ordered_parts(spark, sf001).collect()
    order = sorted(parts, key=lambda r: (r.symbol.encode(), r.moment))
    assert [r.part for r in order] == sorted(r.part for r in order)
    assert sorted(tuple(r)[:6] for r in parts) == direct


MORE_CASES = [
    (CR.seven_minute_buckets, CR.SEVEN_MINUTE_BUCKETS_SQL),
    (CR.multi_width_candles, CR.MULTI_WIDTH_CANDLES_SQL),
    (CR.hourly_candles_from_minutes, CR.HOURLY_CANDLES_SQL),
    (CR.price_text, CR.PRICE_TEXT_SQL),
    (CR.moment_roundtrip, CR.MOMENT_ROUNDTRIP_SQL),
    (CR.trades_landing, CR.LANDED_TRADES_SQL),
    (CR.candle_files_roundtrip, CR.CANDLE_LINES_SQL),
    (CR.candle_job_hourly, CR.CANDLE_JOB_SQL),
    (TR.delimiter_tokens, TR.DELIMITER_TOKENS_SQL),
    (TR.ascii_tokens, TR.ASCII_TOKENS_SQL),
    (TR.bigrams, TR.BIGRAMS_SQL),
    (TR.top_100_words, TR.TOP_100_WORDS_SQL),
    (TR.counts_in_byte_order, TR.COUNTS_IN_BYTE_ORDER_SQL),
    (TR.count_lines_roundtrip, TR.COUNT_LINES_SQL),
    (TR.cooccurrences, TR.COOCCURRENCE_SQL),
    (TR.term_document_counts, TR.TERM_DOCUMENT_SQL),
    (MR.ingest, MR.CLEAN_CELLS_SQL),
    (MR.multiply_job, MR.PRODUCT_SQL),
    (MR.nonzero_cell_lines, MR.NONZERO_LINES_SQL),
    (MR.cell_lines_by_side, MR.LINES_BY_SIDE_SQL),
    (MR.operand_lines_union, MR.OPERAND_UNION_SQL),
    (MR.tile_partials, MR.TILE_PARTIALS_SQL),
    (MR.request_checks, MR.REQUEST_CHECKS_SQL),
    (MR.matrix_lines_roundtrip, MR.MATRIX_A_LINES_SQL),
    (MR.tile_assignment, MR.TILE_ASSIGNMENT_SQL),
    (TR.frequent_words, TR.FREQUENT_WORDS_SQL),
    (CR.incremental_hourly_candles, CR.UPSERTED_CANDLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", MORE_CASES, ids=[q.__name__ for q, _ in MORE_CASES])
def test_more_queries_match_expected_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    got = query(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).df()
    for column in got:  # arrays compare as lists
        if len(got) and isinstance(got[column].iloc[0], np.ndarray | list):
            got[column], want[column] = (df[column].map(lambda v: str(np.asarray(v).tolist())) for df in (got, want))
    assert_same_rows(got, want)
