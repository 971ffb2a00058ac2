"""Readers of delivered files: trade CSV by position and plain-text folders."""

from __future__ import annotations

import math

from tessera.session import scratch_path
from tessera.sources.text_files import read_text_folder
from tessera.sources.trade_csv import read_trade_csv, unreadable_lines


def write_lines(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)


def test_trade_csv_by_position(spark):
    folder = scratch_path(spark, "test-trade-csv")
    # made-up delivery: a header, extra fields, empty fields, NaN and an unreadable number
    write_lines(spark, f"{folder}/f1", [
        "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,EXTRA",
        "SVH1,F,20110111100000000,1,30.25,1,x",
        " sv h1 ,F,20110111100000000,2,NaN,1",
        ",,,3,1.5,1",
        "SVH1,F,20110111100000000,four,1.5,1",
    ])
    write_lines(spark, f"{folder}/f2", ["#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME", "GDH1,S,20110111175959999,9,1400.15,2"])
    rows = read_trade_csv(spark, folder).collect()
    assert len(rows) == 5
    by_id = {r.deal_id: r for r in rows}
    assert by_id[1].price == 30.25 and by_id[1].symbol == "SVH1"
    assert by_id[2].symbol == " sv h1 " and math.isnan(by_id[2].price)
    assert by_id[3].symbol is None and by_id[3].moment is None
    assert by_id[9].board == "S"
    bad = unreadable_lines(read_trade_csv(spark, folder)).collect()
    assert len(bad) == 1 and bad[0].deal_id is None and bad[0].price == 1.5


def test_text_folder_line_endings(spark):
    folder = scratch_path(spark, "test-text-folder")
    # made-up documents: carriage returns inside a line, a CRLF pair, an empty line and tabs
    write_lines(spark, f"{folder}/a", ["first\rsecond", "", "third\r", "tab\there"])
    rows = read_text_folder(spark, folder).collect()
    assert sorted(r.line for r in rows) == sorted(["first", "second", "", "third", "tab\there"])
    assert all(r.path.endswith(".txt") for r in rows)


def test_trade_csv_reads_quote_marks_and_flags_bad_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('symbol,board,moment,deal_id,price\n"AB,F,20250203100000000,1,10.5\nCD,F,20250203100000000,x2,11\n')
    got = {r.symbol: (r.deal_id, r.price, r.bad_number) for r in read_trade_csv(spark, str(tmp_path)).collect()}
    assert got == {'"AB': (1, 10.5, False), "CD": (None, 11.0, True)}
