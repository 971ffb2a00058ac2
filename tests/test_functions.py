"""Moments, fixed-point text and tokenizers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import ascii_words, delimiter_words, format_fixed, format_moment, parse_moment


def test_moment_roundtrip_and_validity(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = [
            "20250309023000000",  # inside a daylight-saving gap in New York
            "20240229235959999",
            "20230229100000000",
            "20250203240000000",
            "20250203106000000",
            "20250203100060000",
            "2025020310000000",
            "2025-02-03T10:00:00",
            "00000101000000000",
        ]
        df = spark.createDataFrame([(v,) for v in values], "moment string")
        out = {r.moment: (r.ts, r.back) for r in df.select("moment", parse_moment(F.col("moment")).alias("ts")).select(
            "moment", "ts", format_moment(F.col("ts")).alias("back")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out["20250309023000000"] == (dt.datetime(2025, 3, 9, 2, 30), "20250309023000000")
    assert out["20240229235959999"][1] == "20240229235959999"
    for bad in values[2:]:
        assert out[bad] == (None, None), bad


def test_fixed_point_half_up_from_shortest_form(spark):
    cases = {30.25: "30.3", 1400.15: "1400.2", 28.0: "28.0", 0.04: "0.0", 99.95: "100.0", 30.250000001: "30.3", 0.05: "0.1", 1e-7: "0.0", 12345678.25: "12345678.3"}
    df = spark.createDataFrame([(k,) for k in cases], "v double")
    got = {r.v: r.t for r in df.select("v", format_fixed(F.col("v"), 1).alias("t")).collect()}
    assert got == cases
    three = spark.createDataFrame([(0.0005,), (2.0,), (0.00049,)], "v double").select(format_fixed(F.col("v"), 3).alias("t"))
    assert [r.t for r in three.collect()] == ["0.001", "2.000", "0.000"]


def test_tokenizers(spark):
    # made-up lines with punctuation, quotes, non-ASCII letters, an empty line and a null
    lines = ["Hello, world! hello (world)", "don't re-use a_b 3.14", "привет café", "", None, "a b\tc\rd[e]f{g}h*i"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    words = [r.w for r in df.select(delimiter_words(F.col("line")).alias("w")).collect()]
    assert words[0] == ["Hello", "world", "hello", "world"]
    assert words[1] == ["don't", "re-use", "a_b", "3", "14"]
    assert words[2] == ["привет", "café"]
    assert words[3] == [] and words[4] is None
    assert words[5] == ["a b", "c", "d", "e", "f", "g", "h", "i"]
    ascii = [r.w for r in df.select(ascii_words(F.col("line")).alias("w")).collect()]
    assert ascii[1] == ["don", "t", "re", "use", "a_b", "3", "14"]
    assert ascii[2] == ["caf"]
