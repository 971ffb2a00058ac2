"""Golden cases for trade typing, bucketing and candles, plus candle laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import candles as C
from tessera.operators import trades as T

# Made-up trades: boundaries (deals 1, 8, 10), time ties (2/3, 5/6) and half-up rounding (2, 6, 9).
TRADE_LINES = [
    ("SVH1", "F", "20110111095959999", 1, 99.0),
    ("SVH1", "F", "20110111100000000", 3, 30.5),
    ("SVH1", "F", "20110111100000000", 2, 30.25),
    ("SVH1", "F", "20110111100130500", 4, 31.0),
    ("SVH1", "F", "20110111105959999", 6, 29.95),
    ("SVH1", "F", "20110111105959999", 5, 28.0),
    ("SVH1", "F", "20110111110000000", 7, 32.0),
    ("SVH1", "F", "20110111180000000", 8, 99.0),
    ("GDH1", "F", "20110111175959999", 9, 1400.15),
    ("GDH1", "F", "20200101120000000", 10, 99.0),
]
RAW_SCHEMA = "symbol string, board string, moment string, deal_id bigint, price double"


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(TRADE_LINES, RAW_SCHEMA)


def lines(df):
    text = C.candle_text(df)
    return sorted(",".join(r) for r in text.select("symbol", "moment", "open", "high", "low", "close").collect())


def test_hourly_fixture(raw):
    spec = C.CandleSpec(width_ms=3_600_000, date_to="20200101")
    assert lines(C.candles(T.usable_trades(raw), spec)) == [
        "GDH1,20110111170000000,1400.2,1400.2,1400.2,1400.2",
        "SVH1,20110111100000000,30.3,31.0,28.0,30.0",
        "SVH1,20110111110000000,32.0,32.0,32.0,32.0",
    ]


def test_seven_minutes_restart_at_open(raw):
    spec = C.CandleSpec(width_ms=420_000, date_to="20200101")
    assert lines(C.candles(T.usable_trades(raw), spec)) == [
        "GDH1,20110111175600000,1400.2,1400.2,1400.2,1400.2",
        "SVH1,20110111100000000,30.3,31.0,30.3,31.0",
        "SVH1,20110111105600000,28.0,32.0,28.0,32.0",
    ]


def test_one_second_both_modes(raw):
    usable = T.usable_trades(raw)
    exact = C.candle_text(C.candles(usable, C.CandleSpec(width_ms=1000, date_to="20200101")))
    minutes = C.candle_text(C.candles(usable, C.CandleSpec(width_ms=1000, date_to="20200101", minute_resolution=True)))
    got = {(r.symbol, r.moment[8:14]): (r.open, r.high, r.low, r.close) for r in exact.collect()}
    assert got == {
        ("GDH1", "175959"): ("1400.2", "1400.2", "1400.2", "1400.2"),
        ("SVH1", "100000"): ("30.3", "30.5", "30.3", "30.5"),
        ("SVH1", "100130"): ("31.0", "31.0", "31.0", "31.0"),
        ("SVH1", "105959"): ("28.0", "30.0", "28.0", "30.0"),
        ("SVH1", "110000"): ("32.0", "32.0", "32.0", "32.0"),
    }
    starts = sorted((r.symbol, r.moment[8:14]) for r in minutes.collect())
    assert starts == [("GDH1", "175900"), ("SVH1", "100000"), ("SVH1", "100100"), ("SVH1", "105900"), ("SVH1", "110000")]


def test_minute_resolution_ninety_seconds(spark):
    # minutes 0..5 after the open map to candles 0, 0, 1, 3, 3, 4 minutes at width 90 s
    rows = [("X", "F", f"20240102{10 + m // 60:02d}{m % 60:02d}15000", m, 1.0) for m in range(6)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    b = C.assign_buckets(T.usable_trades(raw), C.CandleSpec(width_ms=90_000, minute_resolution=True))
    got = sorted((r.deal_id, r.moment.minute) for r in b.collect())
    assert [m for _, m in got] == [0, 0, 1, 3, 3, 4]


def test_symbol_regex_is_unanchored_search(raw):
    kept = T.filter_symbols(T.usable_trades(raw), "VH")
    assert {r.symbol for r in kept.collect()} == {"SVH1"}


def test_unusable_rows_and_reasons(spark):
    # made-up dirty rows: empty symbol, bad moments, null id, NaN price
    rows = [
        ("", "F", "20250203100000000", 1, 1.0),
        ("A", "F", "2025020310000000", 2, 1.0),
        ("A", "F", "2025-02-03 10:00:00", 3, 1.0),
        ("A", "F", "20250230100000000", 4, 1.0),
        ("A", "F", "20250203240000000", 5, 1.0),
        ("A", "F", "20250203106000000", 6, 1.0),
        ("A", "F", None, 7, 1.0),
        ("A", "F", "20250203100000000", None, 1.0),
        ("A", "F", "20250203100000000", 9, float("nan")),
        ("A", "F", "20250203100000000", 10, None),
        ("A ", "F", "20240229235959999", 11, 2.5),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    reasons = {r.deal_id: r.reason for r in T.with_reject_reason(raw).collect()}
    assert reasons[1] == T.REJECT_SYMBOL
    assert all(reasons[k] == T.REJECT_MOMENT for k in (2, 3, 4, 5, 6, 7))
    assert reasons[None] == T.REJECT_DEAL
    assert reasons[9] == T.REJECT_PRICE and reasons[10] == T.REJECT_PRICE
    assert reasons[11] is None
    usable = T.usable_trades(raw).collect()
    assert [(r.symbol, r.ts) for r in usable] == [("A ", dt.datetime(2024, 2, 29, 23, 59, 59, 999000))]


def test_date_bounds_half_open(spark):
    rows = [("A", "F", "20250331235959999", 1, 1.0), ("A", "F", "20250401000000000", 2, 1.0), ("A", "F", "20250301000000000", 3, 1.0)]
    kept = T.filter_dates(T.usable_trades(spark.createDataFrame(rows, RAW_SCHEMA)), "20250301", "20250401")
    assert sorted(r.deal_id for r in kept.collect()) == [1, 3]


def test_repeats_and_order_do_not_change_candles(raw):
    usable = T.usable_trades(raw)
    once = sorted(C.candles(usable).collect())
    twice = sorted(C.candles(usable.unionByName(usable).repartition(7)).collect())
    assert once == twice


def test_rollup_and_multi_width_equal_direct(spark, sf0001):
    usable = T.usable_trades(spark.read.parquet(f"{sf0001}/trades.parquet"))
    direct = sorted(C.candles(usable).collect())
    assert sorted(C.hourly_from_minutes(usable).collect()) == direct
    multi = C.candles_multi_width(usable, [60_000, 300_000, 3_600_000, 28_800_000])
    for w in (60_000, 300_000, 3_600_000, 28_800_000):
        one = sorted(C.candles(usable, C.CandleSpec(width_ms=w)).collect())
        got = sorted(r[1:] for r in multi.where(F.col("width_ms") == w).collect())
        assert got == [tuple(r) for r in one]
    odd = C.candles_multi_width(usable, [60_000, 420_000])
    seven = sorted(C.candles(usable, C.CandleSpec(width_ms=420_000)).collect())
    assert sorted(r[1:] for r in odd.where(F.col("width_ms") == 420_000).collect()) == [tuple(r) for r in seven]


def test_candle_laws(spark, sf0001):
    usable = T.usable_trades(spark.read.parquet(f"{sf0001}/trades.parquet"))
    for r in C.candles(usable).collect():
        assert r.low <= r.open <= r.high and r.low <= r.close <= r.high


def test_per_config_equals_single_runs(spark, sf0001):
    usable = T.usable_trades(spark.read.parquet(f"{sf0001}/trades.parquet"))
    specs = [
        (1, C.CandleSpec()),
        (2, C.CandleSpec(width_ms=300_000, securities="^XLWN1$|^HTN5$", time_from="1030", time_to="1645")),
        (3, C.CandleSpec(width_ms=90_000, securities="ZP", date_from="20250301", date_to="20250401")),
    ]
    together = C.candles_for_configs(usable, specs)
    for cid, spec in specs:
        alone = sorted(tuple(r) for r in C.candles(usable, spec).collect())
        got = sorted(r[1:] for r in together.where(F.col("config_id") == cid).collect())
        assert got == alone


def test_config_validation(spark):
    rows = [
        (1, 3600000, ".*", None, None, "1000", "1800", 1),
        (8, 0, ".*", None, None, "1000", "1800", 1),
        (9, 3600000, ".*", None, None, "1800", "1000", 1),
        (10, 3600000, "(", None, None, "1000", "1800", 1),
        (11, 3600000, ".*", "20250230", None, "1000", "1800", 1),
        (12, 3600000, ".*", None, "20200101", "1000", "1800", 1),
        (13, 3600000, ".*", None, None, "1000", "2460", 1),
        (14, 3600000, ".*", None, None, "1000", "1800", 0),
    ]
    schema = "config_id bigint, width_ms bigint, securities string, date_from string, date_to string, time_from string, time_to string, num_reducers int"
    got = {r.config_id: r.reason for r in C.validate_configs(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: None, 8: "width", 9: "session", 10: "securities", 11: "date_from", 12: None, 13: "session", 14: "reducers"}


def test_sorted_parts_law(spark, sf0001):
    usable = T.usable_trades(spark.read.parquet(f"{sf0001}/trades.parquet"))
    parts = C.sort_into_parts(C.candles(usable), 5).withColumn("part", F.spark_partition_id())
    rows = [(r.part, r.symbol.encode("utf-8"), r.moment) for r in parts.collect()]
    keys = [(s, m) for _, s, m in rows]
    assert keys == sorted(keys)
    assert [p for p, _, _ in rows] == sorted(p for p, _, _ in rows)


def test_quantiles_within_rank_error(spark, sf0001):
    usable = T.usable_trades(spark.read.parquet(f"{sf0001}/trades.parquet"), "loaded_at")
    q = {(r.symbol, r.date): r for r in C.price_quantiles(usable).collect()}
    session = C.session_buckets(usable, C.CandleSpec()).select("symbol", "day", "price").collect()
    groups = {}
    for r in session:
        groups.setdefault((r.symbol, r.day), []).append(r.price)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        got = q[key]
        assert got.n == n
        for p, target in ((got.p50, 0.5 * n), (got.p90, 0.9 * n)):
            ranks = [k + 1 for k, x in enumerate(prices) if x == p]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_keyword_form_and_bad_settings(raw):
    usable = T.usable_trades(raw)
    assert sorted(C.candles_of(usable, date_to="20200101").collect()) == sorted(
        C.candles(usable, C.CandleSpec(date_to="20200101")).collect()
    )
    for bad in (dict(width_ms=0), dict(securities="("), dict(time_from="1800", time_to="1000"), dict(date_from="20250230")):
        with pytest.raises(ValueError):
            C.candles_of(usable, **bad)


def test_per_setting_job_writes_ordered_parts(spark, sf0001):
    import os

    from tessera.plans.jobs import run_candles_per_config
    from tessera.session import scratch_path

    raw = spark.read.parquet(f"{sf0001}/trades.parquet")
    configs = spark.read.parquet(f"{sf0001}/candle_configs.parquet")
    out = scratch_path(spark, "test-per-setting")
    report = run_candles_per_config(raw, configs, out)
    refused = {r.config_id for r in report.refused.collect()}
    valid = {r.config_id: r for r in configs.collect() if r.config_id not in refused}
    folder = out.replace("file:", "")
    for cid, row in valid.items():
        parts = sorted(f for f in os.listdir(f"{folder}/config_id={cid}") if f.startswith("part-"))
        assert len(parts) <= row.num_reducers
        seen = []
        for p in parts:
            seen += [(r.symbol.encode(), r.moment) for r in spark.read.parquet(f"{folder}/config_id={cid}/{p}").collect()]
        assert seen == sorted(seen)
    assert refused == {r.config_id for r in C.validate_configs(configs).where("not valid").collect()}


def test_results_do_not_depend_on_session_zone(spark, sf0001):
    from tessera.plans import candle_reports as CR

    def run():
        return (
            sorted(tuple(r) for r in CR.hourly_candles(spark, sf0001).collect()),
            sorted(tuple(r) for r in CR.events_hourly_candles(spark, sf0001).collect()),
            sorted(tuple(r) for r in CR.moment_roundtrip(spark, sf0001).collect()),
        )

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_candle_job_counts_rejects_and_writes_lines(spark, raw):
    from tessera.plans.jobs import read_candle_job_output, run_candles
    from tessera.session import scratch_path

    # made-up extra lines: an empty symbol and an impossible date
    bad = spark.createDataFrame([("", "F", "20110111100000000", 11, 1.0), ("SVH1", "F", "20110230100000000", 12, 1.0)], RAW_SCHEMA)
    out = scratch_path(spark, "test-candle-job")
    report = run_candles(raw.unionByName(bad), out, C.CandleSpec(date_to="20200101"), parts=3)
    assert report.rejected == 2
    assert sorted(r.symbol for r in report.symbols.collect()) == ["GDH1", "SVH1"]
    got = sorted(",".join(r) for r in read_candle_job_output(spark, out).collect())
    assert got == [
        "GDH1,20110111170000000,1400.2,1400.2,1400.2,1400.2",
        "SVH1,20110111100000000,30.3,31.0,28.0,30.0",
        "SVH1,20110111110000000,32.0,32.0,32.0,32.0",
    ]


def test_no_valid_setting_gives_no_candles(spark, sf0001, tmp_path):
    from tessera.plans.jobs import run_candles_per_config

    configs = spark.read.parquet(f"{sf0001}/candle_configs.parquet").withColumn("width_ms", F.lit(0).cast("bigint"))
    report = run_candles_per_config(spark.read.parquet(f"{sf0001}/trades.parquet"), configs, str(tmp_path / "out"))
    assert report.refused.count() == configs.count()
    assert spark.read.parquet(report.out).count() == 0
