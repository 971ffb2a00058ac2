"""Landing raw trades and upserting candles: idempotence, quarantine and final state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import candles as C
from tessera.operators import trades as T
from tessera.plans import landing
from tessera.plans.landing import (
    applied_loads,
    compact_landed_trades,
    current_candles,
    land_trades,
    landed_trades,
    quarantined_trades,
    upsert_candles,
)
from tessera.session import scratch_path

SCHEMA = "symbol string, board string, moment string, deal_id bigint, price double, volume bigint, src_file string, line_no bigint, loaded_at timestamp_ntz"
T1, T2, T3 = dt.datetime(2025, 2, 3, 12), dt.datetime(2025, 2, 4, 12), dt.datetime(2025, 2, 5, 12)
# made-up deliveries: a repeat, a re-sent deal, a correction and two bad lines
ROWS = [
    ("AB1", "F", "20250203100000000", 1, 10.0, 5, "f1.csv", 2, T1),
    ("AB1", "F", "20250203100000000", 1, 10.0, 5, "f1.csv", 2, T1),
    ("AB1", "S", "20250203103000000", 2, 11.0, 1, "f1.csv", 3, T1),
    ("", "F", "20250203103000000", 3, 11.0, 1, "f1.csv", 4, T1),
    ("AB1", "O", "20250203103000000", 2, 11.0, 9, "f2.csv", 2, T2),
    ("AB1", "F", "20250203103000000", 2, 12.5, 1, "f2.csv", 3, T2),
    ("AB1", "F", "2025020310", 4, 12.5, 1, "f2.csv", 4, T2),
    ("AB1", "F", "20250203113000000", 5, 9.0, 1, "f3.csv", 2, T3),
]


def test_land_each_file_once(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    root = scratch_path(spark, "test-landing")
    first = land_trades(spark, raw.where(F.col("loaded_at") <= T1), root)
    assert first.files == 1
    second = land_trades(spark, raw, root)
    assert second.files == 2
    assert land_trades(spark, raw, root).files == 0
    got = {(r.deal_id, r.price): (r.board, r.volume, r.first_file) for r in landed_trades(spark, root).collect()}
    assert got == {
        (1, 10.0): ("F", 5, "f1.csv"),
        (2, 11.0): ("S", 1, "f1.csv"),
        (2, 12.5): ("F", 1, "f2.csv"),
        (5, 9.0): ("F", 1, "f3.csv"),
    }
    reasons = sorted((r.src_file, r.line_no, r.reason) for r in quarantined_trades(spark, root).collect())
    assert reasons == [("f1.csv", 4, T.REJECT_SYMBOL), ("f2.csv", 4, T.REJECT_MOMENT)]


def landed(spark, root):
    return sorted(map(tuple, landed_trades(spark, root).collect()))


def test_compaction_changes_nothing_that_readers_see(spark, monkeypatch):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    plain, root = scratch_path(spark, "test-plain"), scratch_path(spark, "test-compaction")
    land_trades(spark, raw, plain)
    assert compact_landed_trades(spark, root) == 0
    land_trades(spark, raw.where(F.col("loaded_at") >= T2), root, batch_per_load=True)
    before = landed(spark, root)
    assert compact_landed_trades(spark, root) == 2
    assert landed(spark, root) == before
    # The oldest file comes last and takes over what it brought first; known files are not landed again.
    assert land_trades(spark, raw, root, batch_per_load=True).files == 1
    assert landed(spark, root) == landed(spark, plain)

    def stopped(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(type(spark), "createDataFrame", stopped)
        compact_landed_trades(spark, root)
    assert landed(spark, root) == landed(spark, plain)
    assert compact_landed_trades(spark, root) == 1
    assert compact_landed_trades(spark, root) == 0
    assert landed(spark, root) == landed(spark, plain)
    # Reads open the merged table alone.
    opened = {r[0] for r in landing._current_rows(spark, root).selectExpr("input_file_name()").distinct().collect()}
    assert opened and all("/merged/" in name for name in opened)
    # Nor do they merge its rows once more.
    assert "Aggregate" not in landed_trades(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert land_trades(spark, raw, root).files == 0


def test_equal_load_times_and_late_files_lose_nothing(spark):
    raw = spark.createDataFrame(
        [
            ("AB1", "F", "20250203100000000", 1, 10.0, 5, "f2.csv", 2, T2),
            ("AB1", "F", "20250203110000000", 2, 11.0, 1, "f3.csv", 2, T2),
            ("AB1", "S", "20250203100000000", 1, 10.0, 7, "f1.csv", 2, T1),
        ],
        SCHEMA,
    )
    root = scratch_path(spark, "test-late")
    for files in (["f2.csv"], ["f2.csv", "f3.csv"], ["f1.csv", "f2.csv", "f3.csv"]):
        assert land_trades(spark, raw.where(F.col("src_file").isin(files)), root).files == 1
    got = {r.deal_id: (r.board, r.volume, r.first_file) for r in landed_trades(spark, root).collect()}
    assert got == {1: ("S", 7, "f1.csv"), 2: ("F", 1, "f3.csv")}


def test_landing_resumes_a_stopped_batch(spark, monkeypatch):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    root = scratch_path(spark, "test-stopped")
    whole = landing.write_batch_partition

    def stopped(df, path, *partitions):
        if path.endswith("/finished"):
            raise InterruptedError
        whole(df, path, *partitions)

    monkeypatch.setattr(landing, "write_batch_partition", stopped)
    with pytest.raises(InterruptedError):
        land_trades(spark, raw.where(F.col("loaded_at") <= T1), root)
    monkeypatch.setattr(landing, "write_batch_partition", whole)
    assert [land_trades(spark, raw, root).files for _ in range(3)] == [1, 2, 0]
    assert landed_trades(spark, root).count() == 4
    assert quarantined_trades(spark, root).count() == 2


def test_late_trades_change_their_candle(spark):
    usable = T.usable_trades(spark.createDataFrame(ROWS, SCHEMA), "loaded_at")
    root = scratch_path(spark, "test-late-candle")
    assert upsert_candles(spark, usable.where(F.col("loaded_at") != T2), root) == 2
    assert upsert_candles(spark, usable, root) == 1
    assert upsert_candles(spark, usable, root) == 0
    assert sorted(r.loaded_at for r in applied_loads(spark, root).collect()) == [T1, T2, T3]
    ten = min(current_candles(spark, root).collect(), key=lambda r: r.moment)
    assert (ten.open, ten.high, ten.low, ten.close, ten.updated_at) == (10.0, 12.5, 10.0, 12.5, T2)


def test_upsert_equals_batch_candles(spark, sf0001):
    usable = T.usable_trades(spark.read.parquet(f"{sf0001}/trades.parquet"), "loaded_at")
    loads = sorted(r.loaded_at for r in usable.select("loaded_at").distinct().collect())
    cut = loads[len(loads) // 2]
    root = scratch_path(spark, "test-upsert")
    early = usable.where(F.col("loaded_at") <= cut)
    assert upsert_candles(spark, usable.where(F.col("loaded_at") > cut), root) + upsert_candles(spark, early, root) == len(loads)
    assert upsert_candles(spark, usable, root) == 0
    got = current_candles(spark, root)
    want = C.candles(usable)
    assert sorted(tuple(r)[:6] for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    touched = C.session_buckets(usable, C.CandleSpec()).groupBy("symbol", "day", "bucket").agg(F.max("loaded_at").alias("u"))
    expect = {(r.symbol, r.day, r.bucket): r.u for r in touched.collect()}
    for r in got.collect():
        assert expect[(r.symbol, r.moment.date(), (r.moment - dt.datetime.combine(r.moment.date(), dt.time())) // dt.timedelta(milliseconds=1))] == r.updated_at


def filters(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Filter" in line]


def test_rejecting_lines_builds_no_timestamps(spark):
    checked = T.with_reject_reason(spark.createDataFrame(ROWS, SCHEMA).repartition(2))
    for kept in (checked.where("reason is null"), checked.where("reason is not null")):
        assert filters(kept) and not any("timestampadd" in line.lower() for line in filters(kept))


def test_accepted_lines_are_typed_without_the_rejection_checks(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(landing, "write_batch_partition", lambda df, path, *_: written.update({path: df}))
    rows = spark.createDataFrame(ROWS, SCHEMA).withColumn("batch", F.lit("b"))
    landing.land_trade_batches(rows, "made-up")
    assert written["made-up/typed"].count() == 4 and written["made-up/quarantine"].count() == 2
    assert T.REJECT_MOMENT not in "".join(filters(written["made-up/typed"]))
