"""Streaming jobs over files written by the test equal their batch counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import candles as C
from tessera.operators import text as X
from tessera.operators import trades as T
from tessera.session import scratch_path
from tessera.streaming.candles import start_candle_stream, start_closed_candle_stream, streamed_candles
from tessera.streaming.words import start_word_count_stream, streamed_word_counts

RAW = "symbol string, board string, moment string, deal_id bigint, price double, volume bigint, src_file string, line_no bigint, loaded_at timestamp_ntz"


def test_candle_stream_with_restart(spark, sf0001):
    trades = spark.read.parquet(f"{sf0001}/trades.parquet")
    src = scratch_path(spark, "test-stream-src")
    table, ckpt = scratch_path(spark, "test-stream-table"), scratch_path(spark, "test-stream-ckpt")
    days = sorted(r.d for r in trades.select(F.to_date("loaded_at").alias("d")).distinct().collect())
    half = days[len(days) // 2]
    trades.where(F.to_date("loaded_at") <= half).write.parquet(f"{src}/round1")

    def run():
        stream = spark.readStream.schema(RAW).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
        start_candle_stream(stream, table, ckpt).awaitTermination()

    run()
    trades.where(F.to_date("loaded_at") > half).write.parquet(f"{src}/round2")
    run()
    run()  # nothing new: the checkpoint prevents applying files twice
    want = sorted(tuple(r) for r in C.candles(T.usable_trades(trades)).collect())
    assert sorted(tuple(r) for r in streamed_candles(spark, table).collect()) == want


def test_word_count_stream(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    src = scratch_path(spark, "test-words-src")
    lines.repartitionByRange(4, "line_id").write.parquet(src)
    table, ckpt = scratch_path(spark, "test-words-table"), scratch_path(spark, "test-words-ckpt")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
    start_word_count_stream(stream, table, ckpt).awaitTermination()
    assert sorted(tuple(r) for r in streamed_word_counts(spark, table).collect()) == sorted(
        tuple(r) for r in X.word_count(lines).collect()
    )


def made_up_trade_stream(spark, name):
    """A stream over one file with two trades of one hour, made up for the test."""
    src = scratch_path(spark, name)
    rows = [("AB1", "F", f"2025020310{m}00000", n, 10.0 + n, 1, "f1.csv", n, None) for n, m in ((2, "00"), (3, "03"))]
    spark.createDataFrame(rows, RAW).write.parquet(src)
    return spark.readStream.schema(RAW).parquet(src)


def test_candle_stream_takes_the_time_from_the_moment(spark, monkeypatch):
    # Deriving it again from the timestamp takes several times as long as all other work on a trade.
    monkeypatch.setattr(C, "ms_of_day", None)
    table = scratch_path(spark, "test-time-table")
    stream = made_up_trade_stream(spark, "test-time-src")
    start_candle_stream(stream, table, scratch_path(spark, "test-time-ckpt")).awaitTermination()
    assert [tuple(r)[2:] for r in streamed_candles(spark, table).collect()] == [(12.0, 13.0, 12.0, 13.0)]


def test_closed_candle_stream_takes_the_time_from_the_moment(spark, monkeypatch):
    monkeypatch.setattr(C, "ms_of_day", None)
    stream, out = made_up_trade_stream(spark, "test-closed-src"), scratch_path(spark, "test-closed-out")
    start_closed_candle_stream(stream, out, scratch_path(spark, "test-closed-ckpt")).awaitTermination()
    # The single hour stays open until later trades move the watermark.
    assert spark.read.schema("symbol string").parquet(out).isEmpty()
