"""Candles over a stream of raw trade rows.

``start_candle_stream`` keeps every candle up to date, however late its trades
arrive: the state store holds one mergeable partial candle per
``(symbol, day, bucket)`` and each micro-batch re-emits the candles it touched.
State grows with the number of candles, not with the number of trades.

``start_closed_candle_stream`` bounds the state instead: the candle start is
the event-time column with a watermark of ``width + lateness``, a candle is
written once (append mode) when the watermark passes it, and trades arriving
after that are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.moment import day_offset_timestamp
from tessera.operators import candles as C
from tessera.operators import trades as T
from tessera.streaming.tables import latest_versions, write_versions

PARTIAL_VALUES = ["first", "last", "high", "low"]


def start_candle_stream(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    spec: C.CandleSpec = C.CandleSpec(),
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining candles of a raw trade stream into the versioned ``table``."""
    spec.validate()
    partial = C.partial_candles(C.session_buckets(T.usable_trades(raw_stream, with_time=True), spec), ["symbol"])
    writer = (
        partial.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_versions(df, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streamed_candles(spark: SparkSession, table: str) -> DataFrame:
    """The current candles of a table fed by :func:`start_candle_stream`."""
    latest = latest_versions(spark, table, ["symbol", "day", "bucket"], PARTIAL_VALUES)
    return C.finish(latest, ["symbol"])


def start_closed_candle_stream(
    raw_stream: DataFrame,
    out: str,
    checkpoint: str,
    spec: C.CandleSpec = C.CandleSpec(),
    lateness_ms: int = 3_600_000,
) -> StreamingQuery:
    """Write each candle once, after the watermark passes its end plus ``lateness_ms``.

    Output rows are ``symbol, moment, open, high, low, close`` appended to the
    Parquet folder ``out`` (exactly once through the file sink's log).
    """
    spec.validate()
    b = C.session_buckets(T.usable_trades(raw_stream, with_time=True), spec)
    # watermarks need an instant: the candle start read as UTC, which no zone rule can fold
    start = F.timestamp_millis(F.unix_date(F.col("day")).cast("bigint") * 86_400_000 + F.col("bucket"))
    b = b.withColumn("start", start).withWatermark("start", f"{int(spec.width_ms + lateness_ms)} milliseconds")
    key = F.struct("tod", "deal_id", "price")
    agg = b.groupBy("symbol", "start", "day", "bucket").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.max("price").alias("high"), F.min("price").alias("low")
    )
    result = agg.select(
        "symbol",
        day_offset_timestamp(F.col("day"), F.col("bucket")).alias("moment"),
        F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close")
    )
    return (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
