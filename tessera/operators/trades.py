"""Typing, validation, filtering and de-duplication of raw trade rows.

Raw trades carry ``symbol, board, moment, deal_id, price`` (plus delivery
columns). A row is *usable* when its symbol is non-empty, its deal id is
present, its price is present and not NaN, and its moment is a real
``yyyyMMddHHmmssSSS`` date-time. Everything here is a lazy projection or
filter, so the optimizer prunes columns down to what a query reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.moment import day_offset_timestamp, moment_parts, ms_of_day, parse_moment, yyyymmdd_to_date

# Rejection reasons of raw trade rows, in the order they are checked.
REJECT_SYMBOL = "symbol_empty"
REJECT_MOMENT = "bad_moment"
REJECT_DEAL = "deal_id_null"
REJECT_PRICE = "bad_price"


def reject_reason(symbol: Column, moment: Column, deal_id: Column, price: Column) -> Column:
    """First failing check of a raw trade row, or null when the row is usable."""
    valid, _, _ = moment_parts(moment)
    return (
        F.when(symbol.isNull() | (symbol == ""), F.lit(REJECT_SYMBOL))
        .when(~valid, F.lit(REJECT_MOMENT))
        .when(deal_id.isNull(), F.lit(REJECT_DEAL))
        .when(price.isNull() | F.isnan(price), F.lit(REJECT_PRICE))
    )


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with ``ts`` (parsed moment) and ``reason`` (null when usable)."""
    return raw.withColumn("ts", parse_moment(F.col("moment"))).withColumn(
        "reason",
        reject_reason(F.col("symbol"), F.col("moment"), F.col("deal_id"), F.col("price")),
    )


def usable_trades(raw: DataFrame, *keep: str, with_time: bool = False) -> DataFrame:
    """Typed usable trades: ``symbol, ts, deal_id, price`` plus the ``keep`` columns.

    Symbols keep their case and spaces; the trading system and volume are
    dropped unless asked for in ``keep``. With ``with_time`` the trade date
    ``day`` and milliseconds of day ``tod`` come along, read straight from the
    moment digits, which candle bucketing uses without re-deriving them.
    """
    valid, day, tod = moment_parts(F.col("moment"))
    ok = (
        F.col("symbol").isNotNull()
        & (F.col("symbol") != "")
        & F.col("deal_id").isNotNull()
        & F.col("price").isNotNull()
        & ~F.isnan(F.col("price"))
        & valid
    )
    typed = raw.where(ok).select("symbol", "deal_id", "price", day.alias("day"), tod.alias("tod"), *keep)
    time_cols = ["day", "tod"] if with_time else []
    return typed.select(
        "symbol", day_offset_timestamp(F.col("day"), F.col("tod")).alias("ts"), "deal_id", "price", *keep, *time_cols
    )


def events_as_trades(events: DataFrame) -> DataFrame:
    """Map the shared events table onto trades: type, time, id and value."""
    return events.select(
        F.col("event_type").alias("symbol"),
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        F.col("event_id").alias("deal_id"),
        F.col("value").alias("price"),
    ).where(
        F.col("symbol").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("deal_id").isNotNull()
        & F.col("price").isNotNull()
        & ~F.isnan(F.col("price"))
    )


def filter_symbols(trades: DataFrame, securities: str | None) -> DataFrame:
    """Keep trades whose symbol contains a match of ``securities`` (unanchored, case-sensitive)."""
    if securities is None or securities == ".*":
        return trades
    return trades.where(F.col("symbol").rlike(securities))


def filter_dates(trades: DataFrame, date_from: str | None, date_to: str | None) -> DataFrame:
    """Keep trades with ``date_from <= trade date < date_to`` (``yyyyMMdd``; None is open).

    The bound is put on ``ts`` (a pushed Parquet filter on typed tables) and,
    when present, on the date columns too: ``trade_date``, the partition
    column of landed trade tables, so whole date partitions are skipped, and
    ``day``, which rows typed from raw lines carry.
    """
    out = trades
    date_cols = [c for c in ("trade_date", "day") if c in trades.columns]
    if date_from is not None:
        lo = yyyymmdd_to_date(F.lit(date_from))
        out = out.where(F.col("ts") >= lo.cast("timestamp_ntz"))
        for c in date_cols:
            out = out.where(F.col(c) >= lo)
    if date_to is not None:
        hi = yyyymmdd_to_date(F.lit(date_to))
        out = out.where(F.col("ts") < hi.cast("timestamp_ntz"))
        for c in date_cols:
            out = out.where(F.col(c) < hi)
    return out


def raw_lines_of_dates(raw: DataFrame, date_from: str, date_to: str) -> DataFrame:
    """Raw lines that can hold trades with ``date_from <= trade date < date_to`` (``yyyyMMdd``).

    Valid moments sort as text in the order of time, so this filter reaches the scan of the raw
    table and skips row groups there. Lines without a valid moment may stay; typing drops them.
    """
    return raw.where((F.col("moment") >= date_from) & (F.col("moment") < date_to))


def filter_session(trades: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Keep trades whose time of day, to the millisecond, lies in ``[from_ms, to_ms)``."""
    tod = F.col("tod") if "tod" in trades.columns else ms_of_day(F.col("ts"))
    return trades.where((tod >= from_ms) & (tod < to_ms))


def distinct_symbols(trades: DataFrame) -> DataFrame:
    """The distinct symbols of ``trades``, compared exactly."""
    return trades.select("symbol").distinct()


def current_deals(trades: DataFrame) -> DataFrame:
    """One current row per deal id among usable trades with delivery columns.

    The current version is the row with the greatest ``(loaded_at, src_file,
    line_no)``; ``versions`` counts distinct ``(symbol, ts, price)`` and
    ``copies`` counts rows, exact repeats included.
    """
    order = F.struct("loaded_at", "src_file", "line_no")
    latest = F.max_by(F.struct("symbol", "ts", "price"), order)
    return (
        trades.groupBy("deal_id")
        .agg(
            latest.alias("cur"),
            F.count_distinct(F.col("symbol"), F.col("ts"), F.col("price")).alias("versions"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(
            "deal_id",
            F.col("cur.symbol").alias("symbol"),
            F.col("cur.ts").alias("ts"),
            F.col("cur.price").alias("price"),
            "versions",
            "copies",
        )
    )
