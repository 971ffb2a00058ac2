"""Candle and trade reports over a folder of Parquet tables.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds
``trades.parquet`` (raw trade lines), ``candle_configs.parquet`` or
``events.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fixed_point import format_fixed
from tessera.functions.moment import format_moment, parse_moment
from tessera.operators import candles as C
from tessera.operators import trades as T
from tessera.session import read_table, scratch_path
from tessera.sinks.files import read_candle_folders, write_candle_folders, write_ordered_candles

DEFAULT = C.CandleSpec()
SESSION_FROM_MS = DEFAULT.from_ms
SESSION_TO_MS = DEFAULT.to_ms
TRADE_OUT = ["symbol", "ts", "deal_id", "price", "src_file", "line_no"]


def _usable(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return T.usable_trades(read_table(spark, data_dir, "trades"), *keep)


def _timed(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Usable trades with their date and ms of day, ready for bucketing."""
    return T.usable_trades(read_table(spark, data_dir, "trades"), *keep, with_time=True)


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles over the 10:00-18:00 session with exact (unrounded) prices."""
    return C.candles(_timed(spark, data_dir), DEFAULT)


def events_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly session candles of the shared events table, in text form.

    Event types are the instruments, event ids the deal ids and values the
    prices; ``ohlc`` joins the four one-decimal prices with commas.
    """
    trades = T.events_as_trades(read_table(spark, data_dir, "events"))
    text = C.candle_text(C.candles(trades, DEFAULT))
    return text.select("symbol", "moment", F.concat_ws(",", "open", "high", "low", "close").alias("ohlc"))


def seven_minute_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable session trade with the start of its 7-minute candle."""
    return C.assign_buckets(_timed(spark, data_dir), C.CandleSpec(width_ms=420_000))


def multi_width_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles at 1 min, 5 min, 1 h and the whole 8 h session from one scan."""
    return C.candles_multi_width(_timed(spark, data_dir), [60_000, 300_000, 3_600_000, 28_800_000])


def hourly_candles_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles rolled up from one-minute candles."""
    return C.hourly_from_minutes(_timed(spark, data_dir), DEFAULT)


def session_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per symbol and day in the session."""
    return C.price_quantiles(_timed(spark, data_dir), DEFAULT)


def candles_in_ordered_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles written as 40 range-ordered parts and read back with their part."""
    out = scratch_path(spark, "ordered-candles")
    write_ordered_candles(hourly_candles(spark, data_dir), out, parts=40)
    back = spark.read.schema(
        "symbol string, moment timestamp_ntz, open double, high double, low double, close double"
    ).parquet(out)
    part = F.regexp_extract(F.input_file_name(), r"part-([0-9]+)", 1).cast("int")
    return back.withColumn("part", part)


def candle_files_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles written as text lines in one folder per symbol, read back."""
    out = scratch_path(spark, "candle-lines")
    write_candle_folders(C.candle_text(hourly_candles(spark, data_dir)), out)
    return read_candle_folders(spark, out).select("symbol", "line")


def candle_config_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and first failing check of every candle setting."""
    return C.validate_configs(read_table(spark, data_dir, "candle_configs"))


def candles_for_each_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles of every valid candle setting over all trades, written per setting and read back.

    The settings table is a small parameter table: its valid rows are read on
    the driver to build the per-setting filters and buckets; the trades are
    scanned once for all of them.
    """
    from tessera.plans.jobs import run_candles_per_config

    out = scratch_path(spark, "candles-per-setting")
    report = run_candles_per_config(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "candle_configs"), out)
    report.refused.write.json(scratch_path(spark, "refused-settings"))
    return spark.read.schema(
        "symbol string, moment timestamp_ntz, open double, high double, low double, close double, config_id bigint"
    ).parquet(out).select("config_id", "symbol", "moment", "open", "high", "low", "close")


def trade_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trades typed as ``symbol, ts, deal_id, price`` with their source line."""
    return _usable(spark, data_dir, "src_file", "line_no")


def trades_matching_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trades whose symbol contains a match of ``H[0-9]$``."""
    return T.filter_symbols(_usable(spark, data_dir, "src_file", "line_no"), r"H[0-9]$").select(*TRADE_OUT)


def trades_in_march(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trades dated from 2025-03-01 up to, not including, 2025-04-01."""
    dates = "20250301", "20250401"
    raw = T.raw_lines_of_dates(read_table(spark, data_dir, "trades"), *dates)
    return T.filter_dates(T.usable_trades(raw, "src_file", "line_no"), *dates).select(*TRADE_OUT)


def trades_in_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trades made between 10:00:00.000 and 18:00:00.000 (exclusive) on any day."""
    return T.filter_session(_usable(spark, data_dir, "src_file", "line_no"), SESSION_FROM_MS, SESSION_TO_MS).select(
        *TRADE_OUT
    )


def session_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols with a usable trade passing the default candle filters."""
    kept = T.filter_session(_timed(spark, data_dir), SESSION_FROM_MS, SESSION_TO_MS)
    return T.distinct_symbols(kept)


def current_deal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per deal id with its number of versions and copies."""
    return T.current_deals(_usable(spark, data_dir, "loaded_at", "src_file", "line_no"))


def price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trade price with its one-decimal half-up text."""
    prices = (
        read_table(spark, data_dir, "trades")
        .select("price")
        .where(F.col("price").isNotNull() & ~F.isnan("price"))
        .distinct()
    )
    return prices.select("price", format_fixed(F.col("price"), 1).alias("text"))


def moment_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct moment string parsed to a timestamp and formatted back."""
    moments = read_table(spark, data_dir, "trades").select("moment").where(F.col("moment").isNotNull()).distinct()
    ts = parse_moment(F.col("moment"))
    return moments.select("moment", ts.alias("ts")).select(
        "moment", "ts", F.when(F.col("ts").isNotNull(), format_moment(F.col("ts"))).alias("back")
    )


def candle_job_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle job: hourly session candles written per symbol in ordered parts, read back."""
    from tessera.plans.jobs import read_candle_job_output, run_candles

    out = scratch_path(spark, "candle-job")
    run_candles(read_table(spark, data_dir, "trades"), out, DEFAULT)
    return read_candle_job_output(spark, out)


def candle_job_minute_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle job at width 1000 ms counted in whole minutes, in 40 ordered parts."""
    from tessera.plans.jobs import read_candle_job_output, run_candles

    out = scratch_path(spark, "candle-job-minutes")
    spec = C.CandleSpec(width_ms=1000, minute_resolution=True)
    run_candles(read_table(spark, data_dir, "trades"), out, spec, parts=40)
    return read_candle_job_output(spark, out)


# DuckDB SQL stating the expected result over the same tables (views named after them); the tests compare.

USABLE_TRADES_SQL = r"""
SELECT symbol, board, moment, deal_id, price, volume, src_file, line_no, loaded_at,
       try_strptime(moment, '%Y%m%d%H%M%S%g') AS ts
FROM trades
WHERE symbol <> '' AND deal_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND regexp_full_match(moment, '[0-9]{17}') AND TRY_CAST(substr(moment, 13, 2) AS INT) < 60
  AND try_strptime(moment, '%Y%m%d%H%M%S%g') IS NOT NULL
"""

HOURLY_CANDLES_SQL = (
    "WITH u AS (" + USABLE_TRADES_SQL + r"""),
t AS (SELECT symbol, deal_id, price, CAST(ts AS DATE) AS day,
             epoch_ms(ts) - epoch_ms(CAST(CAST(ts AS DATE) AS TIMESTAMP)) AS tod FROM u)
SELECT symbol,
       CAST(day AS TIMESTAMP) + to_milliseconds(36000000 + (tod - 36000000) // 3600000 * 3600000) AS moment,
       arg_min(price, (tod, deal_id, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (tod, deal_id, price)) AS close
FROM t WHERE tod >= 36000000 AND tod < 64800000
GROUP BY symbol, day, (tod - 36000000) // 3600000
"""
)

EVENTS_HOURLY_CANDLES_SQL = r"""
WITH t AS (
  SELECT event_type AS symbol, event_id AS id, value::DECIMAL(18,6) AS p,
         epoch_ms(ts) // 86400000 * 86400000 AS day_ms, epoch_ms(ts) % 86400000 AS tod
  FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND event_id IS NOT NULL AND value IS NOT NULL)
SELECT symbol,
       strftime(epoch_ms(day_ms + 36000000 + (tod - 36000000) // 3600000 * 3600000), '%Y%m%d%H%M%S%g') AS moment,
       concat_ws(',', round(arg_min(p, (tod, id, p)), 1), round(max(p), 1),
                      round(min(p), 1), round(arg_max(p, (tod, id, p)), 1)) AS ohlc
FROM t WHERE tod >= 36000000 AND tod < 64800000 GROUP BY 1, 2
"""

SESSION_TRADES_SQL = (
    "SELECT symbol, ts, deal_id, price, src_file, line_no FROM (" + USABLE_TRADES_SQL + ") "
    "WHERE epoch_ms(ts) - epoch_ms(CAST(CAST(ts AS DATE) AS TIMESTAMP)) BETWEEN 36000000 AND 64799999"
)

MARCH_TRADES_SQL = (
    "SELECT symbol, ts, deal_id, price, src_file, line_no FROM (" + USABLE_TRADES_SQL + ") "
    "WHERE ts >= TIMESTAMP '2025-03-01' AND ts < TIMESTAMP '2025-04-01'"
)

H_DIGIT_TRADES_SQL = (
    "SELECT symbol, ts, deal_id, price, src_file, line_no FROM (" + USABLE_TRADES_SQL + ") "
    "WHERE regexp_matches(symbol, 'H[0-9]$')"
)

TRADE_PROJECTION_SQL = "SELECT symbol, ts, deal_id, price, src_file, line_no FROM (" + USABLE_TRADES_SQL + ")"

SESSION_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM (" + SESSION_TRADES_SQL + ")"

CURRENT_DEALS_SQL = (
    "SELECT deal_id, arg_max(symbol, (loaded_at, src_file, line_no)) AS symbol,"
    " arg_max(ts, (loaded_at, src_file, line_no)) AS ts, arg_max(price, (loaded_at, src_file, line_no)) AS price,"
    " count(DISTINCT (symbol, ts, price)) AS versions, count(*) AS copies FROM (" + USABLE_TRADES_SQL + ") GROUP BY deal_id"
)


def trades_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all delivered trade files into a typed table with a quarantine, then read it.

    Landing runs twice: the second run finds every file in the manifest and
    loads nothing, as a restart would.
    """
    from tessera.plans.landing import land_trades, landed_trades

    root = scratch_path(spark, "trade-landing")
    raw = read_table(spark, data_dir, "trades")
    land_trades(spark, raw, root)
    land_trades(spark, raw, root)
    return landed_trades(spark, root)


def compacted_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trades with a batch for every load time, half of them before a first compaction, and read the merged table."""
    from tessera.plans.landing import compact_landed_trades, land_trades, landed_trades

    root = scratch_path(spark, "compacted-landing")
    raw = read_table(spark, data_dir, "trades")
    middle = raw.agg(F.percentile_approx(F.col("loaded_at").cast("timestamp").cast("double"), 0.5)).first()[0]
    early = raw.where(F.col("loaded_at").cast("timestamp").cast("double") <= middle)
    for delivered in (early, raw):
        land_trades(spark, delivered, root, batch_per_load=True)
        compact_landed_trades(spark, root)
    return landed_trades(spark, root)


def incremental_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles kept current by merging trades in the batches in which they were loaded.

    Every load time is a batch of its own and is recorded when it was applied, so a run that
    begins anew skips what the table has.
    """
    from tessera.plans.landing import current_candles, upsert_candles

    root = scratch_path(spark, "candle-upsert")
    usable = T.usable_trades(read_table(spark, data_dir, "trades"), "loaded_at", with_time=True)
    upsert_candles(spark, usable, root, DEFAULT)
    return current_candles(spark, root)


def rejected_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trade lines that cannot be used, with the first failing check.

    Reasons, in order: ``symbol_empty``, ``bad_moment``, ``deal_id_null``, ``bad_price``.
    """
    checked = T.with_reject_reason(read_table(spark, data_dir, "trades"))
    return checked.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason")


REJECTED_TRADE_LINES_SQL = r"""
SELECT src_file, line_no,
  CASE WHEN symbol IS NULL OR symbol = '' THEN 'symbol_empty'
       WHEN NOT coalesce(regexp_full_match(moment, '[0-9]{17}') AND TRY_CAST(substr(moment, 13, 2) AS INT) < 60
                         AND try_strptime(moment, '%Y%m%d%H%M%S%g') IS NOT NULL, false) THEN 'bad_moment'
       WHEN deal_id IS NULL THEN 'deal_id_null'
       ELSE 'bad_price' END AS reason
FROM trades
WHERE NOT coalesce(symbol <> '' AND deal_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
      AND regexp_full_match(moment, '[0-9]{17}') AND TRY_CAST(substr(moment, 13, 2) AS INT) < 60
      AND try_strptime(moment, '%Y%m%d%H%M%S%g') IS NOT NULL, false)
"""

_TIMED_TRADES_SQL = (
    "SELECT *, CAST(ts AS DATE) AS day, epoch_ms(ts) - epoch_ms(CAST(CAST(ts AS DATE) AS TIMESTAMP)) AS tod FROM ("
    + USABLE_TRADES_SQL
    + ") WHERE epoch_ms(ts) - epoch_ms(CAST(CAST(ts AS DATE) AS TIMESTAMP)) BETWEEN 36000000 AND 64799999"
)

SEVEN_MINUTE_BUCKETS_SQL = (
    "SELECT symbol, ts, deal_id, price, CAST(day AS TIMESTAMP) + to_milliseconds(36000000 + (tod - 36000000) // 420000 * 420000) AS moment "
    "FROM (" + _TIMED_TRADES_SQL + ")"
)

MULTI_WIDTH_CANDLES_SQL = (
    "WITH t AS (" + _TIMED_TRADES_SQL + "), w AS (SELECT unnest([60000, 300000, 3600000, 28800000]) AS width_ms) "
    "SELECT width_ms::BIGINT AS width_ms, symbol, "
    "CAST(day AS TIMESTAMP) + to_milliseconds(36000000 + (tod - 36000000) // width_ms * width_ms) AS moment, "
    "arg_min(price, (tod, deal_id, price)) AS open, max(price) AS high, min(price) AS low, "
    "arg_max(price, (tod, deal_id, price)) AS close FROM t, w GROUP BY width_ms, symbol, day, (tod - 36000000) // width_ms"
)

PRICE_TEXT_SQL = (
    "SELECT price, round(price::VARCHAR::DECIMAL(38,18), 1)::DECIMAL(38,1)::VARCHAR AS text "
    "FROM (SELECT DISTINCT price FROM trades WHERE price IS NOT NULL AND NOT isnan(price))"
)

MOMENT_ROUNDTRIP_SQL = (
    "SELECT moment, t AS ts, strftime(t, '%Y%m%d%H%M%S%g') AS back FROM (SELECT moment, "
    "CASE WHEN regexp_full_match(moment, '[0-9]{17}') AND TRY_CAST(substr(moment, 13, 2) AS INT) < 60 "
    "AND TRY_CAST(substr(moment, 1, 4) AS INT) >= 1 THEN try_strptime(moment, '%Y%m%d%H%M%S%g') END AS t "
    "FROM (SELECT DISTINCT moment FROM trades WHERE moment IS NOT NULL))"
)

LANDED_TRADES_SQL = (
    "SELECT deal_id, symbol, ts, price, arg_min_null(board, (loaded_at, src_file, line_no)) AS board, "
    "arg_min_null(volume, (loaded_at, src_file, line_no)) AS volume, arg_min_null(src_file, (loaded_at, src_file, line_no)) AS first_file "
    "FROM (" + USABLE_TRADES_SQL + ") GROUP BY deal_id, symbol, ts, price"
)

CANDLE_LINES_SQL = (
    "SELECT symbol, concat_ws(',', symbol, strftime(moment, '%Y%m%d%H%M%S%g'), "
    "round(open::VARCHAR::DECIMAL(38,18), 1)::DECIMAL(38,1)::VARCHAR, round(high::VARCHAR::DECIMAL(38,18), 1)::DECIMAL(38,1)::VARCHAR, "
    "round(low::VARCHAR::DECIMAL(38,18), 1)::DECIMAL(38,1)::VARCHAR, round(close::VARCHAR::DECIMAL(38,18), 1)::DECIMAL(38,1)::VARCHAR) AS line "
    "FROM (" + HOURLY_CANDLES_SQL + ")"
)

CANDLE_JOB_SQL = (
    "SELECT symbol, split_part(line, ',', 2) AS moment, split_part(line, ',', 3) AS open, split_part(line, ',', 4) AS high, "
    "split_part(line, ',', 5) AS low, split_part(line, ',', 6) AS close FROM (" + CANDLE_LINES_SQL + ")"
)

UPSERTED_CANDLES_SQL = (
    "WITH t AS (" + _TIMED_TRADES_SQL + ") SELECT symbol, "
    "CAST(day AS TIMESTAMP) + to_milliseconds(36000000 + (tod - 36000000) // 3600000 * 3600000) AS moment, "
    "arg_min(price, (tod, deal_id, price)) AS open, max(price) AS high, min(price) AS low, "
    "arg_max(price, (tod, deal_id, price)) AS close, max(loaded_at) AS updated_at "
    "FROM t GROUP BY symbol, day, (tod - 36000000) // 3600000"
)

TRADE_CSV_SQL = (
    "SELECT nullif(symbol, '') AS symbol, nullif(board, '') AS board, nullif(moment, '') AS moment, deal_id, price FROM trades"
)
