"""Reports on candles as time series, over a folder with the Parquet table ``trades``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_SQL`` texts state
the expected results for DuckDB over the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import series as S
from tessera.operators.trades import usable_trades
from tessera.plans.candle_reports import HOURLY_CANDLES_SQL, USABLE_TRADES_SQL, hourly_candles
from tessera.session import read_table


def hourly_candles_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly session candles, with the last close carried through hours without a trade."""
    return S.filled_candles(hourly_candles(spark, data_dir))


def hourly_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the hourly returns of all pairs of instruments."""
    return S.return_correlations(hourly_candles(spark, data_dir))


def hourly_volume_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly session candles with volume and average price, each deal in its current version."""
    keep = "volume", "loaded_at", "src_file", "line_no"
    return S.volume_candles(usable_trades(read_table(spark, data_dir, "trades"), *keep, with_time=True))


FILLED_CANDLES_SQL = (
    "WITH c AS (" + HOURLY_CANDLES_SQL + r"""),
ends AS (SELECT symbol, min(moment) AS low, max(moment) AS high FROM c GROUP BY symbol),
grid AS (SELECT symbol, moment FROM ends JOIN (SELECT DISTINCT moment FROM c) ON moment BETWEEN low AND high),
f AS (SELECT g.symbol, g.moment, c.open, c.high, c.low, c.close AS own,
             last_value(c.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.moment) AS close
      FROM grid g LEFT JOIN c ON c.symbol = g.symbol AND c.moment = g.moment)
SELECT symbol, moment, coalesce(open, close) AS open, coalesce(high, close) AS high, coalesce(low, close) AS low,
       close, own IS NULL AS filled FROM f
"""
)

RETURN_CORRELATIONS_SQL = (
    "WITH c AS (" + HOURLY_CANDLES_SQL + r"""),
p AS (SELECT symbol, moment, close, lag(close) OVER (PARTITION BY symbol ORDER BY moment) AS before FROM c),
r AS (SELECT symbol, moment, close / before - 1 AS ret FROM p WHERE before <> 0)
SELECT x.symbol AS symbol1, y.symbol AS symbol2, count(*) AS n,
       CASE WHEN min(x.ret) < max(x.ret) AND min(y.ret) < max(y.ret) THEN corr(x.ret, y.ret) END AS corr
FROM r x JOIN r y ON x.moment = y.moment AND x.symbol <> y.symbol GROUP BY 1, 2 HAVING count(*) >= 20
"""
)

VOLUME_CANDLES_SQL = (
    "WITH u AS (" + USABLE_TRADES_SQL + r"""),
d AS (SELECT deal_id, arg_max({'symbol': symbol, 'ts': ts, 'price': price, 'volume': volume}, (loaded_at, src_file, line_no)) AS t
      FROM u GROUP BY deal_id),
t AS (SELECT deal_id, symbol, price, volume, CAST(t.ts AS DATE) AS day, epoch_ms(t.ts) - epoch_ms(CAST(CAST(t.ts AS DATE) AS TIMESTAMP)) AS tod
      FROM (SELECT deal_id, t.symbol, t.ts, t.price, t.volume FROM d) t)
SELECT symbol, CAST(day AS TIMESTAMP) + to_milliseconds(36000000 + (tod - 36000000) // 3600000 * 3600000) AS moment,
       arg_min(price, (tod, deal_id)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (tod, deal_id)) AS close,
       sum(volume)::BIGINT AS volume, CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap
FROM t WHERE tod >= 36000000 AND tod < 64800000 GROUP BY symbol, day, (tod - 36000000) // 3600000
"""
)
