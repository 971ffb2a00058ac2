"""Candles as time series: gap-free, as returns, and compared with each other.

What a row needs from its successor is found in blocks of time. Only the first row of every
block is then compared across blocks, so the history of one busy instrument is shared by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.candles import CandleSpec, finish, partial_candles, session_buckets
from tessera.operators.matrix import mirror_upper
from tessera.operators.text import dense_rank_by
from tessera.session import cut_lineage

#: Calendar moments of a block.
BLOCK_MOMENTS = 1_000


def with_next(rows: DataFrame, key: str, at: str, block: Column, *values: str) -> DataFrame:
    """Add ``next``, the struct of ``at`` and ``values`` of the row that follows for the same ``key``.

    ``at`` is unique within a key. ``block`` must never fall while ``at`` rises; a task sorts one
    block of one key at a time.
    """
    row = F.struct(at, *values)
    blocks = rows.withColumn("_block", block)
    firsts = blocks.groupBy(key, "_block").agg(F.min(row).alias("_first"))
    ahead = firsts.select(key, "_block", F.lead("_first").over(Window.partitionBy(key).orderBy("_block")).alias("_ahead"))
    within = F.lead(row).over(Window.partitionBy(key, "_block").orderBy(at))
    joined = blocks.withColumn("_within", within).join(ahead, [key, "_block"])
    return joined.select(*rows.columns, F.coalesce("_within", "_ahead").alias("next"))


def filled_candles(candles: DataFrame, block_moments: int = BLOCK_MOMENTS) -> DataFrame:
    """Candles without gaps: ``symbol, moment, open, high, low, close, filled``.

    The calendar has every moment at which some symbol has a candle. Each symbol gets a row for
    all moments from its first candle to its last. Where it has no candle, all prices are the
    last close before and ``filled`` is true.
    """
    candles = cut_lineage(candles)
    calendar = cut_lineage(dense_rank_by(candles.select("moment").distinct(), "moment", name="at"))
    placed = with_next(candles.join(calendar, "moment").drop("moment"), "symbol", "at", F.floor(F.col("at") / block_moments))
    until = F.coalesce(F.col("next.at") - 1, "at")
    spread = placed.withColumn("then", F.explode(F.sequence("at", until)))
    filled = F.col("then") != F.col("at")
    prices = [F.when(filled, F.col("close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")]
    return spread.select("symbol", F.col("then").alias("at"), *prices, filled.alias("filled")).join(calendar, "at").select(
        "symbol", "moment", "open", "high", "low", "close", "filled"
    )


def candle_returns(candles: DataFrame) -> DataFrame:
    """``symbol, moment, ret``: the change of the close since the symbol's candle before, as a fraction.

    A symbol's first candle and one after a close of 0 have none.
    """
    pairs = with_next(candles.select("symbol", "moment", "close"), "symbol", "moment", F.trunc("moment", "month"), "close")
    return pairs.where("next is not null and close <> 0").select(
        "symbol", F.col("next.moment").alias("moment"), (F.col("next.close") / F.col("close") - 1).alias("ret")
    )


def return_correlations(candles: DataFrame, min_common: int = 20) -> DataFrame:
    """``symbol1, symbol2, n, corr``: how alike the returns of two symbols are.

    Only moments at which both have a return count; pairs with fewer than ``min_common`` are
    left out. ``corr`` is null if the returns of either are all equal there. Returns are taken
    from the mean of their symbol first, which keeps the result exact where they hardly change.
    """
    returns = candle_returns(candles)
    means = returns.groupBy("symbol").agg(F.avg("ret").alias("mean"))
    returns = cut_lineage(returns.join(means, "symbol").select("symbol", "moment", (F.col("ret") - F.col("mean")).alias("x")))
    others = returns.select("moment", F.col("symbol").alias("symbol2"), F.col("x").alias("y"))
    pairs = returns.withColumnRenamed("symbol", "symbol1").join(others, "moment").where("symbol1 < symbol2")
    alike = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    changes = (F.min("x") != F.max("x")) & (F.min("y") != F.max("y"))
    corr = F.when(changes, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), alike)))
    found = pairs.groupBy("symbol1", "symbol2").agg(F.count("*").alias("n"), corr.alias("corr")).where(F.col("n") >= min_common)
    both = mirror_upper(found.withColumn("value", F.struct("n", "corr")), "symbol1", "symbol2", "value")
    return both.select("symbol1", "symbol2", "value.n", "value.corr")


def volume_candles(trades: DataFrame, spec: CandleSpec = CandleSpec()) -> DataFrame:
    """Candles with ``volume`` and ``vwap``, the average price weighted by volume (null without volume).

    ``trades`` are usable ones with ``volume`` and their delivery columns. A deal counts once, by
    the version loaded last, so neither repeats nor corrections add volume.
    """
    order = F.struct("loaded_at", "src_file", "line_no", "price", "volume")
    names = ["symbol", "ts", "price", "volume", "day", "tod"]
    deals = trades.groupBy("deal_id").agg(F.max_by(F.struct(*names), order).alias("deal")).select("deal_id", "deal.*")
    traded = F.sum("volume").alias("volume"), F.sum(F.col("price") * F.col("volume")).alias("turnover")
    candles = partial_candles(session_buckets(deals, spec), ["symbol"], *traded)
    return finish(candles, ["symbol"], "volume", "turnover").select(
        "symbol", "moment", "open", "high", "low", "close", "volume", F.try_divide("turnover", "volume").alias("vwap")
    )
