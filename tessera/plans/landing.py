"""Incremental landing: raw trade files into a typed table, and an upserted candle table.

Both tables are append-only logs of batch partitions, written with dynamic partition
overwrite and merged when they are read. What a batch adds does not depend on the other
batches, so they may come in any order, and a batch that is applied again rewrites exactly
its own partitions.

Typed trades
    ``<root>/plans/batch=…`` lists the files of each batch and is written first;
    ``<root>/typed/trade_date=…/batch=…`` holds one row per distinct
    ``deal_id, symbol, ts, price`` of the batch, ``<root>/quarantine/batch=…`` the rejected
    lines with their reason. ``<root>/finished/batch=…`` is written last: a restart after a
    stop repeats the planned batches that have none.
    ``<root>/merged/<name>`` holds the rows of many finished batches as one table, and
    ``<root>/merges`` names the merged tables that are complete. Readers take the latest, and
    only the batches that it lacks.
Candles
    ``<root>/changes/batch=…`` holds a partial candle for each one that the trades of one
    load time touch; ``<root>/progress`` lists the load times that were applied.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import candles as C
from tessera.operators import trades as T

KEY = ["deal_id", "symbol", "ts", "price"]
TYPED = (
    "deal_id bigint, symbol string, ts timestamp_ntz, price double, board string, volume bigint, first_file string,"
    " first_loaded_at timestamp_ntz, first_line_no bigint, trade_date date, batch string"
)
REJECTED = (
    "src_file string, line_no bigint, reason string, symbol string, board string, moment string, deal_id bigint,"
    " price double, volume bigint, loaded_at timestamp_ntz, batch string"
)
FINISHED = "files bigint, batch string"
MERGES = "name string, series string, last string"
PLANS = "src_file string, loaded_at timestamp_ntz, batch string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch_partition(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


# ---------------------------------------------------------------------------
# Typed trades


@dataclass
class LandingReport:
    """The last batch that was landed, if any, and how many files the run took."""

    batch: str | None
    files: int


def _first_of_each_key(rows: DataFrame, *more: str) -> DataFrame:
    """One row per ``KEY`` and ``more``: board, volume and file of the earliest-loaded of its rows."""
    order = F.struct("first_loaded_at", "first_file", "first_line_no")
    details = F.struct("board", "volume", "first_file", "first_loaded_at", "first_line_no")
    return rows.groupBy(*KEY, *more).agg(F.min_by(details, order).alias("f")).select(*KEY, *more, "f.*")


def land_trade_batches(rows: DataFrame, root: str) -> None:
    """Write raw rows with their ``batch`` to the typed table and the quarantine.

    Rejected rows keep ``src_file, line_no`` and get the first failing reason. Accepted rows
    collapse to one row per batch and distinct ``deal_id, symbol, ts, price``.
    """
    rejected = T.with_reject_reason(rows).where(F.col("reason").isNotNull())
    columns = [part.split()[0] for part in REJECTED.split(",")]
    write_batch_partition(rejected.select(*columns), f"{root}/quarantine", "batch")
    usable = T.usable_trades(rows, "board", "volume", "src_file", "loaded_at", "line_no", "batch")
    renamed = usable.withColumnsRenamed(
        {"src_file": "first_file", "loaded_at": "first_loaded_at", "line_no": "first_line_no"}
    )
    typed = _first_of_each_key(renamed, "batch").withColumn("trade_date", F.to_date("ts"))
    write_batch_partition(typed.repartition("trade_date", "batch"), f"{root}/typed", "trade_date", "batch")


def mark_finished(batches: DataFrame, root: str) -> None:
    """Record ``batch, files`` of batches whose rows are all written."""
    write_batch_partition(batches.select("files", "batch").coalesce(1), f"{root}/finished", "batch")


def land_trades(spark: SparkSession, raw: DataFrame, root: str, batch_per_load: bool = False) -> LandingReport:
    """Land every delivered file of ``raw`` that was not landed before, as one batch.

    With ``batch_per_load``, the files of each load time are a batch of their own. Batches are
    numbered in the order of their runs and loads. The list of files is stored before any
    of their rows, so a run that was stopped is repeated with the same files, whatever else
    has been delivered since; the next run then takes the new ones.
    """
    plans = _stored(spark, f"{root}/plans", PLANS)
    finished = _stored(spark, f"{root}/finished", FINISHED)
    if plans.join(finished, "batch", "left_anti").isEmpty():
        files = raw.groupBy("src_file").agg(F.min("loaded_at").alias("loaded_at")).join(plans.select("src_file"), "src_file", "left_anti")
        last = int(plans.agg(F.max("batch")).first()[0] or 0)
        # One row for each load time, so a window over all of them is small.
        order = Window.orderBy("loaded_at")
        loads = files.select("loaded_at").distinct().withColumn("number", F.row_number().over(order) if batch_per_load else F.lit(1))
        numbered = files.join(loads, files["loaded_at"].eqNullSafe(loads["loaded_at"])).drop(loads["loaded_at"])
        batch = F.lpad((F.col("number") + last).cast("string"), 12, "0").alias("batch")
        write_batch_partition(numbered.select("src_file", "loaded_at", batch).repartition("batch"), f"{root}/plans", "batch")
        plans = _stored(spark, f"{root}/plans", PLANS)
    planned = plans.join(finished, "batch", "left_anti").select("src_file", "batch").distinct()
    batches = planned.groupBy("batch").agg(F.count("*").alias("files"))
    last, files = batches.agg(F.max("batch"), F.sum("files")).first()
    if not files:
        return LandingReport(batch=None, files=0)
    land_trade_batches(raw.join(planned, "src_file"), root)
    mark_finished(batches, root)
    return LandingReport(batch=last, files=files)


def _merged_until(spark: SparkSession, root: str) -> tuple[str | None, DataFrame | None, dict[str, str]]:
    """Name and rows of the latest merged table, and the last batch that it has of each series."""
    merges = _stored(spark, f"{root}/merges", MERGES)
    latest = merges.agg(F.max("name")).first()[0]
    if latest is None:
        return None, None, {}
    rows = spark.read.schema(TYPED.removesuffix(", batch string")).parquet(f"{root}/merged/{latest}")
    return latest, rows, {row["series"]: row["last"] for row in merges.where(F.col("name") == latest).collect()}


def _series() -> Column:
    """What the names of batches from one writer have in common, before their number."""
    return F.regexp_extract("batch", "^([^0-9]*)", 1)


def _after(batches: DataFrame, until: dict[str, str]) -> DataFrame:
    """Rows of batches that a merged table lacks. Files of the others are not opened."""
    for series, last in until.items():
        batches = batches.where((_series() != series) | (F.col("batch") > last))
    return batches


def _current_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``KEY`` of all batches, from the latest merged table where it has them."""
    _, merged, until = _merged_until(spark, root)
    rows = _after(_stored(spark, f"{root}/typed", TYPED), until).drop("batch")
    if merged is None:
        return _first_of_each_key(rows)
    # A merged table has each key once.
    return merged if rows.isEmpty() else _first_of_each_key(rows.unionByName(merged))


def compact_landed_trades(spark: SparkSession, root: str) -> int:
    """Merge all finished batches into one table, and return how many were new to it.

    Readers see the same trades before, during and after. The merged table gets a new folder,
    and counts only once it is complete; what a stopped run leaves behind is never read. Landing
    may go on meanwhile, and files that were landed stay known. One run at a time may merge.
    """
    latest, merged, until = _merged_until(spark, root)
    fresh = _after(_stored(spark, f"{root}/finished", FINISHED), until).select("batch").distinct()
    last = {row["series"]: row["last"] for row in fresh.groupBy(_series().alias("series")).agg(F.max("batch").alias("last")).collect()}
    if not last:
        return 0
    rows = _stored(spark, f"{root}/typed", TYPED).join(fresh, "batch", "left_semi")
    rows = _after(rows, until).drop("batch")
    whole = _first_of_each_key(rows if merged is None else rows.unionByName(merged)).withColumn("trade_date", F.to_date("ts"))
    name = f"{int((latest or '0').split('-')[0]) + 1:012d}-{uuid.uuid4().hex[:12]}"
    # Adaptive execution splits large dates. Ranges would take a sample first, and merge everything twice.
    whole.hint("rebalance", "trade_date").write.partitionBy("trade_date").parquet(f"{root}/merged/{name}")
    marks = [(name, series, batch) for series, batch in {**until, **last}.items()]
    # A single file, which is there as a whole or not at all.
    spark.createDataFrame(marks, MERGES).coalesce(1).write.mode("append").parquet(f"{root}/merges")
    return fresh.count()


def landed_trades(spark: SparkSession, root: str) -> DataFrame:
    """The typed trade table: ``deal_id, symbol, ts, price, board, volume, first_file``.

    A key that several batches brought keeps its earliest-loaded row, even if that came last.
    """
    return _current_rows(spark, root).select(*KEY, "board", "volume", "first_file")


def quarantined_trades(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw lines with their reason."""
    return _stored(spark, f"{root}/quarantine", REJECTED)


# ---------------------------------------------------------------------------
# Upserted candles


def applied_loads(spark: SparkSession, root: str) -> DataFrame:
    """``loaded_at`` of every batch that the candle table has."""
    return _stored(spark, f"{root}/progress", "loaded_at timestamp_ntz")


def upsert_candles(spark: SparkSession, trades: DataFrame, root: str, spec: C.CandleSpec = C.CandleSpec()) -> int:
    """Merge usable trades (with ``loaded_at``) into the candle table, and return the number of new batches.

    Each distinct load time is a batch of its own. Those applied before are skipped, older
    ones that come late are not: their trades change the candles they belong to.
    """
    applied = applied_loads(spark, root)
    loads = trades.select("loaded_at").distinct().join(applied, "loaded_at", "left_anti")
    count = loads.count()
    if count:
        fresh = C.session_buckets(trades.join(loads, "loaded_at", "left_semi"), spec)
        changes = C.partial_candles(fresh, ["symbol", "loaded_at"])
        batch = F.date_format("loaded_at", "yyyyMMddHHmmssSSSSSS")
        write_batch_partition(changes.withColumn("batch", batch).repartition("batch"), f"{root}/changes", "batch")
        loads.write.mode("append").parquet(f"{root}/progress")
    return count


def current_candles(spark: SparkSession, root: str) -> DataFrame:
    """The candle table now: ``symbol, moment, open, high, low, close, updated_at``.

    ``updated_at`` is the latest load time that touched the candle.
    """
    end = "struct<tod:bigint,deal_id:bigint,price:double>"
    schema = f"symbol string, loaded_at timestamp_ntz, day date, bucket bigint, first {end}, last {end}, high double, low double"
    changes = _stored(spark, f"{root}/changes", schema)
    merged = C.merge_partials(changes, ["symbol"], F.max("loaded_at").alias("updated_at"))
    return C.finish(merged, ["symbol"], "updated_at")
