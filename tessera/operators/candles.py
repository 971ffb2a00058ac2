"""Open/high/low/close candles from typed trades.

Buckets are tumbling windows anchored at each day's session open: a trade at
time of day ``t`` on date ``d`` belongs to the candle starting at
``d + open + floor((t - open) / width) * width``. ``F.window`` is anchored at the
epoch and would misplace trades whenever the width does not divide a day, so
bucketing is plain integer arithmetic on ``(day, ms of day)``.

Open and close are the prices of the least and greatest ``(time, deal_id,
price)``; carrying those keys as structs makes partial candles mergeable, so
coarser candles can be rolled up from finer ones and incremental updates can
merge old and new partial candles exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.fixed_point import format_fixed
from tessera.functions.moment import (
    day_offset_timestamp,
    format_day_offset,
    hhmm_to_ms,
    ms_of_day,
    yyyymmdd_to_date,
)
from tessera.operators.trades import filter_dates, filter_symbols

MS_PER_MINUTE = 60_000
HOUR_MS = 3_600_000


@dataclass(frozen=True)
class CandleSpec:
    """Settings of one candle computation.

    ``securities`` is a regular expression searched anywhere in the symbol,
    dates are ``yyyyMMdd`` half-open bounds (None is open), times are ``HHmm``
    and ``time_from`` also anchors the buckets. ``minute_resolution`` counts
    buckets in whole minutes since the open, ignoring seconds.
    """

    width_ms: int = HOUR_MS
    securities: str | None = None
    date_from: str | None = None
    date_to: str | None = None
    time_from: str = "1000"
    time_to: str = "1800"
    minute_resolution: bool = False

    @property
    def from_ms(self) -> int:
        return _hhmm_ms(self.time_from)

    @property
    def to_ms(self) -> int:
        return _hhmm_ms(self.time_to)

    def validate(self, spark=None) -> "CandleSpec":
        """Raise ``ValueError`` naming the first failing check; with ``spark`` the
        pattern is compiled by the JVM's regular expression engine, as Spark runs it."""
        reason = spec_problem(self, spark)
        if reason is not None:
            raise ValueError(f"invalid candle settings ({reason}): {self}")
        return self


def _hhmm_ms(text: str) -> int:
    if not re.fullmatch(r"[0-9]{4}", text or ""):
        raise ValueError(f"not an HHmm time: {text!r}")
    hh, mm = int(text[:2]), int(text[2:])
    if hh > 23 or mm > 59:
        raise ValueError(f"not an HHmm time: {text!r}")
    return hh * 3_600_000 + mm * 60_000


def _is_yyyymmdd(text: str) -> bool:
    import datetime

    if not re.fullmatch(r"[0-9]{8}", text):
        return False
    try:
        datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return False
    return True


def _java_regex_ok(spark, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.util.regex.Pattern.compile(pattern)
    except Exception:
        return False
    return True


def spec_problem(spec: CandleSpec, spark=None, num_reducers: int = 1) -> str | None:
    """The first failing check of ``spec`` (as in :func:`validate_configs`) or None."""
    if spec.width_ms is None or spec.width_ms <= 0:
        return "width"
    if spec.securities is not None:
        if spark is not None:
            if not _java_regex_ok(spark, spec.securities):
                return "securities"
        else:
            try:
                re.compile(spec.securities)
            except re.error:
                return "securities"
    for bound in (spec.date_from, spec.date_to):
        if bound is not None and not _is_yyyymmdd(bound):
            return "date_from" if bound is spec.date_from else "date_to"
    try:
        if spec.from_ms >= spec.to_ms:
            return "session"
    except ValueError:
        return "session"
    if num_reducers is None or num_reducers < 1:
        return "reducers"
    return None


# ---------------------------------------------------------------------------
# Row level: session filter and bucket assignment


def with_day_tod(trades: DataFrame) -> DataFrame:
    """Add ``day`` (date) and ``tod`` (milliseconds since midnight) of ``ts`` unless present."""
    if "day" in trades.columns and "tod" in trades.columns:
        return trades
    return trades.withColumn("day", F.to_date("ts")).withColumn("tod", ms_of_day(F.col("ts")))


def bucket_offset(tod: Column, from_ms: int, width_ms: int, minute_resolution: bool = False) -> Column:
    """Milliseconds from midnight to the start of the candle holding ``tod``.

    Exact integer arithmetic; ``tod`` is never before ``from_ms`` here. With
    ``minute_resolution`` the seconds are ignored: with ``m`` whole minutes since
    the open, ``n = floor(m * 60000 / width)`` and the candle starts
    ``floor(n * width / 60000)`` minutes after the open.
    """
    since = (tod - F.lit(from_ms)).cast("long")
    if minute_resolution:
        whole_minutes = since - since % MS_PER_MINUTE
        n = ((whole_minutes - whole_minutes % width_ms) / width_ms).cast("long")
        start = n * width_ms
        return (F.lit(from_ms) + start - start % MS_PER_MINUTE).cast("int")
    return (F.lit(from_ms) + since - since % width_ms).cast("int")


def session_buckets(trades: DataFrame, spec: CandleSpec) -> DataFrame:
    """Filtered trades of ``spec`` with ``day``, ``tod`` and ``bucket`` (ms of day)."""
    kept = filter_dates(filter_symbols(trades, spec.securities), spec.date_from, spec.date_to)
    kept = with_day_tod(kept)
    kept = kept.where((F.col("tod") >= spec.from_ms) & (F.col("tod") < spec.to_ms))
    return kept.withColumn(
        "bucket", bucket_offset(F.col("tod"), spec.from_ms, spec.width_ms, spec.minute_resolution)
    )


def assign_buckets(trades: DataFrame, spec: CandleSpec) -> DataFrame:
    """Each kept trade with ``moment``, the start of its candle (``timestamp_ntz``)."""
    b = session_buckets(trades, spec)
    return b.select(
        "symbol", "ts", "deal_id", "price", day_offset_timestamp(F.col("day"), F.col("bucket")).alias("moment")
    )


# ---------------------------------------------------------------------------
# Aggregation: partial candles and their merge


def _first_key() -> Column:
    return F.struct(F.col("tod"), F.col("deal_id"), F.col("price"))


def partial_candles(bucketed: DataFrame, keys: Sequence[str], *extra: Column) -> DataFrame:
    """Mergeable candles: ``first``/``last`` keys ``(tod, deal_id, price)``, high, low.

    Grouping is by ``keys`` plus ``day`` and ``bucket``; the aggregate is
    computed partially before the shuffle, so the exchange moves candles per
    input split rather than trades. ``extra`` adds more aggregates.
    """
    key = _first_key()
    return bucketed.groupBy(*keys, "day", "bucket").agg(
        F.min(key).alias("first"),
        F.max(key).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        *extra,
    )


def merge_partials(partials: DataFrame, keys: Sequence[str], *extra: Column) -> DataFrame:
    """Merge partial candles sharing ``keys + (day, bucket)`` into one each. ``extra`` adds more aggregates."""
    return partials.groupBy(*keys, "day", "bucket").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *extra,
    )


def finish(partials: DataFrame, keys: Sequence[str], *extra: str) -> DataFrame:
    """Final candle columns: ``keys, moment, open, high, low, close`` and ``extra``."""
    return partials.select(
        *keys,
        day_offset_timestamp(F.col("day"), F.col("bucket")).alias("moment"),
        F.col("first.price").alias("open"),
        "high",
        "low",
        F.col("last.price").alias("close"),
        *extra,
    )


def candles(trades: DataFrame, spec: CandleSpec = CandleSpec()) -> DataFrame:
    """Candles of typed trades: ``symbol, moment, open, high, low, close`` (doubles).

    One row per symbol and non-empty bucket. Repeated rows do not change the
    result, and neither do row order or partitioning.
    """
    return finish(partial_candles(session_buckets(trades, spec), ["symbol"]), ["symbol"])


def candles_of(
    trades: DataFrame,
    width_ms: int = HOUR_MS,
    securities: str | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
    time_from: str = "1000",
    time_to: str = "1800",
    minute_resolution: bool = False,
) -> DataFrame:
    """Keyword form of :func:`candles`; the settings are checked first."""
    spec = CandleSpec(width_ms, securities, date_from, date_to, time_from, time_to, minute_resolution)
    return candles(trades, spec.validate(trades.sparkSession))


def rollup(partials: DataFrame, keys: Sequence[str], from_ms: int, width_ms: int) -> DataFrame:
    """Coarser partial candles of width ``width_ms`` from finer ones with the same anchor.

    Exact when every fine bucket lies inside one coarse bucket, i.e. the fine
    width divides ``width_ms`` and both are anchored at ``from_ms``.
    """
    coarse = partials.withColumn("bucket", bucket_offset(F.col("bucket"), from_ms, width_ms))
    return merge_partials(coarse, keys)


def candles_multi_width(
    trades: DataFrame, widths: Sequence[int], spec: CandleSpec = CandleSpec()
) -> DataFrame:
    """Candles at several widths from one scan: ``width_ms, symbol, moment, o, h, l, c``.

    When every width is a multiple of the finest, the finest candles are
    computed once from the trades and each finest candle is fanned out to the
    coarser buckets that contain it, so the trades are aggregated only once.
    Otherwise each trade is fanned out to one bucket per width.
    """
    widths = sorted(set(int(w) for w in widths))
    finest = widths[0]
    base = CandleSpec(
        width_ms=finest,
        securities=spec.securities,
        date_from=spec.date_from,
        date_to=spec.date_to,
        time_from=spec.time_from,
        time_to=spec.time_to,
    )
    from_ms = base.from_ms
    if all(w % finest == 0 for w in widths):
        fine = partial_candles(session_buckets(trades, base), ["symbol"])
        fanned = fine.withColumn(
            "wb",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(w).cast("bigint").alias("width_ms"), bucket_offset(F.col("bucket"), from_ms, w).alias("b"))
                        for w in widths
                    ]
                )
            ),
        ).select("symbol", "day", F.col("wb.width_ms").alias("width_ms"), F.col("wb.b").alias("bucket"), "first", "last", "high", "low")
        return finish(merge_partials(fanned, ["width_ms", "symbol"]), ["width_ms", "symbol"]).select(
            "width_ms", "symbol", "moment", "open", "high", "low", "close"
        )
    rows = session_buckets(trades, base).withColumn(
        "wb",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(w).cast("bigint").alias("width_ms"), bucket_offset(F.col("tod"), from_ms, w).alias("b"))
                    for w in widths
                ]
            )
        ),
    ).select("symbol", "day", "tod", "deal_id", "price", F.col("wb.width_ms").alias("width_ms"), F.col("wb.b").alias("bucket"))
    return finish(partial_candles(rows, ["width_ms", "symbol"]), ["width_ms", "symbol"]).select(
        "width_ms", "symbol", "moment", "open", "high", "low", "close"
    )


def hourly_from_minutes(trades: DataFrame, spec: CandleSpec = CandleSpec()) -> DataFrame:
    """Hourly candles built from one-minute candles, equal to direct hourly candles."""
    minute = CandleSpec(
        width_ms=MS_PER_MINUTE,
        securities=spec.securities,
        date_from=spec.date_from,
        date_to=spec.date_to,
        time_from=spec.time_from,
        time_to=spec.time_to,
    )
    minutes = partial_candles(session_buckets(trades, minute), ["symbol"])
    return finish(rollup(minutes, ["symbol"], minute.from_ms, spec.width_ms), ["symbol"])


# ---------------------------------------------------------------------------
# Ordering and text form


def sort_into_parts(candle_df: DataFrame, parts: int) -> DataFrame:
    """Range-partition candles into ``parts`` ordered partitions by ``(symbol, moment)``.

    Reading partitions 0..parts-1 in turn lists the candles sorted; symbols
    compare by UTF-8 bytes. The range bounds are sampled, so a hot symbol is
    spread over several partitions instead of one.
    """
    return candle_df.repartitionByRange(parts, "symbol", "moment").sortWithinPartitions("symbol", "moment")


def candle_text(candle_df: DataFrame) -> DataFrame:
    """Text form: ``moment`` as 17 digits and prices with one decimal, half up."""
    return candle_df.select(
        "symbol",
        format_day_offset(F.to_date("moment"), ms_of_day(F.col("moment"))).alias("moment"),
        *[format_fixed(F.col(c), 1).alias(c) for c in ("open", "high", "low", "close")],
    )


def candle_line(candle_text_df: DataFrame) -> Column:
    """The written line ``symbol,moment,open,high,low,close``."""
    return F.concat_ws(",", "symbol", "moment", "open", "high", "low", "close")


# ---------------------------------------------------------------------------
# Settings tables


def validate_configs(configs: DataFrame) -> DataFrame:
    """``config_id, valid, reason`` for every candle setting row.

    Checks run in order: width, securities (a valid Java regular expression),
    date_from, date_to (real ``yyyyMMdd`` dates when given), session (valid
    ``HHmm`` times with from < to) and reducers (at least one).
    """
    regex_ok = F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("securities")
    ).isNotNull()
    lo = hhmm_to_ms(F.col("time_from"))
    hi = hhmm_to_ms(F.col("time_to"))
    reason = (
        F.when(F.col("width_ms").isNull() | (F.col("width_ms") <= 0), F.lit("width"))
        .when(F.col("securities").isNull() | ~regex_ok, F.lit("securities"))
        .when(F.col("date_from").isNotNull() & yyyymmdd_to_date(F.col("date_from")).isNull(), F.lit("date_from"))
        .when(F.col("date_to").isNotNull() & yyyymmdd_to_date(F.col("date_to")).isNull(), F.lit("date_to"))
        .when(lo.isNull() | hi.isNull() | (lo >= hi), F.lit("session"))
        .when(F.col("num_reducers").isNull() | (F.col("num_reducers") < 1), F.lit("reducers"))
    )
    return configs.select("config_id", reason.isNull().alias("valid"), reason.alias("reason"))


def candles_for_configs(trades: DataFrame, settings: Sequence[tuple[int, CandleSpec]]) -> DataFrame:
    """Candles for many settings in one scan: ``config_id, symbol, moment, o, h, l, c``.

    Each trade is tagged with the bucket of every setting that keeps it (the
    settings' filters are compiled into one projection), then all settings are
    aggregated together. The trades are read once however many settings there
    are, and no trade is paired with a setting that drops it.
    """
    with_tod = with_day_tod(trades)
    tags = []
    for config_id, spec in settings:
        cond = (F.col("tod") >= spec.from_ms) & (F.col("tod") < spec.to_ms)
        if spec.securities is not None and spec.securities != ".*":
            cond = cond & F.col("symbol").rlike(spec.securities)
        if spec.date_from is not None:
            cond = cond & (F.col("day") >= yyyymmdd_to_date(F.lit(spec.date_from)))
        if spec.date_to is not None:
            cond = cond & (F.col("day") < yyyymmdd_to_date(F.lit(spec.date_to)))
        tag = F.struct(
            F.lit(config_id).cast("bigint").alias("config_id"),
            bucket_offset(F.col("tod"), spec.from_ms, spec.width_ms, spec.minute_resolution).alias("b"),
        )
        tags.append(F.when(cond, tag))
    if not tags:
        schema = "config_id bigint, symbol string, moment timestamp_ntz, open double, high double, low double, close double"
        return trades.sparkSession.createDataFrame([], schema)
    tagged = with_tod.withColumn("tag", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull()))).select(
        F.col("tag.config_id").alias("config_id"),
        "symbol",
        "day",
        "tod",
        "deal_id",
        "price",
        F.col("tag.b").alias("bucket"),
    )
    return finish(partial_candles(tagged, ["config_id", "symbol"]), ["config_id", "symbol"])


def config_rows_to_specs(rows) -> list[tuple[int, int, CandleSpec]]:
    """``(config_id, num_reducers, spec)`` for collected valid setting rows."""
    out = []
    for r in rows:
        out.append(
            (
                int(r["config_id"]),
                int(r["num_reducers"]),
                CandleSpec(
                    width_ms=int(r["width_ms"]),
                    securities=r["securities"],
                    date_from=r["date_from"],
                    date_to=r["date_to"],
                    time_from=r["time_from"],
                    time_to=r["time_to"],
                ),
            )
        )
    return out


def price_quantiles(trades: DataFrame, spec: CandleSpec = CandleSpec(), accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per symbol and day in the session.

    ``percentile_approx`` keeps a bounded sketch per group whose rank error is
    at most ``N / accuracy``, merged partially before the shuffle.
    """
    b = session_buckets(trades, spec)
    return b.groupBy("symbol", F.col("day").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    ).select("symbol", "date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
