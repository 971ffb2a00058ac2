"""Series of candles against plain loops, and against SQL on the test tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from tessera.operators import series as S
from tessera.plans import series_reports as R

from .conftest import assert_same_rows, duck

START = dt.datetime(2025, 1, 30, 10)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (R.hourly_candles_filled, R.FILLED_CANDLES_SQL),
        (R.hourly_return_correlations, R.RETURN_CORRELATIONS_SQL),
        (R.hourly_volume_candles, R.VOLUME_CANDLES_SQL),
    ],
)
def test_matches_expected_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir).toPandas(), duck(data_dir).execute(sql).df())


def candles_of(spark, closes):
    closes = {s: {h: float(c) for h, c in series.items()} for s, series in closes.items()}
    rows = [(s, START + dt.timedelta(hours=h), c - 1, c + 2, c - 2, c) for s, series in closes.items() for h, c in series.items()]
    random.Random(2).shuffle(rows)
    columns = "symbol string, moment timestamp_ntz, open double, high double, low double, close double"
    return spark.createDataFrame(rows, columns).repartition(3)


@pytest.mark.parametrize("block", [1, 3, 1_000])
def test_gaps_are_filled_across_blocks(spark, block):
    closes = {"A": {0: 10.0, 1: 11.0, 40: 12.0}, "a": {1: 5.0, 2: 6.0}, "B": {h: float(h) for h in range(3, 60, 7)}, "C": {9: 1.0}}
    calendar = sorted({h for series in closes.values() for h in series})
    wanted = []
    for symbol, series in closes.items():
        last = None
        for hour in calendar:
            if min(series) <= hour <= max(series):
                last, filled = series.get(hour, last), hour not in series
                open_, high, low = (last,) * 3 if filled else (last - 1, last + 2, last - 2)
                wanted.append((symbol, START + dt.timedelta(hours=hour), open_, high, low, last, filled))
    found = S.filled_candles(candles_of(spark, closes), block).collect()
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_correlations_of_gapped_and_nearly_constant_returns(spark):
    draw = np.random.default_rng(1)
    closes = {}
    for name in ("A", "B", "C"):
        steps = 1 + draw.normal(0, 0.01, 900)
        closes[name] = {h: c for h, c in enumerate(np.cumprod(steps) * 100) if draw.random() < 0.9}
    # Returns of 1 per cent that differ by a millionth of that.
    closes["D"] = dict(enumerate(np.cumprod(1.01 + draw.normal(0, 1e-8, 900))))
    closes["E"] = {h: 2.0**h for h in range(900)}  # all returns are equal
    closes["F"] = {0: 0.0, 1: 5.0, 2: 6.0}  # too few
    returns = {}
    for name, series in closes.items():
        hours = sorted(series)
        returns[name] = {b: series[b] / series[a] - 1 for a, b in zip(hours, hours[1:], strict=False) if series[a]}
    found = {(r.symbol1, r.symbol2): (r.n, r.corr) for r in S.return_correlations(candles_of(spark, closes)).collect()}
    assert set(found) == {(a, b) for a in "ABCDE" for b in "ABCDE" if a != b}
    for (a, b), (n, corr) in found.items():
        hours = sorted(returns[a].keys() & returns[b].keys())
        assert n == len(hours)
        if "E" in (a, b):
            assert corr is None
        else:
            x, y = (np.array([returns[s][h] for h in hours], np.longdouble) for s in (a, b))
            x, y = x - x.mean(), y - y.mean()
            assert abs(corr - float((x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum()))) < 1e-9
            assert found[b, a] == (n, corr)
