"""Shared fixtures: a local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(data_dir, name)}'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif df[c].map(lambda x: isinstance(x, (list, np.ndarray))).any():  # lists can't be sorted by pandas
            df[c] = df[c].map(lambda x: tuple(np.asarray(x).tolist()) if isinstance(x, (list, np.ndarray)) else x)
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of rows, comparing floats with a relative tolerance."""
    expected = expected.copy()
    expected.columns = list(actual.columns)
    a = _normalise(actual).sort_values(list(actual.columns)).reset_index(drop=True)
    b = _normalise(expected).sort_values(list(actual.columns)).reset_index(drop=True)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xs, ys = x.astype(float).tolist(), y.astype(float).tolist()
            for p, q in zip(xs, ys):
                assert (math.isnan(p) and math.isnan(q)) or abs(p - q) <= rel * (1 + abs(q)), (c, p, q)
        else:
            diff = (x.astype(str) != y.astype(str))
            assert not diff.any(), f"column {c} differs in {int(diff.sum())} rows, e.g. {x[diff].head(3).tolist()} vs {y[diff].head(3).tolist()}"
