"""Shared fixtures: a local Spark session and the folder of delivered test tables."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tunestar-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tunestar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # A non-UTC zone: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.warehouse.dir", scratch + "/catalog")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duck(input_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every delivered table of ``input_dir`` as a view under its name."""
    con = duckdb.connect()
    for f in os.listdir(input_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{input_dir}/{f}'")
    return con


def assert_same_rows(df, sql: str, input_dir: str) -> None:
    got = normalized(df.collect())
    want = normalized(duck(input_dir).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
