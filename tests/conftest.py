"""Shared fixtures: one local Spark session and DuckDB views over test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from recebiveis.session import SCALE_CONFIG
from recebiveis.sources.schemas import SOURCE_SCHEMAS

SOURCE_TABLES = list(SOURCE_SCHEMAS)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    """A table folder under TEST_DATA_DIR (``sf0.01``, ``odd``, ...); skips if absent."""
    path = os.path.join(data_dir(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("recebiveis-tests")
    for key, value in SCALE_CONFIG.items():
        builder = builder.config(key, value)
    session = builder.config("spark.sql.shuffle.partitions", "8").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recebiveis-tests-"))
    yield session


@pytest.fixture(scope="session")
def duck_views():
    """``duck(folder) -> connection`` with the source tables of ``folder`` as views."""
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(path: str) -> duckdb.DuckDBPyConnection:
        if path not in cache:
            con = duckdb.connect()
            for table in SOURCE_TABLES:
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
            cache[path] = con
        return cache[path]

    return connect


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    a, e = as_bag(actual), as_bag(expected)
    if a != e:
        only_a = list((a - e).items())[:5]
        only_e = list((e - a).items())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(e.values())} rows; only actual {only_a}; only expected {only_e}")
