"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["flights", "airport_codes", "baby_names", "traffic_filings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tarmac-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-test-checkpoints-"))
    yield session


@pytest.fixture()
def scratch():
    """A new empty folder for one test."""
    return tempfile.mkdtemp(prefix="tarmac-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the suite's tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def as_multiset(rows) -> list:
    """Rows as a sorted list of tuples with floats rounded to 9 places."""
    return sorted([tuple(_norm(x) for x in tuple(r)) for r in rows], key=_key)


def assert_same_as_sql(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert df.columns == rel.columns
    assert as_multiset(df.collect()) == as_multiset(rel.fetchall())
