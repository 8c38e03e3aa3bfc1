"""Shared fixtures: one local Spark session, the test-table folders, DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgerflow.session import SESSION_DEFAULTS
from ledgerflow.sources.tables import FEEDS


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[8]").appName("ledgerflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.ledgerflow.warehouse.dir", scratch + "/ledgerflow")
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_tables_dir():
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables_dir():
    return f"{_data_root()}/odd"


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_bag(spark_df, tables_dir: str, sql: str) -> int:
    """The Spark result equals the SQL result as a bag of rows (columns by name)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    act = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    for a, e in zip(act, exp):
        assert a == e, f"{a} != {e}"
    return len(act)
