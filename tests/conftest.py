"""Shared fixtures: a local Spark session, the test tables, and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session
from quarry.sources.schemas import TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="quarry-tests", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    yield con
    con.close()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
