"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest

from stridelake.session import local_session

TABLES = ["athletes", "sport_types", "activities", "activity_streams", "api_responses", "landed_files",
          "resumed_responses", "sync_responses", "relanded_files", "segments", "segment_tracks"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stridelake-tests-")
    session = local_session(app="stridelake-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="stridelake-scratch-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, date):
        return v
    return v


def rows_equal(spark_rows, duck_rows):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    return a == b, a, b
