"""Shared fixtures: a local Spark session, the test table folders, and a DuckDB comparison helper."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("raw_events", "event_table", "taxi_trips", "trip_rows", "texts")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidewater-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def assert_matches_sql(df, con, sql: str) -> None:
    """Same columns and the same multiset of rows as the DuckDB query."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    got = rows_of(df)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
