"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["map_nodes", "map_ways", "map_relations", "map_extract", "edit_feed", "name_fixes", "events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("geowrangle-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geowrangle-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list:
    """Rows as comparable tuples, sorted, for multiset comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    assert got == want
