"""Shared fixtures: a local Spark session, the sample data folders and a DuckDB connection.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; the tests read the landed tables from there.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDED = ("price_bars", "profiles", "fetch_log", "load_runs", "universe", "vendor_files")


def data_dir(scale: str) -> str:
    """Folder of the landed tables at a scale (``sf0.01``) or of the edge-case copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def empty_landing(spark):
    """A landed folder whose tables have their schemas and no rows."""
    from tickerframe import schemas

    folder = tempfile.mkdtemp(prefix="empty-landing-")
    for name in LANDED:
        spark.createDataFrame([], schemas.LANDED[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickerframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tickerframe-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``base_dir`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
