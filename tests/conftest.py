"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live under the folder named by the ``TEST_DATA_DIR`` environment
variable (it holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``).
"""

from __future__ import annotations

import decimal
import datetime
import glob
import os

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = str(tmp_path_factory.mktemp("spark-work"))
    session = (
        SparkSession.builder.master("local[*]")
        .appName("coffer-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # the shared work folder a cluster would name; tests supply their own
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", work)
        session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):  # shares; engines turn decimals into doubles with different last bits
        return None if v != v else f"{v:.12g}"
    if isinstance(v, decimal.Decimal):
        return "0" if v == 0 else str(v.normalize())
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def canonical_rows(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable text, so row order and numeric scale do not matter."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
