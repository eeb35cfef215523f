"""Shared fixtures: a local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from leadtime.schema import HISTORY_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("leadtime-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


NIL = "00000000-0000-0000-0000-000000000000"

# Made-up deliveries for hand-checked cases: (copies, source, destination,
# warehouse_id, item, variant, flag, ordered, received).
SMALL_DELIVERIES = [
    (1, "SUP-A", "WH-1", "1", "A", "x", 1, "2020-12-31T00:00:00", "2021-01-01T00:00:00"),
    (1, "SUP-A", "WH-1", "1", "A", "x", 1, "2021-01-08T10:00:00", "2021-01-11T09:59:59"),
    (1, "SUP-A", "WH-1", "001", "A", "x", 1, "2021-01-10T00:00:00", "2021-01-14T00:00:00"),
    (1, "SUP-A", "WH-1", "1", "B", "", 1, "2021-01-26T00:00:00", "2021-02-05T00:00:00"),
    (1, "SUP-A", "WH-1", "1", "A", "x", 1, "2020-12-11T23:59:59", "2020-12-31T23:59:59"),
    (1, "SUP-A", "WH-1", "1", "A", "x", 1, "2021-01-15T23:00:00", "2021-01-16T01:00:00"),
    (1, "SUP-A", "WH-1", "1", "A", "x", 1, "2021-01-16T01:00:00", "2021-01-15T23:00:00"),
    (1, "WH-2", "WH-1", "1", "A", "x", 0, "2021-01-10T00:00:00", "2021-01-12T00:00:00"),
    (1, "WH-2", "WH-1", "1", "A", "x", 0, "2021-01-10T00:00:00", "2021-01-16T00:00:00"),
    (1, NIL, "WH-1", "1", "A", "x", 1, "2021-01-10T00:00:00", "2021-01-13T00:00:00"),
    (1, "WH-1", "WH-1", "1", "A", "x", 0, "2021-01-10T00:00:00", "2021-01-13T00:00:00"),
    (1, "SUP-B", NIL, "9", "A", "x", 1, "2021-01-10T00:00:00", "2021-01-15T00:00:00"),
    (1, None, "WH-1", "1", "A", "x", 0, "2021-01-10T00:00:00", "2021-01-13T00:00:00"),
    (1, "SUP-E", "WH-1", "1", "A", "x", 2, "2021-01-10T00:00:00", "2021-01-13T00:00:00"),
    (1, "SUP-C", "WH-1", "1", "A", "x", 1, "2020-11-01T00:00:00", "2020-11-02T00:00:00"),
    (2, "SUP-C", "WH-1", "1", "A", "x", 1, "2020-11-01T00:00:00", "2020-11-10T00:00:00"),
    (10, "SUP-D", "WH-1", "1", "A", "x", 1, "2020-08-01T00:00:00", "2020-08-02T00:00:00"),
    (1, "SUP-D", "WH-1", "1", "A", "x", 1, "2020-08-01T00:00:00", "2020-11-09T00:00:00"),
]

SMALL_AS_OF = dt.datetime(2021, 2, 1)


def history_rows(spark, rows):
    """A history DataFrame from (receipt, order, warehouse_id, warehouse, source, item, variant, flag) tuples."""
    data = [
        (ts(r), ts(o), wid, wh, "f", src, "i", item, "c", var, flag)
        for (r, o, wid, wh, src, item, var, flag) in rows
    ]
    return spark.createDataFrame(data, HISTORY_SCHEMA)


@pytest.fixture
def small_history(spark):
    rows = []
    for n, src, dst, wid, item, var, flag, ordered, received in SMALL_DELIVERIES:
        rows += [(received, ordered, wid, dst, src, item, var, flag)] * n
    return history_rows(spark, rows)
