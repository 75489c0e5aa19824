import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from trendspark import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("trendspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return folder


def day(i, start=dt.datetime(2020, 1, 1)):
    return start + dt.timedelta(days=i)


def bars_df(spark, closes, symbol="S", start=dt.datetime(2020, 1, 1), volumes=None):
    """Daily bars with the given closes; open/high/low equal the close, volume 1."""
    rows = []
    for i, c in enumerate(closes):
        v = 1.0 if volumes is None else volumes[i]
        rows.append((symbol, day(i, start), c, c, c, c, v))
    return spark.createDataFrame(rows, schemas.BARS)
