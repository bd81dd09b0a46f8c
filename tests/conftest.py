"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickmill.session import (
    BROADCAST_BYTES_KEY,
    TASK_ROWS_KEY,
    build_session,
    session_settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with a DST transition in March.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start Spark in a temporary directory so workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("clickmill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(small_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.fixture
def nothing_fits(spark):
    """Force small tables to use the plans for data too large to broadcast or fit in one task."""
    settings = {
        BROADCAST_BYTES_KEY: 0,
        TASK_ROWS_KEY: 4000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def collected_vectors(spark, monkeypatch):
    """Record the byte size of each Arrow table with ``features`` collected to the driver."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "features" in table.column_names:
            sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes
