"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from loadbay import Lake
from loadbay.session import build_session
from tests.support.awkward_shop import write_shop_tables

pytest.register_assert_rewrite("tests.support.compare")

TABLES = (
    "landing_files",
    "arrival_events",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "stored_products",
    "stored_orders",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a time zone far from UTC, since no result should depend on the zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated shop dataset large enough to train models on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def duck(data_dir) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture
def lake(tmp_path) -> Lake:
    """Return an empty lake with its own database."""
    return Lake(
        str(tmp_path / "lake"), str(tmp_path / "store"), f"lake_{abs(hash(tmp_path))}"
    )
