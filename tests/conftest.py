from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from shelfscout.session import build_session
from shelfscout.sources.warehouse import Warehouse
from tests.support.tables import Dataset, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample", default="sf0.01", help="the folder of TEST_DATA_DIR to test with"
    )
    parser.addoption(
        "--seed", default=0, type=int, help="the seed of the awkward tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "shelfscout-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def pool(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(spark, pool, pytestconfig) -> Dataset:
    """Return realistic sample tables of a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    sample_dir = os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("sample")
    )
    return Dataset(spark, sample_dir, pool)


@pytest.fixture(scope="session")
def empty(spark, pool, tmp_path_factory) -> Dataset:
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty")), pool)


@pytest.fixture(scope="module", params=["awkward", "sample", "empty"])
def data(request: pytest.FixtureRequest) -> Dataset:
    """Parametrize over the datasets, starting the module's ``QUERIES`` in the background."""
    dataset = request.getfixturevalue(request.param)
    dataset.start(*getattr(request.module, "QUERIES", ()))
    return dataset


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
