import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from laneledger.plans.dataset import Dataset
from laneledger.session import build_session
from laneledger.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.examples import Tables, build_example_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving to expose arithmetic that depends on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(
        "laneledger-tests", local_cores=os.cpu_count(), settings=settings
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of about 10,000 shipments."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), build_example_tables())


@pytest.fixture
def example(spark, example_dir) -> Dataset:
    return Dataset(spark, example_dir)


@pytest.fixture
def awkward(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def folder_of(tmp_path_factory) -> Callable[[Tables], str]:
    """Return a function that writes tables to a temporary directory and returns its path."""
    return lambda tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
