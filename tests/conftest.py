"""Shared Spark session and dataset fixtures."""

import os
import uuid
from functools import partial

import pytest
from hypothesis import HealthCheck, settings

from feedmill.session import build_session
from feedmill.sources.tables import literal_table
from tests import odd_dataset

pytest.register_assert_rewrite("tests.comparing")

# JVM options tuned for many short jobs rather than peak throughput.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms2g"
)

# Each example runs a Spark job over a whole batch of rows, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with a large UTC offset to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "feedmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {_TEST_JVM_OPTIONS}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a list of tuples and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_config = {}

    def set_config(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Create an empty catalog database and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/database'")
    return name


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return the path to a dataset with nulls, ties, duplicates, hot keys and malformed lines."""
    return odd_dataset.write(tmp_path_factory.mktemp("odd"), odd_dataset.build_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset of empty tables."""
    tables = {
        name: table.slice(0, 0) for name, table in odd_dataset.build_tables().items()
    }
    return odd_dataset.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample", "odd", "empty"])
def dataset(request) -> str:
    """Parametrize a test over the sample, edge-case and empty dataset paths."""
    return request.getfixturevalue(request.param)
