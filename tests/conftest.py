"""Shared pytest fixtures for the Spark session and test datasets."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import Tables, load_generated_tables
from tickerloom.functions.json import allow_duplicate_keys
from tickerloom.operators.skew import HOT_KEY_ROWS_CONF
from tickerloom.session import build_session

HANDMADE = "handmade"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"run the query tests on this folder of TEST_DATA_DIR (default: {HANDMADE} and sf0.01); may be repeated",
    )
    parser.addoption(
        "--hot-keys",
        action="store_true",
        help="treat every key with more than three rows as hot",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables") or [HANDMADE, "sf0.01"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The suite runs many tiny jobs, so tune for fast JIT compilation and small allocations.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    if pytestconfig.getoption("hot_keys", False):
        settings[HOT_KEY_ROWS_CONF] = "3"
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    allow_duplicate_keys(session)
    return session


@pytest.fixture(scope="session")
def handmade(tmp_path_factory) -> Tables:
    """Create small tables of handwritten edge-case rows."""
    return Tables.write(tmp_path_factory.mktemp(HANDMADE), odd_tables.build())


@pytest.fixture(scope="session")
def tables(request) -> Tables:
    """Return the handmade tables or the requested generated dataset."""
    if request.param == HANDMADE:
        return request.getfixturevalue(HANDMADE)
    return load_generated_tables(request.param)


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hot_keys(settings) -> None:
    """Lower the hot-key threshold so that small groups exercise the skew-handling code paths."""
    settings({HOT_KEY_ROWS_CONF: "3"})
