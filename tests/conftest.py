import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.skew import HOT_KEY_ROWS
from tallyhouse.session import temporary_settings
from tests.rows import write_edge_case_landing


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive", action="store_true", help="also run the slow sweeps"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--exhaustive", default=False):
        exhaustive_tests = [
            item for item in items if item.get_closest_marker("exhaustive")
        ]
        config.hook.pytest_deselected(items=exhaustive_tests)
        items[:] = [item for item in items if item not in exhaustive_tests]


@pytest.fixture(scope="session")
def spark():
    session = (
        # Retry failed tasks once to mimic task retries on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .appName("tallyhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Reduce planning and codegen overhead, which dominates the suite's many short queries.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A zone with DST and a half-hour offset exposes results that depend on the time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_landing(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the large-input code paths: salted joins and group splitting."""
    settings = {
        HOT_KEY_ROWS: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
