import os
from contextlib import ExitStack
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from salesmill.functions.clock import set_current_time
from salesmill.schema import STAR_TABLES
from salesmill.session import changed_settings
from salesmill.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.samples import make_small_star, write_extracts

pytest.register_assert_rewrite("tests.comparison")

# Snapshot time of the sample extracts.
SAMPLE_TIME = datetime(2025, 3, 19, 18)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample extracts in {name}/.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def pytest_runtest_setup() -> None:
    set_current_time(SAMPLE_TIME)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with DST exposes accidental conversions of wall-clock times to instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture(scope="session")
def typical_data() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_data() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("empty"),
        {spec: [] for spec in generate_edge_case_tables()},
    )


@pytest.fixture(scope="session")
def star(spark):
    return make_small_star(spark)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stocked(warehouse, star) -> Warehouse:
    """Return a warehouse populated with the small star schema dataset."""
    warehouse.store(star, STAR_TABLES)
    return warehouse
