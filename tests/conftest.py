import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cupel.operators.skew import HOT_KEY_ROWS
from cupel.session import build_session, overridden
from cupel.sources.store import Store
from cupel.sources.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to sample extracts with about 54,000 order lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return the path to small edge-case extracts: nulls, duplicates, ties and extreme values."""
    return write_extracts(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to empty extracts."""
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Force large-data code paths: low hot-key threshold, no broadcasts or partition coalescing."""
    settings = {
        HOT_KEY_ROWS: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request) -> None:
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def store(spark) -> Store:
    return Store.scratch(spark)
