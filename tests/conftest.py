"""Shared Spark session and archive fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.settings import configured
from viewlake.lake import Lake
from viewlake.operators import sieve
from viewlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large, fractional-hour UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["exact", "overfull"])
def either_sieve(request, spark) -> Iterator[None]:
    """Run a test with default and single-word Bloom filters; the latter simulate saturation by a large batch."""
    with configured(
        spark, {sieve.SIZE_SETTING: "1"} if request.param == "overfull" else {}
    ):
        yield


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_archive() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return made_up.write_archive(
        tmp_path_factory.mktemp("awkward"), made_up.EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return made_up.write_archive(tmp_path_factory.mktemp("empty"), {})
