"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from macrofolio import settings
from macrofolio.session import get_or_create_session
from tests.messy import generate_messy_tables
from tests.support import configured, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_or_create_session(
        "macrofolio tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_source() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def source_of(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes tables to a new source directory; omitted tables are empty."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables by setting 20 rows per task and disabling broadcast joins."""
    limits = {settings.ROWS_PER_TASK: 20, settings.BROADCAST_BYTES: 0}
    with configured(spark, limits | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
