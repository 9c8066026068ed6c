"""Shared test fixtures."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lateline.plans.lake import Lake
from lateline.session import get_or_create_session
from tests.support import awkward
from tests.support.rows import write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone with DST and a half-hour offset, to expose time zone dependencies.

    Failed tasks are retried, as on a cluster.
    """
    session_dir = tmp_path_factory.mktemp("session")
    settings = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(session_dir / "catalog"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={session_dir}",
    }
    return get_or_create_session("lateline tests", settings)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Iterator[Lake]:
    """Yield an empty lake with isolated schemas, and stop any active streams on teardown."""
    suffix = uuid.uuid4().hex
    yield Lake(str(tmp_path / "lake"), f"warehouse_{suffix}", f"gold_{suffix}")
    for stream in spark.streams.active:
        stream.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory with several weeks of data for a realistic transit network."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory of edge cases: nulls, ties, duplicates and hot keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    for name, (schema, rows) in awkward.TABLES.items():
        write_rows(output_dir / f"{name}.parquet", schema, rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of empty tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name, (schema, _) in awkward.TABLES.items():
        write_rows(output_dir / f"{name}.parquet", schema, [])
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the non-empty data directories."""
    return request.getfixturevalue(request.param)
