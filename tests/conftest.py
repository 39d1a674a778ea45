"""Shared fixtures for the Spark session, test snapshots and failure injection."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetpulse.session import build_session
from fleetpulse.sources.files import create_marker
from tests.awkward import generate_edge_case_fleet
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler, which is not worth its cost for thousands of tiny queries.
            "spark.driver.extraJavaOptions": (
                f"-Dderby.system.home={base_dir} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            # Small inputs must still span several partitions.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            # Use a zone with DST gaps to check that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_fleet()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stopping(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that injects and expects a failure just before a commit.

    ``with stopping(path_fragment):`` fails the commit of any path containing ``path_fragment``.
    """

    @contextmanager
    def fail_before_commit(path_fragment: str) -> Iterator[None]:
        def create_marker_or_fail(spark: SparkSession, path: str) -> None:
            if path_fragment in path:
                raise InterruptedError("stopped by the test")
            create_marker(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(
                "fleetpulse.sources.stored.create_marker", create_marker_or_fail
            )
            yield

    return fail_before_commit
