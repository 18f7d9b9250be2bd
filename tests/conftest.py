import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import start_session
from tallyhouse.sources import filesystem
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import SimulatedJobKill, write_export


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """An export folder with realistic tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """An export folder with the edge-case tables."""
    return write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """An export folder in which every table is empty."""
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def export(tmp_path_factory) -> Callable[..., str]:
    """A factory that writes an export folder from rows keyed by table name."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), tables)


@pytest.fixture
def warehouse(spark, tmp_path, awkward) -> Warehouse:
    """A new warehouse seeded with the edge-case tables."""
    return Warehouse(spark, str(tmp_path / "warehouse"), awkward)


@pytest.fixture
def warehouse_of(spark, tmp_path_factory, export) -> Callable[..., Warehouse]:
    """A factory that creates a warehouse seeded with rows keyed by table name."""
    return lambda **rows: Warehouse(
        spark, str(tmp_path_factory.mktemp("output")), export(**rows)
    )


@pytest.fixture
def stopped(monkeypatch) -> Callable:
    """A context manager that simulates a job kill after files are written but before the commit."""

    @contextmanager
    def simulate_kill(
        after_commits: int = 0, raises: type[Exception] = SimulatedJobKill
    ) -> Iterator[None]:
        original_publish = filesystem.publish_text
        commit_counter = count()

        def publish_or_raise(*args) -> bool:
            if next(commit_counter) >= after_commits:
                raise SimulatedJobKill("stopped on purpose")
            return original_publish(*args)

        with monkeypatch.context() as patch, pytest.raises(
            raises, match="stopped on purpose"
        ):
            patch.setattr(filesystem, "publish_text", publish_or_raise)
            yield

    return simulate_kill
