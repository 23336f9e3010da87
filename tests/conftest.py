"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.builders import write_source
from tillhouse import Warehouse
from tillhouse.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone is neither UTC nor store local time, to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a generated dataset of about 13,000 orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def source(tmp_path: Path) -> Callable[..., str]:
    """Return a factory for source directories. Omitted tables are empty, except for the default stores and rules."""
    return lambda **tables: write_source(tmp_path / "source", **tables)


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Return a runner that crashes a streaming job after it publishes a batch but before Spark checkpoints it."""
    original_publish = Warehouse._publish

    def publish_then_fail(warehouse, commit):
        original_publish(warehouse, commit)
        raise InterruptedError("stopped on purpose")

    def run_until_failure(job, *args):
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patcher.setattr(Warehouse, "_publish", publish_then_fail)
            job(*args)

    return run_until_failure
