"""Shared fixtures for the Spark session and the test export directories."""

import os
from pathlib import Path

import pytest

from deedflow.session import get_session
from tests.awkward_exports import write_edge_case_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session configured to expose bugs: a time zone with DST and no shuffle partition coalescing.

    By default, Spark would coalesce data this small into a single partition, hiding bugs at
    partition boundaries.
    """
    session = get_session(
        "local[8]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return a directory of exports with enough agents to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return a directory of exports with too few agents to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Generate a directory of exports with hot keys, ties, nulls and malformed values."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_exports(folder)
    return str(folder)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)
