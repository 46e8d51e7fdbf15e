"""Shared fixtures for the Spark session and extract directories."""

import os

import pytest

from claimloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_extracts


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "claimloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Query planning dominates test time, and it warms up faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to typical extracts with a few thousand claims."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Return the path to typical extracts with enough claims to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small extracts with many nulls, duplicates and edge cases, and return their directory."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write empty extracts and return their directory."""
    return write_extracts(tmp_path_factory.mktemp("empty"))
