"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os

import pytest

from ratelane.operators import joins
from ratelane.session import build_session
from ratelane.sources import scratch
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to catch time-zone-dependent results. Start the session outside the
    # repository so that, as on a cluster, its Python workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session(
            {
                "spark.master": "local[*]",
                "spark.driver.memory": "6g",
                "spark.sql.shuffle.partitions": "8",
                "spark.sql.session.timeZone": "Pacific/Auckland",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest realistic dataset."""
    return os.path.abspath(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables in which nearly every row has a data quality issue."""
    return awkward.write_all_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small tables exercise the code paths for skewed keys and large summaries."""
    monkeypatch.setattr(scratch, "SMALL_ROWS", 3)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(joins, "VISITORS_PER_GROUP", 20)
