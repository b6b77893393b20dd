"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ledgermill.session import build_session
from ledgermill.sources.results import ResultFolder
from tests.books import LedgerDataset
from tests.odd_books import populate_edge_case_rows
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to catch naive timestamps being treated as instants.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark, monkeypatch):
    """Make small inputs behave like large ones: many partitions, large groups, few broadcasts."""
    monkeypatch.setattr("ledgermill.operators.partitioning.ALWAYS_SMALL_ROWS", 0)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return populate_edge_case_rows(LedgerDataset(tmp_path_factory.mktemp("odd"))).path


@pytest.fixture
def books(tmp_path):
    return LedgerDataset(tmp_path / "books")


@pytest.fixture
def results(spark, tmp_path):
    return ResultFolder(spark, tmp_path / "results")
