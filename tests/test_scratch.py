"""Test retention and cleanup of intermediate tables in the shared directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgermill.operators.graphs import find_roots
from ledgermill.sources.scratch import (
    IterationCheckpoints,
    materialize,
    scratch_scope,
    get_shared_dir,
)


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the remaining intermediate tables created by the test."""
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_tables = set(shared_dir.glob("ledgermill/scratch-*"))
    return lambda: len(set(shared_dir.glob("ledgermill/scratch-*")) - existing_tables)


def test_find_roots_on_long_chain_retains_only_last_checkpoint(spark, new_tables):
    with scratch_scope():
        roots = find_roots(spark.range(40).selectExpr("id AS node", "id + 1 AS parent"))
        assert new_tables() == 1
        assert roots.where("root = 40").count() == 40
    assert new_tables() == 0


def test_failed_iteration_retains_previous_checkpoint(spark, new_tables):
    checkpoints = IterationCheckpoints()
    with scratch_scope():
        with checkpoints.next():
            first_checkpoint = materialize(spark.range(3))
        with pytest.raises(OSError), checkpoints.next():
            materialize(first_checkpoint)
            raise OSError("stopped")
        assert first_checkpoint.count() == 3
    assert new_tables() == 0
