"""Test that each query with a DuckDB equivalent matches it on sample, edge-case and empty data."""

from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import functions as F

from ledgermill.cli import get_commands
from ledgermill.operators import ordering
from tests.support import assert_matches_sql


def statement_of(plan):
    module = f"{plan.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), plan.__name__.upper(), None
    )


pytestmark = pytest.mark.parametrize(
    "plan", list(filter(statement_of, get_commands().values()))
)


def test_matches_sql_on_sample_data(spark, plan, sample_dir):
    assert (
        assert_matches_sql(plan(spark, sample_dir), statement_of(plan), sample_dir) > 0
    )


@pytest.mark.usefixtures("scattered")
def test_matches_sql_on_edge_case_data(spark, plan, odd_dir, monkeypatch):
    # Treat half of the groups as large so that every ranking exercises both code paths.
    monkeypatch.setattr(
        ordering, "in_large_group", lambda df, keys: F.xxhash64(*keys) > 0
    )
    assert assert_matches_sql(plan(spark, odd_dir), statement_of(plan), odd_dir) > 0


def test_matches_sql_on_empty_data(spark, plan, books):
    assert_matches_sql(plan(spark, books.path), statement_of(plan), books.path)
