"""Test helpers for comparing results and configuring Spark."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from ledgermill.sources.filesystem import SharedPath
from ledgermill.sources.tables import SCHEMAS, table_path


def collect_sorted_rows(df, *columns):
    """Collect all or selected columns as row tuples, sorted ascending with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_read_count(df):
    """Return a DataFrame with the same rows and an accumulator that counts every row read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_count.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), read_count


def run_sql(query, data_dir, tables=SCHEMAS):
    """Run a DuckDB query over the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir, tables=SCHEMAS):
    """Assert that columns, types and rows match the SQL query result; return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir, tables)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    extra = _count_row_occurrences(actual) - _count_row_occurrences(expected)
    missing = _count_row_occurrences(expected) - _count_row_occurrences(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"
    return actual.num_rows


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing():
    """Make the enclosed job fail after writing all its tables but before committing them."""
    with patch.object(SharedPath, "rename", side_effect=OSError("stopped")):
        with pytest.raises(Exception, match="stopped"):
            yield


def _count_row_occurrences(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
