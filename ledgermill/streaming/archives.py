"""Incrementally update the archives from import and edit feeds.

These feeds share their merge logic with the batch jobs. It tracks each entry's latest change,
including deletes, so the result does not depend on arrival order.
"""

from pyspark.sql import DataFrame

from ledgermill.jobs.archives import (
    merge_changes,
    merge_import_files,
    merge_import_rows,
)
from ledgermill.operators.archives import edits_as_changes
from ledgermill.streaming.publishing import Feed, StaticTableLoader


def build_import_rows_feed(import_rows: DataFrame, initial_archive: DataFrame) -> Feed:
    """Build a feed that upserts incoming import rows and quarantines invalid ones."""
    return Feed(
        "imports",
        import_rows,
        lambda run, df: merge_import_rows(run, initial_archive, df),
    )


def build_import_files_feed(
    files: DataFrame | StaticTableLoader, initial_archive: DataFrame
) -> Feed:
    """Build a feed that upserts rows from incoming CSV and xlsx files and reports on each file."""
    return Feed(
        "import_files",
        files,
        lambda run, df: merge_import_files(run, initial_archive, df),
    )


def build_edits_feed(edits: DataFrame, initial_archive: DataFrame) -> Feed:
    """Build a feed that applies incoming saves and deletes."""
    changes = edits_as_changes(edits)
    return Feed(
        "edits", changes, lambda run, df: merge_changes(run, initial_archive, df)
    )
