"""Ad hoc commands for clerks: look up and edit entries, inspect tables and fetch result files."""

from datetime import date, datetime
from time import time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.jobs.archives import apply_edits
from ledgermill.jobs.result_files import (
    files_made_from,
    read_location,
    voucher_workbook,
)
from ledgermill.operators.archives import search_entries
from ledgermill.sources.archives import read_archives
from ledgermill.sources.files import describe_files, save_files
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import SCHEMAS
from ledgermill.vocabulary import PartyKind


def show_entry(
    spark: SparkSession, archive_dir: str, party_kind: PartyKind, party_code: str
) -> DataFrame:
    """Return the archive entry with the given code, if it exists."""
    matches_key = (F.col("party_kind") == party_kind) & (
        F.col("party_code") == party_code
    )
    return read_archives(spark, archive_dir).where(matches_key)


def find_entries(
    spark: SparkSession, archive_dir: str, party_kind: PartyKind, term: str = ""
) -> DataFrame:
    """Return the entries that contain `term`, sorted by code. An empty term matches everything."""
    terms = spark.createDataFrame([(0, party_kind, term)], SCHEMAS["search_terms"])
    matches = search_entries(terms, read_archives(spark, archive_dir))
    return matches.drop("term_id").orderBy("party_code")


def save_entry(
    spark: SparkSession,
    archive_dir: str,
    party_kind: PartyKind,
    party_code: str,
    full_name: str,
    short_name: str = "",
    parent_name: str = "",
) -> DataFrame:
    """Upsert one entry, publish to `archive_dir` and return whether it was inserted or updated."""
    edit = (party_kind, "save", party_code, full_name, short_name, parent_name)
    return _apply_edit_now(spark, archive_dir, edit)


def delete_entry(
    spark: SparkSession, archive_dir: str, party_kind: PartyKind, party_code: str
) -> DataFrame:
    """Delete one entry, publish to `archive_dir` and return whether it was found."""
    return _apply_edit_now(
        spark, archive_dir, (party_kind, "delete", party_code, None, None, None)
    )


def show_table(
    spark: SparkSession, results_dir: str, table: str, where: str = "true"
) -> DataFrame:
    """Read a published table, optionally filtered by a SQL predicate."""
    return ResultFolder(spark, results_dir).read(table).where(where)


def show_result_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the cells of a company's result table, sorted by row number."""
    return read_location(spark, location).orderBy("row_no")


def list_result_files(spark: SparkSession, results_dir: str) -> DataFrame:
    """List the xlsx result files in `results_dir` with their sizes, newest first."""
    files = ResultFolder(spark, results_dir).read("result_files")
    file_metadata = describe_files(files, "written_at", "source_id")
    return file_metadata.orderBy(F.desc("written_at"), F.desc("source_id"), "file_name")


def fetch_result_files(
    spark: SparkSession, results_dir: str, source_id: int, destination: str
) -> DataFrame:
    """Copy the xlsx result files of one upload or workbook to a directory."""
    return save_files(
        files_made_from(ResultFolder(spark, results_dir), source_id), destination
    )


def fetch_voucher(
    spark: SparkSession,
    results_dir: str,
    company_id: int,
    acct_month: date,
    destination: str,
) -> DataFrame:
    """Save one voucher from `receivable_voucher` or `standalone_voucher` to a directory as xlsx."""
    matches_month = F.col("acct_month") == acct_month.replace(day=1)
    vouchers = ResultFolder(spark, results_dir).read("vouchers")
    voucher = vouchers.where(matches_month & (F.col("company_id") == company_id))
    return save_files(voucher_workbook(voucher), destination)


def fetch_archive_files(
    spark: SparkSession, results_dir: str, destination: str
) -> DataFrame:
    """Copy the xlsx files written by `archive_workbook_export` to a directory."""
    return save_files(
        ResultFolder(spark, results_dir).read("archive_files"), destination
    )


def _apply_edit_now(spark: SparkSession, archive_dir: str, edit: tuple) -> DataFrame:
    """Apply one edit with the current timestamp and return its outcome.

    The edit ID is the epoch time in nanoseconds, which keeps it well above any edit log's IDs.
    """
    edit_id = time_ns()
    results = ResultFolder(spark, archive_dir)
    edits = spark.createDataFrame(
        [(edit_id, *edit, datetime.now())], SCHEMAS["archive_edits"]
    )
    apply_edits(edits, read_archives(spark, archive_dir), results)
    return results.read("edit_outcomes").where(F.col("edit_id") == edit_id)
