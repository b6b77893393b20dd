"""Data quality checks for submitted lists, workbooks and imports before they are processed."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import intake_audits
from ledgermill.operators.archives import clean_import_rows
from ledgermill.sources.archives import read_archives
from ledgermill.sources.tables import read_table


def receivable_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals rows, unnamed rows and duplicates that each list would post to its voucher.

    `standalone_voucher` debits every row, so a list with a totals row double-counts `totals_gross`.
    """
    return intake_audits.check_receivable_lists(
        read_table(spark, data_dir, "receivable_rows")
    )


def resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workbooks that the month-end close would process a second time.

    Files are compared by content, regardless of name. If the original belongs to another company,
    the wrong file may have been submitted.
    """
    return intake_audits.find_duplicate_files(
        read_table(spark, data_dir, "workbook_files")
    )


def lost_leading_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find import codes that appear new only because their leading zeros were stripped.

    Importing them would create duplicate entries. `same_name` indicates whether the name also
    matches the existing entry.
    """
    records = clean_import_rows(read_table(spark, data_dir, "import_rows").distinct())
    return intake_audits.find_codes_missing_leading_zeros(
        records, read_archives(spark, data_dir)
    )
