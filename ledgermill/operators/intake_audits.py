"""Data quality checks for input errors that the jobs would otherwise silently accept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.money import sum_money
from ledgermill.functions.text import is_full_match
from ledgermill.operators.archives import is_valid_record
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import ARCHIVE_ENTRY_KEY, COMPANY_MONTH_KEY, TOTALS_LABEL


def check_receivable_lists(receivable_rows: DataFrame) -> DataFrame:
    """Count each submitted list's unnamed, duplicate and totals rows, which are invalid as debits.

    A list's voucher debits every row, so `totals_gross` is the amount that would be double-counted.
    """
    name = F.col("party_name")
    row_count = F.col("rows")
    gross = F.col("gross_total")
    is_total = name == TOTALS_LABEL
    is_customer = name != TOTALS_LABEL
    return (
        receivable_rows.groupBy(*COMPANY_MONTH_KEY, name)
        .agg(F.count("*").alias("rows"), F.sum(gross).alias("gross_total"))
        .groupBy(*COMPANY_MONTH_KEY)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(name.isNull(), row_count).otherwise(0)).alias("unnamed_rows"),
            F.sum(F.when(is_customer, row_count - 1).otherwise(0)).alias(
                "repeated_rows"
            ),
            F.sum(F.when(is_total, row_count).otherwise(0)).alias("totals_rows"),
            sum_money(gross).alias("debit_total"),
            sum_money(F.when(is_total, gross)).alias("totals_gross"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty workbooks that are byte-identical to an earlier one, each with its original.

    The files are read once, and only their digests are shuffled.
    """
    digests = materialize(
        files.where(F.length("file_bytes") > 0).select(
            "file_id",
            "company_id",
            "received_at",
            F.sha2("file_bytes", 256).alias("digest"),
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("received_at", "file_id", "company_id")).alias("original")
    )
    return (
        lookup_join(digests, originals, ["digest"])
        .where(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            "company_id",
            F.col("original.file_id").alias("original_file_id"),
            F.col("original.company_id").alias("original_company_id"),
        )
    )


def find_codes_missing_leading_zeros(
    records: DataFrame, archives: DataFrame
) -> DataFrame:
    """Find new import codes that match a stored code with its leading zeros stripped.

    Spreadsheets drop leading zeros, so the import would insert a duplicate instead of updating
    the existing entry. If several stored codes match, the oldest is reported.
    """
    code = F.col("party_code")
    stripped_codes = (
        archives.where(is_full_match(code, "0+[0-9]+"))
        .groupBy(
            "party_kind",
            F.regexp_replace(code, r"\A0+(?=[0-9])", "").alias("party_code"),
        )
        .agg(F.min(F.struct("entry_id", code, "full_name")).alias("stored"))
        .join(archives, list(ARCHIVE_ENTRY_KEY), "left_anti")
    )
    return (
        lookup_join(
            records.where(is_valid_record()), stripped_codes, ARCHIVE_ENTRY_KEY, "inner"
        )
        .groupBy(*ARCHIVE_ENTRY_KEY, F.col("stored.party_code").alias("stored_code"))
        .agg(
            F.count("*").alias("row_count"),
            F.bool_or(F.col("full_name") == F.col("stored.full_name")).alias(
                "same_name"
            ),
        )
    )
