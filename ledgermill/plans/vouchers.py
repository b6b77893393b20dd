"""Journal voucher generation and validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermill.jobs.vouchers import (
    book_corrections,
    book_receivable_lists,
    book_stored_details,
    book_uploads,
)
from ledgermill.operators import vouchers
from ledgermill.operators.uploads import DEFAULT_VOUCHER_NO
from ledgermill.operators.voucher_template import (
    CLOSING_STYLE,
    fill_template,
    read_template,
)
from ledgermill.sources.archives import read_customers
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import read_table, read_tables
from ledgermill.vocabulary import COMPANY_MONTH_KEY

_UPLOAD_LINE = (
    "upload_id",
    "row_no",
    "voucher_no",
    "voucher_date",
    "summary",
    "account_code",
)
_POSTING = ("debit", "credit", "customer_code")


def month_end_vouchers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Write the sales voucher for each uploaded sheet and return its lines.

    Produces the same voucher as `month_end_close` without the other tables: one debit per customer
    in descending amount order, then revenue and output tax, using the upload's voucher number and
    date.
    """
    results = ResultFolder.at(spark, output_dir)
    uploads, sheet_rows = read_tables(spark, data_dir, "uploads", "sheet_rows")
    book_uploads(
        uploads, sheet_rows, read_customers(spark, archive_dir or data_dir), results
    )
    return read_template(results.read("vouchers")).select(
        *_UPLOAD_LINE, *_POSTING, "attachments"
    )


def correction_vouchers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Write correction vouchers for re-uploads and return their lines.

    Use when the month's original voucher is already posted. Each correction has one line per
    customer whose gross total changed, then any revenue and output tax deltas. Numbering starts at
    9001 in each period, or after the period's highest upload voucher number if that is greater.
    """
    results = ResultFolder.at(spark, output_dir)
    uploads, sheet_rows = read_tables(spark, data_dir, "uploads", "sheet_rows")
    book_corrections(
        uploads, sheet_rows, read_customers(spark, archive_dir or data_dir), results
    )
    return read_template(results.read("vouchers")).select(
        *_UPLOAD_LINE, *_POSTING, "attachments"
    )


def receivable_voucher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    voucher_no: int = DEFAULT_VOUCHER_NO,
    voucher_date: date | None = None,
) -> DataFrame:
    """Write each company-month's sales voucher from stored invoice lines and return its lines.

    Run after editing the invoice lines. A month without sales still gets its two credit lines.
    `voucher_date` defaults to the first day of the month.
    """
    results = ResultFolder.at(spark, output_dir)
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    customers = read_customers(spark, archive_dir or data_dir)
    book_stored_details(invoice_lines, customers, results, voucher_no, voucher_date)
    base_columns = [
        *COMPANY_MONTH_KEY,
        "row_no",
        "summary",
        "account_code",
        "counter_account",
    ]
    return read_template(results.read("vouchers")).select(
        *base_columns, *_POSTING, "attachments"
    )


def standalone_voucher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    voucher_no: int = DEFAULT_VOUCHER_NO,
    voucher_date: date | None = None,
) -> DataFrame:
    """Write a voucher for each submitted receivable list and return its lines.

    Intended for companies that do not submit invoices. Each row becomes a debit as is, with no
    aggregation, sorting or filtering, so run `receivable_list_check` first.
    """
    results = ResultFolder.at(spark, output_dir)
    receivable_rows = read_table(spark, data_dir, "receivable_rows")
    customers = read_customers(spark, archive_dir or data_dir)
    book_receivable_lists(receivable_rows, customers, results, voucher_no, voucher_date)
    base_columns = [
        *COMPANY_MONTH_KEY,
        "row_no",
        "voucher_date",
        "summary",
        "account_code",
        "counter_account",
    ]
    lines = read_template(results.read("vouchers"))
    return lines.select(*base_columns, *_POSTING, "customer_name", "attachments")


def voucher_import_rows(
    spark: SparkSession,
    data_dir: str,
    voucher_no: int = DEFAULT_VOUCHER_NO,
    voucher_date: date | None = None,
) -> DataFrame:
    """Return each company-month's voucher in the accounting software's 73-column import schema.

    Returns the same rows that `receivable_voucher` writes, for downstream use without publishing.
    """
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    debits, monthly_vouchers = vouchers.build_debits_and_vouchers(
        invoice_lines, read_customers(spark, data_dir)
    )
    lines = vouchers.post_receivables(debits, monthly_vouchers)
    lines_with_header = vouchers.with_voucher_header(lines, voucher_no, voucher_date)
    return fill_template(lines_with_header, COMPANY_MONTH_KEY, CLOSING_STYLE)


def consolidated_voucher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sales voucher per month, consolidated across all companies.

    Intended for groups that keep a single set of books. A customer name billed by several
    companies gets one debit, and line numbers are consecutive regardless of voucher size.
    """
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    customers = read_customers(spark, data_dir)
    debits, monthly_vouchers = vouchers.build_debits_and_vouchers(
        invoice_lines, customers, ["acct_month"]
    )
    base_columns = [
        "acct_month",
        "row_no",
        "account_code",
        "party_name",
        "customer_code",
    ]
    lines = vouchers.post_receivables(debits, monthly_vouchers)
    return lines.select(*base_columns, "debit", "credit", "attachments")


def voucher_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total debits and credits for each monthly voucher.

    Gross, net and tax are summed independently, so an error in any of them unbalances the voucher.
    Use `line_arithmetic_check` to find the inconsistent lines.
    """
    return vouchers.check_balance(read_table(spark, data_dir, "invoice_lines"))


def voucher_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head and tail of each monthly voucher, formatted for display.

    The first five lines show the largest customers and the last three end with the credits. The
    two can overlap in a short voucher.
    """
    return vouchers.preview_vouchers(read_table(spark, data_dir, "invoice_lines"))


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening balance, movement and closing balance per company, account and month.

    Balances assume all monthly vouchers are posted. Debits are positive, months with no activity
    are included, and balances are not reset at year end.
    """
    return vouchers.compute_running_balances(
        read_table(spark, data_dir, "invoice_lines")
    )
