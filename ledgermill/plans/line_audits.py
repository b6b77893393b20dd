"""Line-level data quality checks for stored invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import line_audits
from ledgermill.sources.tables import read_table


def line_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where gross does not equal net plus tax, which causes unbalanced vouchers.

    A line is flagged if an amount is missing or the difference is at least one cent. The
    differences on a month's sales lines sum to that month's voucher imbalance.
    """
    return line_audits.check_arithmetic(read_table(spark, data_dir, "invoice_lines"))


def invoice_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line's invoice count against the invoice numbers it lists.

    The count is used as the voucher's attachment count. Supported formats are single numbers,
    lists and ranges such as 00012345-47; anything else is 'unreadable'.
    """
    return line_audits.check_invoice_counts(
        read_table(spark, data_dir, "invoice_lines")
    )


def duplicate_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers booked more than once across all months.

    Lists and ranges are expanded first. Sales invoice numbers are unique per company and type;
    purchase invoice numbers are only unique per supplier.
    """
    return line_audits.find_duplicate_invoice_numbers(
        read_table(spark, data_dir, "invoice_lines")
    )


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each company's sales invoice number sequences.

    Numbers are issued sequentially per company and type, so a gap indicates a voided invoice or
    unreported revenue. The result has one row per contiguous range of missing numbers.
    """
    return line_audits.find_invoice_number_gaps(
        read_table(spark, data_dir, "invoice_lines")
    )


def invoice_date_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each line's invoice date falls within its accounting month.

    Dates are parsed from several text formats or Excel serial numbers. A missing year defaults to
    the year of the accounting month, and invalid dates are 'unreadable'.
    """
    return line_audits.check_cutoff(read_table(spark, data_dir, "invoice_lines"))


def tax_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales and purchases by tax rate for the VAT return.

    Sheets do not include the rate, so it is derived from the tax and net amounts and rounded to a
    whole percent. Lines with no implied rate between 0 and 100 are grouped under -1.
    """
    return line_audits.aggregate_by_tax_rate(
        read_table(spark, data_dir, "invoice_lines")
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier sales amounts that suggest a misplaced decimal point.

    An amount is flagged if it differs from the median for its company and customer by a factor of
    ten or more. Customers with fewer than eight positive lines are skipped.
    """
    return line_audits.find_amount_outliers(
        read_table(spark, data_dir, "invoice_lines")
    )


def credit_note_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit note to the invoice it cancels, retaining unmatched credit notes.

    A credit note is a line with a negative gross total. Each invoice is matched at most once, and
    partial refunds remain unmatched.
    """
    return line_audits.match_credit_notes(read_table(spark, data_dir, "invoice_lines"))
