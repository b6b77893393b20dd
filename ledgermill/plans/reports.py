"""Reports across months and companies."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import estimates, reports
from ledgermill.sources.tables import read_table


def party_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's monthly gross total, year-to-date total and month-over-month change.

    The result has a row for each month with invoice lines. The change is relative to the previous
    calendar month, whose total defaults to 0 if the party had no lines.
    """
    return reports.compute_year_to_date(read_table(spark, data_dir, "invoice_lines"))


def top_customers(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_CUSTOMER_COUNT
) -> DataFrame:
    """Return the top `count` customers by gross sales for each company and year.

    Shares are relative to all customers with a positive total that year, not just those returned.
    """
    return reports.get_top_customers(
        read_table(spark, data_dir, "invoice_lines"), count
    )


def customer_supplier_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net positions for parties whose receivables and payables could be offset.

    A party is included if one company has both sales and purchases under that name, not
    necessarily in the same month.
    """
    return reports.compute_net_positions(read_table(spark, data_dir, "invoice_lines"))


def vat_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly VAT due after applying credit from earlier months.

    Input tax in excess of a month's output tax is carried forward rather than refunded, including
    across inactive months and year boundaries.
    """
    return reports.carry_forward_input_tax(read_table(spark, data_dir, "invoice_lines"))


def distinct_parties_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and supplier counts per month, per year and overall.

    Use this to size the archives. Names are deduplicated across companies, and the typical error
    is below one percent.
    """
    return estimates.estimate_distinct_parties(
        read_table(spark, data_dir, "invoice_lines")
    )


def invoice_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of invoice amounts per month and type.

    Use these to set invoice review thresholds. Each estimate is an observed amount with a very
    small rank error.
    """
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "invoice_lines")
    )


def frequent_parties(
    spark: SparkSession,
    data_dir: str,
    per_thousand: int = estimates.FREQUENCY_THRESHOLD_PER_THOUSAND,
) -> DataFrame:
    """Find customers and suppliers whose share of lines meets the `per_thousand` threshold.

    Archive errors for these parties have the greatest impact. Shares are computed separately for
    sales lines and purchase lines.
    """
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    return estimates.find_frequent_parties(invoice_lines, per_thousand)
