"""Receivables, payables and section totals computed from stored invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.lines import is_invoice_line
from ledgermill.jobs.ledgers import rebuild_ledgers
from ledgermill.operators import ledgers
from ledgermill.operators.matching import aggregate_receivables_by_code, with_code
from ledgermill.sources.archives import read_customers, read_suppliers
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import read_table
from ledgermill.vocabulary import COMPANY_MONTH_KEY


def receivables_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receivables by company, month and customer, ranked by gross total.

    Special and ordinary sales are summed together by raw party name. Zero and negative totals are
    retained, and ties are broken by name.
    """
    return ledgers.rank_monthly_totals(
        ledgers.receivables(read_table(spark, data_dir, "invoice_lines"))
    )


def payables_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payables by company, month and supplier, ranked by gross total.

    Purchases are summed by raw party name. `supplier_code` is looked up in the archive and is
    empty for unmatched names.
    """
    totals = ledgers.payables(read_table(spark, data_dir, "invoice_lines"))
    totals_with_codes = with_code(
        totals, read_suppliers(spark, data_dir), "supplier_code"
    )
    ranked = ledgers.rank_monthly_totals(totals_with_codes)
    return ranked.select(*totals.columns, "gross_rank", "supplier_code").fillna("")


def receivables_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly receivables by customer code, combining all of a customer's aliases.

    A customer may be billed under its full, short or parent name. Unmatched names are grouped
    under an empty code for each company-month, so no sales are dropped.
    """
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    return aggregate_receivables_by_code(invoice_lines, read_customers(spark, data_dir))


def party_ledgers_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and return receivables and payables after invoice lines have been edited.

    Company-months missing either sales section are reported and skipped. Pass the data directory
    as `output_dir` to store the ledgers alongside the invoice lines.
    """
    results = ResultFolder.at(spark, output_dir)
    rebuild_ledgers(read_table(spark, data_dir, "invoice_lines"), results)
    return results.read("receivables").unionByName(results.read("payables"))


def ledger_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the party count, net total and tax total for each company-month and ledger.

    These control totals are used to reconcile with the accounting software. Receivables and
    payables always have one row each, which also includes the amounts formatted for display.
    """
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    totals = ledgers.aggregate_ledgers(
        invoice_lines.where(is_invoice_line()), COMPANY_MONTH_KEY
    )
    return ledgers.compute_grand_totals(
        totals, invoice_lines.select(*COMPANY_MONTH_KEY).distinct()
    )


def section_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line counts and totals for each stored section.

    Stored totals rows are excluded because they become stale when lines are edited.
    `excluded_rows` counts these and the rows without a party name.
    """
    return ledgers.summarize_sections(read_table(spark, data_dir, "invoice_lines"))


def section_detail_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored section's lines followed by a recomputed totals row.

    The output is intended for printing. Lines keep their sheet order, and any stored totals rows
    are dropped.
    """
    return ledgers.build_section_details(read_table(spark, data_dir, "invoice_lines"))
