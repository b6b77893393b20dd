"""Match invoice party names against the customer and supplier archives."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.lines import is_invoice_line, is_sale, is_sales_line
from ledgermill.jobs.ledgers import export_unmatched
from ledgermill.operators import archives, matching
from ledgermill.operators.archive_history import match_codes_at_load_time
from ledgermill.operators.similarity import suggest_entries
from ledgermill.sources.archives import read_archives, read_customers, read_suppliers
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import read_table, read_tables


def customer_code_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer code and match details for each name on the sales lines.

    Use this to trace the codes on vouchers. If several entries match, the oldest is selected
    regardless of which name field matched. The code is empty for unmatched names.
    """
    sales = read_table(spark, data_dir, "invoice_lines").where(is_sales_line())
    return matching.explain_matches(
        sales, read_customers(spark, data_dir), "customer_code"
    )


def supplier_code_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier code and match details for each name on the purchase lines.

    The customer matching rules apply, except that suppliers have no parent name.
    """
    purchases = read_table(spark, data_dir, "invoice_lines").where(
        is_invoice_line() & ~is_sale()
    )
    return matching.explain_matches(
        purchases, read_suppliers(spark, data_dir), "supplier_code"
    )


def unmatched_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Write and return the unmatched customers for each company-month, ranked by gross total.

    Their voucher lines have no customer code, so a clerk has to add them to the archive or correct
    their spelling.
    """
    results = ResultFolder.at(spark, output_dir)
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    export_unmatched(
        invoice_lines, read_customers(spark, archive_dir or data_dir), results
    )
    return results.read("unmatched_customers")


def unmatched_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names missing from the archives by descending gross total.

    Customers and suppliers are ranked separately across all companies and months, so clerks can
    prioritize the largest unmatched amounts.
    """
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    return matching.rank_unmatched_names(invoice_lines, read_archives(spark, data_dir))


def unmatched_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a customer for each unmatched name by fuzzy matching against full names.

    Matching ignores case, whitespace and bracket width, and allows an edit distance of up to two.
    Names with no candidate within that distance are omitted.
    """
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    return suggest_entries(invoice_lines, read_customers(spark, data_dir))


def ambiguous_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases that match multiple entries and report which entry is selected.

    Matching resolves these silently. Review `shadowed` aliases first: these are full names that
    resolve to an older entry through its short or parent name.
    """
    return matching.find_ambiguous_aliases(read_archives(spark, data_dir))


def rematch_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer names whose code an import would change, and count the affected vouchers.

    An import can add, remove or change a name's code, so vouchers created before it must be
    regenerated. This is a dry run that does not modify the archive.
    """
    invoice_lines, import_rows = read_tables(
        spark, data_dir, "invoice_lines", "import_rows"
    )
    current_customers = read_customers(spark, data_dir)
    updated_customers = archives.customers_after_import(current_customers, import_rows)
    return matching.find_changed_matches(
        invoice_lines, current_customers, updated_customers
    )


def customer_code_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sales line's customer code as of its load time.

    This point-in-time lookup is for audits. The edit log is replayed onto the stored archive, so
    later edits do not affect the result. The code is empty if there was no match at load time.
    """
    tables = read_tables(
        spark, data_dir, "invoice_lines", "customer_archive", "archive_edits"
    )
    return match_codes_at_load_time(*tables)
