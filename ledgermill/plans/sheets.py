"""Split raw sheets into sections and audit the extracted and excluded rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.cells import ColourRule
from ledgermill.functions.money import LINE_AMOUNT_TYPE
from ledgermill.jobs.splitting import (
    quarantine_measures,
    split_previous_months,
    split_sheets,
)
from ledgermill.operators import sheet_audits
from ledgermill.operators.sheets import SheetSplit, list_sections, outline_sheets
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import read_table, read_tables
from ledgermill.vocabulary import LINE_HEADINGS, MEASURE_COLUMNS, UPLOADED_SHEET_KEY


def sheet_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and header row of each section in a sheet.

    Use this to debug failed or unexpected splits. A null `header_row` makes the whole sheet
    unsplittable, and an end row before the start row means that sections are out of order.
    """
    return list_sections(
        outline_sheets(read_table(spark, data_dir, "sheet_rows"))
    ).drop("headings")


def invoice_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict_colours: bool = False,
) -> DataFrame:
    """Write each sheet's sections as clean tables with totals; return the lines to be booked.

    Columns are resolved by heading rather than position. Subtotals, unnamed rows and colour-marked
    rows are excluded. Text values are preserved, and lines are not deduplicated.
    """
    results = ResultFolder.at(spark, output_dir)
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    split_sheets(sheet_rows, results, ColourRule(strict=strict_colours))
    return (
        results.read("details")
        .where(~F.col("is_total"))
        .withColumns(
            {name: F.col(name).cast(LINE_AMOUNT_TYPE) for name in MEASURE_COLUMNS}
        )
        .select(
            *UPLOADED_SHEET_KEY,
            F.col("row_idx").cast("int"),
            "invoice_type",
            *LINE_HEADINGS
        )
    )


def invoice_split_previous_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all lines, regardless of colour, for the month before each upload's requested month.

    This supports offices that work a month behind; no lines are booked. A request for January reads
    the same workbook's 12月 sheet. `line_uid` identifies each line for downstream systems.
    """
    results = ResultFolder.at(spark, output_dir)
    split_previous_months(
        *read_tables(spark, data_dir, "uploads", "sheet_rows"), results
    )
    return results.read("lines").drop("sheet_name", "section")


def sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row, column and cell usage of each sheet.

    This identifies empty, oversized or heavily coloured sheets without requiring section detection.
    Only cells with text count toward the used range, and missing rows count as blank.
    """
    return sheet_audits.profile_sheets(read_table(spark, data_dir, "sheet_rows"))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct header layout with its frequency and missing columns.

    Use this to find company templates that need fixing. When `net_in_sixth` is false, the colour
    rule does not check the net amount cell for a mark.
    """
    outline = outline_sheets(read_table(spark, data_dir, "sheet_rows"))
    return sheet_audits.count_header_layouts(outline)


def sheet_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each section's rows by category.

    The unnamed, summary, marked and kept row counts sum to `body_rows`, confirming that the split
    does not silently drop rows.
    """
    return sheet_audits.count_rows_by_category(_load_sheet_split(spark, data_dir))


def colour_marked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines excluded from booking by the colour rule, with their fill colour.

    Yellow and green are intentional marks. Lines with colour 'other' are false positives that
    would be booked with `strict_colours` enabled.
    """
    return sheet_audits.find_marked_lines(_load_sheet_split(spark, data_dir))


def measure_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return counts and amounts that cannot be parsed as plain numbers.

    Values such as '1,000' or '两张' are excluded from totals until a clerk corrects them. Only
    lines to be booked are validated, and the result has one row per rejected cell.
    """
    results = ResultFolder.at(spark, output_dir)
    quarantine_measures(read_table(spark, data_dir, "sheet_rows"), results)
    return results.read("rejected_measures")


def overlooked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely invoice rows that were not extracted as invoice lines.

    Candidates have an amount and either a date or an invoice number. `reason` indicates whether the
    row is below the last section, has no name, or has a subtotal keyword in its name.
    """
    return sheet_audits.find_overlooked_invoices(_load_sheet_split(spark, data_dir))


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each entered subtotal against the sum of the rows above it.

    A difference suggests that rows were edited after the subtotal was entered. Marked and unnamed
    rows are included, as they would be in a spreadsheet formula.
    """
    return sheet_audits.reconcile_subtotals(_load_sheet_split(spark, data_dir))


def _load_sheet_split(spark: SparkSession, data_dir: str) -> SheetSplit:
    return SheetSplit(read_table(spark, data_dir, "sheet_rows"))
