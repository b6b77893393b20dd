"""Aggregate invoice lines per party into receivables and payables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_invoice_line, is_sales_line, ledger
from ledgermill.functions.money import (
    sum_counts,
    sum_measures,
    sum_money_columns,
    format_money,
)
from ledgermill.operators.ordering import number_rows
from ledgermill.operators.sheets import totals_row_texts
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import (
    AMOUNT_COLUMNS,
    COMPANY_MONTH_KEY,
    LINE_HEADINGS,
    MEASURE_COLUMNS,
    PAYABLE,
    PURCHASE_INVOICE,
    RECEIVABLE,
    SALES_TYPES,
)

STORED_SECTION_KEY = (*COMPANY_MONTH_KEY, "invoice_type")


def party_totals(lines: DataFrame, book: Sequence[str]) -> DataFrame:
    """Sum the four measures, grouped by the `book` columns and exact party name."""
    return lines.groupBy(*book, "party_name").agg(*sum_measures())


def receivables(
    invoice_lines: DataFrame, book: Sequence[str] = COMPANY_MONTH_KEY
) -> DataFrame:
    """Sum stored special and ordinary sales per customer."""
    return party_totals(invoice_lines.where(is_sales_line()), book)


def payables(
    invoice_lines: DataFrame, book: Sequence[str] = COMPANY_MONTH_KEY
) -> DataFrame:
    """Sum stored purchases per supplier."""
    return party_totals(
        invoice_lines.where(
            is_invoice_line() & (F.col("invoice_type") == PURCHASE_INVOICE)
        ),
        book,
    )


def aggregate_ledgers(lines: DataFrame, book: Sequence[str]) -> DataFrame:
    """Aggregate receivables and payables into one table with `ledger` and `line_count` columns."""
    return lines.groupBy(*book, ledger(), "party_name").agg(
        F.count("*").alias("line_count"), *sum_measures()
    )


def rank_by_gross(
    totals: DataFrame, book: Sequence[str], sized_by: DataFrame | None = None
) -> DataFrame:
    """Add `gross_rank`, ranking each book's parties by descending gross total, then by name.

    If most books are small, pass the unaggregated lines as `sized_by`; see `ordering`.
    """
    return number_rows(
        totals, book, [-F.col("gross_total"), "party_name"], "gross_rank", sized_by
    )


def rank_monthly_totals(
    totals: DataFrame, book: Sequence[str] = COMPANY_MONTH_KEY
) -> DataFrame:
    """Materialize totals before `rank_by_gross`, so a large source is scanned and summed once."""
    materialized = materialize(totals)
    return rank_by_gross(materialized, book, sized_by=materialized)


def get_top_parties(totals: DataFrame, book: Sequence[str], top_n: int) -> DataFrame:
    """Return the first `top_n` parties of each book by `gross_rank`.

    Spark applies the limit before the shuffle, so no single task receives all of a large book.
    """
    rank_window = Window.partitionBy(*book).orderBy(F.desc("gross_total"), "party_name")
    ranked = totals.withColumn("gross_rank", F.row_number().over(rank_window))
    return ranked.where(F.col("gross_rank") <= top_n)


def missing_sections(invoice_lines: DataFrame) -> DataFrame:
    """List the sales sections with no rows per company-month; an empty string if both have rows."""
    missing = F.array_except(F.lit(list(SALES_TYPES)), F.collect_set("invoice_type"))
    return (
        invoice_lines.select(*STORED_SECTION_KEY)
        .distinct()
        .groupBy(*COMPANY_MONTH_KEY)
        .agg(F.array_join(missing, ", ").alias("missing_sections"))
    )


def compute_grand_totals(ledgers: DataFrame, books: DataFrame) -> DataFrame:
    """Compute party count, net and tax for both ledgers of each row in `books`, even if empty."""
    book_ledgers = books.withColumn("ledger", F.explode(F.lit([RECEIVABLE, PAYABLE])))
    return (
        ledgers.unionByName(book_ledgers, allowMissingColumns=True)
        .groupBy(*book_ledgers.columns)
        .agg(
            F.count("party_name").alias("party_count"),
            *sum_money_columns("net_amount", "tax_amount"),
        )
        .withColumns(
            {
                "net_text": format_money("net_amount"),
                "tax_text": format_money("tax_amount"),
            }
        )
    )


def summarize_sections(invoice_lines: DataFrame) -> DataFrame:
    """Compute counts and sums per stored section, excluding stale totals rows and unnamed rows."""
    masked_lines = invoice_lines.withColumns(
        {name: F.when(is_invoice_line(), F.col(name)) for name in MEASURE_COLUMNS}
    )
    return masked_lines.groupBy(*STORED_SECTION_KEY).agg(
        F.count_if(is_invoice_line()).alias("line_count"),
        F.count_if(~is_invoice_line()).alias("excluded_rows"),
        sum_counts("invoice_count").alias("invoice_count"),
        *sum_money_columns(*AMOUNT_COLUMNS),
    )


def build_section_details(invoice_lines: DataFrame) -> DataFrame:
    """Number each stored section's lines by `line_id` and append a recomputed totals row."""
    lines = invoice_lines.where(is_invoice_line()).select(
        *STORED_SECTION_KEY, "line_id", *LINE_HEADINGS
    )
    details = number_rows(
        lines, STORED_SECTION_KEY, ["line_id"], "row_no", sized_by=invoice_lines
    )
    totals = summarize_sections(invoice_lines).withColumns(
        {"row_no": F.col("line_count") + 1, **totals_row_texts()}
    )

    def select_output_columns(rows: DataFrame, is_total: bool) -> DataFrame:
        total_flag = F.lit(is_total).alias("is_total")
        return rows.select(*STORED_SECTION_KEY, "row_no", total_flag, *LINE_HEADINGS)

    return select_output_columns(details, False).unionByName(
        select_output_columns(totals, True)
    )
