"""Checks on stored invoice lines: arithmetic, invoice numbers, dates, tax rates and amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.invoice_numbers import (
    INVOICE_NUMBER_TYPE,
    expand_ranges,
    validate_ranges,
    parse_ranges,
)
from ledgermill.functions.lines import is_invoice_line, is_sale, is_sales_line
from ledgermill.functions.money import (
    cast_to_total,
    sum_money_columns,
    null_to_zero,
    tax_rate_percent,
)
from ledgermill.functions.periods import month_start, parse_invoice_date
from ledgermill.functions.text import or_empty
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ledgers import STORED_SECTION_KEY
from ledgermill.operators.ordering import OrderedGroups, number_rows
from ledgermill.sources.scratch import materialize

INVOICE_SERIES_KEY = ("company_id", "invoice_type")
OUTLIER_FACTOR = 10
MIN_LINES_FOR_MEDIAN = 8


def check_arithmetic(invoice_lines: DataFrame) -> DataFrame:
    """Return lines with a missing amount, or whose gross does not equal net plus tax."""
    gross = F.col("gross_total")
    net = F.col("net_amount")
    tax = F.col("tax_amount")
    difference = gross - net - tax
    problem = F.when(difference.isNull(), "missing_amount").when(
        difference != 0, "mismatch"
    )
    return invoice_lines.where(is_invoice_line() & problem.isNotNull()).select(
        "line_id",
        *STORED_SECTION_KEY,
        problem.alias("problem"),
        cast_to_total(
            null_to_zero(gross) - null_to_zero(net) - null_to_zero(tax)
        ).alias("difference"),
    )


def check_invoice_counts(invoice_lines: DataFrame) -> DataFrame:
    """Count each line's parsed invoice numbers and compare the result with its `invoice_count`."""
    lines = _with_invoice_number_ranges(invoice_lines.where(is_invoice_line()))
    number_count = F.array_size("numbers")
    status = (
        F.when(or_empty("invoice_no") == "", "missing")
        .when(number_count.isNull(), "unreadable")
        .when(number_count == F.col("invoice_count"), "ok")
        .otherwise("count_differs")
    )
    return lines.withColumn("numbers", expand_ranges(F.col("ranges"))).select(
        "line_id",
        status.alias("status"),
        number_count.cast("bigint").alias("number_count"),
        F.array_min("numbers").alias("lowest_no"),
        F.array_max("numbers").alias("highest_no"),
    )


def find_duplicate_invoice_numbers(invoice_lines: DataFrame) -> DataFrame:
    """Find invoice numbers used on multiple lines. Purchase numbers are scoped by `issuer`."""
    invoice_numbers = _with_invoice_number_ranges(
        invoice_lines.where(is_invoice_line())
    ).select(
        *INVOICE_SERIES_KEY,
        F.when(is_sale(), "").otherwise(F.col("party_name")).alias("issuer"),
        F.explode(expand_ranges(F.col("ranges"))).alias("invoice_number"),
        "line_id",
    )
    return (
        invoice_numbers.groupBy(*INVOICE_SERIES_KEY, "issuer", "invoice_number")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .where(F.col("line_count") > 1)
    )


def find_invoice_number_gaps(invoice_lines: DataFrame) -> DataFrame:
    """Find ranges of unused invoice numbers within each company's two sales series.

    Ranges are not expanded: a gap precedes any range that starts more than one past the running
    maximum of the earlier ranges' ends.
    """
    ranges = (
        _with_invoice_number_ranges(invoice_lines.where(is_sales_line()))
        .select(*INVOICE_SERIES_KEY, F.inline_outer("ranges"))
        .where(F.col("first").isNotNull())
        .groupBy(*INVOICE_SERIES_KEY, "first")
        .agg(F.max("last").alias("last"))
    )
    ordered_ranges = OrderedGroups.of(
        ranges, INVOICE_SERIES_KEY, ["first"], sized_by=invoice_lines
    )
    range_start = F.col("first")
    prev_max_end = F.col("reach")
    return (
        ordered_ranges.running_max("reach", F.col("last"), include_own=False)
        .rows.where(range_start > prev_max_end + 1)
        .select(
            *INVOICE_SERIES_KEY,
            (prev_max_end + 1).cast(INVOICE_NUMBER_TYPE).alias("gap_first"),
            (range_start - 1).cast(INVOICE_NUMBER_TYPE).alias("gap_last"),
            (range_start - prev_max_end - 1)
            .cast(INVOICE_NUMBER_TYPE)
            .alias("missing_count"),
        )
    )


def check_cutoff(invoice_lines: DataFrame) -> DataFrame:
    """Parse each line's invoice date and compare it with the line's accounting month."""
    dated_lines = invoice_lines.where(is_invoice_line()).withColumn(
        "parsed_date", parse_invoice_date(F.col("invoice_date"), F.year("acct_month"))
    )
    invoice_month = month_start(F.col("parsed_date"))
    status = (
        F.when(or_empty("invoice_date") == "", "missing")
        .when(invoice_month.isNull(), "unreadable")
        .when(invoice_month < F.col("acct_month"), "earlier")
        .when(invoice_month > F.col("acct_month"), "later")
        .otherwise("in_month")
    )
    return dated_lines.select("line_id", "parsed_date", status.alias("status"))


def aggregate_by_tax_rate(invoice_lines: DataFrame) -> DataFrame:
    """Aggregate line count, net and tax by section and implied tax rate (-1 if unknown)."""
    rate = tax_rate_percent(F.col("net_amount"), F.col("tax_amount"))
    return (
        invoice_lines.where(is_invoice_line())
        .groupBy(*STORED_SECTION_KEY, rate.alias("rate_percent"))
        .agg(
            F.count("*").alias("line_count"),
            *sum_money_columns("net_amount", "tax_amount"),
        )
    )


def find_amount_outliers(invoice_lines: DataFrame) -> DataFrame:
    """Find positive sales of at least 10 times, or at most 1/10 of, the customer's exact median."""
    customer_key = ["company_id", "party_name"]
    gross = F.col("gross_total")
    sales = invoice_lines.where(is_sales_line() & (gross > 0)).select(
        "line_id", *customer_key, gross
    )
    # Only groups with max >= min * OUTLIER_FACTOR can contain outliers, so skip sorting the rest.
    candidate_groups = (
        sales.groupBy(*customer_key)
        .agg(
            F.count("*").alias("group_lines"),
            (F.max(gross) >= F.min(gross) * OUTLIER_FACTOR).alias("is_wide"),
        )
        .where((F.col("group_lines") >= MIN_LINES_FOR_MEDIAN) & F.col("is_wide"))
    )
    lines = materialize(lookup_join(sales, candidate_groups, customer_key, "inner"))
    medians = (
        number_rows(lines, customer_key, [gross, "line_id"], "position", sized_by=lines)
        .where(F.col("position") == F.ceil(F.col("group_lines") / 2))
        .select(*customer_key, gross.alias("median_gross"))
    )
    median = F.col("median_gross")
    direction = F.when(gross >= median * OUTLIER_FACTOR, "high").when(
        gross * OUTLIER_FACTOR <= median, "low"
    )
    return (
        lookup_join(lines, medians, customer_key, "inner")
        .where(direction.isNotNull())
        .select(
            "line_id",
            *customer_key,
            gross,
            median,
            "group_lines",
            direction.alias("direction"),
        )
    )


def match_credit_notes(invoice_lines: DataFrame) -> DataFrame:
    """Match each credit note to the invoice it cancels, or to null if there is none.

    The match is the party's latest earlier invoice of the same type and amount that is not yet
    cancelled (LIFO). As in bracket matching, an invoice and its credit note are therefore adjacent
    among the lines at the same nesting `depth`.
    """
    gross = F.col("gross_total")
    order_by = ["acct_month", "line_id"]
    match_key = [*INVOICE_SERIES_KEY, "party_name", "amount"]
    lines = invoice_lines.where(is_invoice_line()).withColumn("amount", F.abs(gross))
    credit_note_keys = lines.where(gross < 0).select(*match_key).distinct()
    candidate_lines = materialize(
        lookup_join(lines, credit_note_keys, match_key, "left_semi").select(
            *match_key, *order_by, gross
        )
    )
    lines_with_depth = materialize(
        OrderedGroups.of(candidate_lines, match_key, order_by, sized_by=candidate_lines)
        .running_sum("open_invoices", F.signum(gross).cast("int"))
        .rows.withColumn("depth", F.col("open_invoices") + (gross < 0).cast("int"))
    )
    return (
        OrderedGroups.of(
            lines_with_depth, [*match_key, "depth"], order_by, sized_by=lines_with_depth
        )
        .running_max("invoice", F.when(gross > 0, F.struct(*order_by)))
        .rows.where(gross < 0)
        .select(
            "line_id",
            *STORED_SECTION_KEY,
            "party_name",
            gross,
            F.col("invoice.line_id").alias("invoice_line_id"),
            F.col("invoice.acct_month").alias("invoice_month"),
        )
    )


def _with_invoice_number_ranges(lines: DataFrame) -> DataFrame:
    """Add `ranges` parsed from `invoice_no`; null if any part of it is invalid."""
    parsed_lines = lines.withColumn("ranges", parse_ranges(F.col("invoice_no")))
    return parsed_lines.withColumn("ranges", validate_ranges(F.col("ranges")))
