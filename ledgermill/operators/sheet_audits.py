"""Data quality checks on raw sheets: profiling, and rows the split excludes or cannot parse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.cells import (
    DEFAULT_COLOUR_RULE,
    has_summary_keyword,
    last_non_empty_position,
)
from ledgermill.functions.money import (
    TOTAL_AMOUNT_TYPE,
    sum_counts,
    sum_money,
    null_to_zero,
)
from ledgermill.operators.ordering import OrderedGroups
from ledgermill.operators.sheets import SheetSplit, list_sections
from ledgermill.vocabulary import (
    LINE_HEADINGS,
    MARK_COLOURS,
    MEASURE_COLUMNS,
    UPLOADED_SHEET_KEY,
)

LAYOUT_SEPARATOR = "|"
OPTIONAL_COLUMNS = (
    "invoice_count",
    "invoice_no",
    "gross_total",
    "net_amount",
    "tax_amount",
    "remark",
)


def profile_sheets(
    rows: DataFrame, sheet_key: Sequence[str] = UPLOADED_SHEET_KEY
) -> DataFrame:
    """Count each sheet's rows, columns, blank or missing rows, and cells with a value or a fill."""

    def count_non_empty(array_column: str) -> Column:
        return F.array_size(F.filter(array_column, lambda value: value != ""))

    row_stats = rows.select(
        *sheet_key,
        F.col("row_idx").cast("bigint"),
        last_non_empty_position(F.col("cells.v")).alias("width"),
        count_non_empty("cells.v").alias("used"),
        count_non_empty("cells.fill").alias("filled"),
    )
    is_used = F.col("used") > 0
    row_count = null_to_zero(F.max(F.when(is_used, F.col("row_idx") + 1)))
    return row_stats.groupBy(*sheet_key).agg(
        row_count.alias("row_count"),
        null_to_zero(F.max("width")).alias("column_count"),
        (row_count - F.count_if(is_used)).alias("blank_rows"),
        sum_counts("used").alias("used_cells"),
        sum_counts("filled").alias("filled_cells"),
    )


def count_header_layouts(outline: DataFrame) -> DataFrame:
    """Count each header layout per invoice type and list its missing standard columns."""
    headings = F.col("headings")
    layout = F.array_join(
        F.slice(headings, 1, last_non_empty_position(headings)), LAYOUT_SEPARATOR
    )
    layout_counts = (
        list_sections(outline)
        .where(F.col("header_row").isNotNull())
        .groupBy("invoice_type", layout.alias("layout"))
        .agg(
            F.count("*").alias("section_count"),
            F.count_distinct("upload_id").alias("upload_count"),
        )
    )
    present_headings = F.split("layout", f"[{LAYOUT_SEPARATOR}]")
    missing_headings = F.array_except(
        F.lit([LINE_HEADINGS[name] for name in OPTIONAL_COLUMNS]), present_headings
    )
    colour_rule_heading = F.get(present_headings, DEFAULT_COLOUR_RULE.position)
    return layout_counts.withColumns(
        {
            "missing_headings": F.array_join(missing_headings, LAYOUT_SEPARATOR),
            "net_in_sixth": colour_rule_heading.eqNullSafe(LINE_HEADINGS["net_amount"]),
        }
    )


def count_rows_by_category(split: SheetSplit) -> DataFrame:
    """Count the unnamed, subtotal, colour-marked and kept row positions in each section."""
    section_key = [*split.sheet, "invoice_type"]
    category = (
        F.when(has_summary_keyword(F.col("party_name")), "summary")
        .when(F.col("marked"), "marked")
        .otherwise("kept")
    )
    named_rows = (
        split.rows_below_headers()
        .where((F.col("row_idx") <= F.col("end_row")) & F.col("party_name").isNotNull())
        .select(*section_key, category.alias("fate"))
    )
    body_row_count = (F.col("end_row") - F.col("header_row")).cast("bigint")
    section_sizes = split.sections().select(*section_key, body_row_count.alias("body"))
    return (
        named_rows.unionByName(section_sizes, allowMissingColumns=True)
        .groupBy(*section_key)
        .agg(
            F.max("body").alias("body_rows"),
            (F.max("body") - F.count("fate")).alias("unnamed_rows"),
            *[
                F.count_if(F.col("fate") == name).alias(f"{name}_rows")
                for name in ("summary", "marked", "kept")
            ],
        )
    )


def find_marked_lines(split: SheetSplit) -> DataFrame:
    """Return the lines excluded from booking because of their fill colour.

    A strict RGB rule would not exclude the lines whose colour is 'other'.
    """
    fill = F.upper("fill")
    named_colours = [
        F.when(fill.endswith(rgb), name) for name, rgb in MARK_COLOURS.items()
    ]
    return (
        split.lines()
        .where("marked")
        .select(
            *split.sheet,
            "row_idx",
            "invoice_type",
            "party_name",
            "invoice_no",
            "gross_total",
            fill.alias("fill"),
            F.coalesce(*named_colours, F.lit("other")).alias("colour"),
        )
    )


def rejected_measures(
    lines: DataFrame, sheet_key: Sequence[str] = UPLOADED_SHEET_KEY
) -> DataFrame:
    """Return one row per count or amount cell that could not be parsed as a number."""
    reject_columns = [F.col(f"{name}_reject").alias(name) for name in MEASURE_COLUMNS]
    id_columns = [*sheet_key, "row_idx", "invoice_type", "party_name"]
    return (
        lines.select(*id_columns, *reject_columns)
        .where(F.coalesce(*MEASURE_COLUMNS).isNotNull())
        .unpivot(id_columns, list(MEASURE_COLUMNS), "measure_name", "cell_text")
        .where(F.col("cell_text").isNotNull())
        .select(
            *sheet_key,
            "row_idx",
            "measure_name",
            "invoice_type",
            "party_name",
            "cell_text",
        )
    )


def find_overlooked_invoices(split: SheetSplit) -> DataFrame:
    """Return excluded rows that have an amount and an invoice date or number, with the reason."""
    exclusion_reason = (
        F.when(F.col("row_idx") > F.col("end_row"), "after_end")
        .when(F.col("party_name").isNull(), "unnamed")
        .when(has_summary_keyword(F.col("party_name")), "keyword")
    )
    return (
        split.rows_below_headers()
        .where(
            exclusion_reason.isNotNull()
            & F.col("gross_total").isNotNull()
            & _has_date_or_number()
        )
        .select(
            *split.sheet,
            "row_idx",
            "invoice_type",
            exclusion_reason.alias("reason"),
            "party_name",
            "invoice_no",
            "gross_total",
        )
    )


def reconcile_subtotals(split: SheetSplit) -> DataFrame:
    """Compare each stated subtotal with the sum of the rows since the previous subtotal or header.

    The row just below the last section is included, as it is usually that section's subtotal.
    """
    section_key = [*split.sheet, "invoice_type"]
    subtotal_condition = (
        has_summary_keyword(F.col("party_name")) & ~_has_date_or_number()
    )
    rows = (
        split.rows_below_headers()
        .where(F.col("row_idx") - 1 <= F.col("end_row"))
        .select(
            *section_key,
            "row_idx",
            "gross_total",
            subtotal_condition.alias("is_subtotal"),
        )
    )
    is_subtotal = F.col("is_subtotal")
    gross = F.col("gross_total")
    with_subtotal_row = OrderedGroups.of(
        rows, section_key, ["row_idx"], sized_by=split.rows
    ).following_min("subtotal_row", F.when(is_subtotal, F.col("row_idx")))
    stated = F.max(F.when(is_subtotal, gross))
    computed = sum_money(F.when(~is_subtotal, gross))
    return (
        with_subtotal_row.rows.where(F.col("subtotal_row").isNotNull())
        .groupBy(*split.sheet, F.col("subtotal_row").alias("row_idx"), "invoice_type")
        .agg(
            stated.alias("stated_gross"),
            computed.alias("computed_gross"),
            (stated - computed).cast(TOTAL_AMOUNT_TYPE).alias("difference"),
            stated.eqNullSafe(computed).alias("agrees"),
        )
    )


def _has_date_or_number() -> Column:
    return F.col("invoice_date").isNotNull() | F.col("invoice_no").isNotNull()
