"""Split raw worksheet rows into sections and invoice lines.

A monthly sheet stacks up to three tables, each starting with a marker row and a header row. The
split makes two passes: the first aggregates each sheet into an outline, and the second joins every
row to its section in that outline. Both passes group the rows into blocks, so that a very large
sheet is distributed across many tasks.

`sheet_key` and `SheetSplit.sheet` hold the names of the columns that identify a sheet.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.cells import (
    DEFAULT_COLOUR_RULE,
    ColourRule,
    cell_text,
    has_summary_keyword,
    header_index,
    parse_number,
)
from ledgermill.functions.money import TOTAL_AMOUNT_TYPE, sum_money_columns
from ledgermill.functions.text import empty_to_null, or_empty
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import (
    LINE_HEADINGS,
    MEASURE_COLUMNS,
    STATUS_OK,
    SALES_TYPES,
    SECTION_MARKERS,
    TOTALS_LABEL,
    UPLOADED_SHEET_KEY,
)

BLOCK_ROWS = 16_384
HEADER_SEARCH_ROWS = 5

NO_SECTIONS = "no_sections"
NO_HEADER = "no_header"
NO_SALES_SECTION = "no_sales_section"


def outline_sheets(
    rows: DataFrame, sheet_key: Sequence[str] = UPLOADED_SHEET_KEY
) -> DataFrame:
    """Return one row per sheet with its `sections`, `status` and the `blocks` containing its rows.

    A section starts at the first row whose first cell contains its marker. Sections have a fixed
    order, and each ends before the next one starts; the last ends before the first row that is
    missing, starts with an empty cell or is a subtotal. The status is NO_SECTIONS, NO_HEADER (a
    section has no header in its first rows), NO_SALES_SECTION (either sales section is missing)
    or STATUS_OK.

    The collected lists are bounded: they hold a few values per block, and `row_idx` allows at most
    2**17 blocks.
    """
    start_rows = [
        F.min(F.col("starts")[index]) for index in range(len(SECTION_MARKERS))
    ]
    stop_rows = F.array_except(
        F.flatten(F.collect_list("stops")), F.collect_list("resumes_at")
    )
    boundaries = (
        _aggregate_block_boundaries(rows, sheet_key)
        .groupBy(*sheet_key)
        .agg(
            F.collect_list("block").alias("blocks"),
            F.array(*start_rows).alias("starts"),
            stop_rows.alias("stops"),
            F.flatten(F.collect_list("headers")).alias("headers"),
        )
    )
    sections = F.array_compact(F.transform("starts", _build_section))
    outline = boundaries.select(*sheet_key, "blocks", sections.alias("sections"))
    return outline.withColumn("status", _sheet_status(F.col("sections")))


def list_sections(
    outline: DataFrame, sheet_key: Sequence[str] = UPLOADED_SHEET_KEY
) -> DataFrame:
    """Explode an outline into one row per section, including sections without a header."""
    sections = outline.select(*sheet_key, F.inline_outer("sections"))
    return sections.where(F.col("start_row").isNotNull())


def is_splittable() -> Column:
    """Check whether an outlined sheet has sections and all of them have a header."""
    return F.col("status").isin(STATUS_OK, NO_SALES_SECTION)


def is_header(texts: Column) -> Column:
    """Check whether a row contains the party name and invoice date headings."""
    name_heading = LINE_HEADINGS["party_name"]
    date_heading = LINE_HEADINGS["invoice_date"]
    return F.array_contains(texts, name_heading) & F.array_contains(texts, date_heading)


def is_named_line() -> Column:
    """Check whether a row below a header is an invoice line.

    An invoice line is within its section, has a party name and is not a subtotal.
    """
    name = F.col("party_name")
    return (
        (F.col("row_idx") <= F.col("end_row"))
        & name.isNotNull()
        & ~has_summary_keyword(name)
    )


def column_positions(headings: Column | str) -> Column:
    """Return a struct with the position of each invoice line column in `headings`."""
    positions = {
        name: header_index(headings, heading) for name, heading in LINE_HEADINGS.items()
    }
    return F.struct(*[position.alias(name) for name, position in positions.items()])


def extract_line_columns(rows: DataFrame) -> DataFrame:
    """Add the invoice line columns, extracted from each row's `texts` at its `positions`.

    A non-numeric measure becomes null, and its raw text is stored in `<measure>_reject`.
    """
    # Use named intermediate columns so that no cell is extracted or parsed twice.
    raw_columns = {
        f"{name}_text": _text_at(F.col(f"positions.{name}")) for name in LINE_HEADINGS
    }
    texts = {name: F.col(f"{name}_text") for name in LINE_HEADINGS}
    numbers = {name: parse_number(texts[name]) for name in MEASURE_COLUMNS}
    rejects = {
        f"{name}_reject": F.when(F.isnull(name), texts[name])
        for name in MEASURE_COLUMNS
    }
    return (
        rows.withColumns(raw_columns)
        .withColumns(texts | numbers)
        .withColumns(rejects)
        .drop(*raw_columns)
    )


def totals_row_texts() -> dict[str, Column]:
    """Return the text column values for a section's totals row."""
    blank_columns = {
        name: F.lit("") for name in ("invoice_date", "invoice_no", "remark")
    }
    return {"party_name": F.lit(TOTALS_LABEL), **blank_columns}


class SheetSplit:
    """The sections and invoice lines of the splittable sheets in an outline."""

    def __init__(
        self,
        rows: DataFrame,
        outline: DataFrame | None = None,
        sheet_key: Sequence[str] = UPLOADED_SHEET_KEY,
        colour_rule: ColourRule = DEFAULT_COLOUR_RULE,
    ):
        """Split all sheets in `rows`, or only those in `outline` if it is given."""
        self.rows = rows
        self.outline = (
            materialize(outline_sheets(rows, sheet_key)) if outline is None else outline
        )
        self.sheet = tuple(sheet_key)
        self.colour_rule = colour_rule

    def sections(self) -> DataFrame:
        """Return one row per section with its bounds and headings, including empty sections."""
        last_start = F.array_max("sections.start_row").alias("last_start")
        return (
            self.outline.where(is_splittable())
            .select(*self.sheet, "blocks", last_start, F.inline("sections"))
            .withColumn("is_last", F.col("start_row") == F.col("last_start"))
            .drop("last_start")
        )

    def rows_below_headers(self) -> DataFrame:
        """Parse every row below a header using that header's layout, up to the end of the sheet.

        Returns the columns from `extract_line_columns`, plus an `other_columns` map from each
        non-standard heading to its cell text.
        """
        other_columns = F.map_from_arrays(
            "other_headings", F.transform("others_at", _text_at)
        )
        return extract_line_columns(self._rows_with_layout()).select(
            *self.sheet,
            "row_idx",
            "invoice_type",
            *LINE_HEADINGS,
            *[f"{name}_reject" for name in MEASURE_COLUMNS],
            other_columns.alias("other_columns"),
            "fill",
            self.colour_rule.marks(F.col("fill")).alias("marked"),
            "end_row",
            "headings",
            "texts",
        )

    def lines(self) -> DataFrame:
        """Return all invoice lines, including colour-marked ones."""
        return self.rows_below_headers().where(is_named_line()).drop("end_row")

    def booked_lines(self, with_texts: bool = False) -> DataFrame:
        """Return the invoice lines to be booked, optionally with the raw cell `texts`."""
        lines = self.lines().where(~F.col("marked")).drop("fill", "marked", "headings")
        return lines if with_texts else lines.drop("texts")

    def detail_lines(self, with_texts: bool = False) -> DataFrame:
        """Return the booked lines as details table rows, with types widened to hold totals."""
        widened_measures = {
            name: F.col(name).cast(TOTAL_AMOUNT_TYPE) for name in MEASURE_COLUMNS
        }
        row_metadata = {
            "row_idx": F.col("row_idx").cast("bigint"),
            "is_total": F.lit(False),
        }
        return self.booked_lines(with_texts).withColumns(
            widened_measures | row_metadata
        )

    def totals_rows(self, lines: DataFrame) -> DataFrame:
        """Sum the four measures of `detail_lines` into a totals row just below each section."""
        section_key = [*self.sheet, "invoice_type"]
        section_ends = self.sections().select(
            *section_key, F.col("end_row").cast("bigint")
        )
        totals = (
            lines.unionByName(section_ends, allowMissingColumns=True)
            .groupBy(*section_key)
            .agg(
                (F.max("end_row") + 1).alias("row_idx"),
                *sum_money_columns(*MEASURE_COLUMNS),
            )
            .withColumns({"is_total": F.lit(True), **totals_row_texts()})
        )
        return lines.limit(0).unionByName(totals, allowMissingColumns=True)

    def _rows_with_layout(self) -> DataFrame:
        """Join each row below a header to its section and that section's column positions.

        This is the only shuffle of the rows, so cells are first pruned to their texts and one fill.
        """
        other_headings = F.array_except(
            "headings", F.lit(["", *LINE_HEADINGS.values()])
        )
        other_positions = F.transform(
            other_headings, lambda heading: header_index("headings", heading)
        )
        layouts = self.sections().select(
            *self.sheet,
            "blocks",
            "invoice_type",
            "header_row",
            "end_row",
            "is_last",
            "headings",
            other_headings.alias("other_headings"),
            other_positions.alias("others_at"),
            column_positions("headings").alias("positions"),
        )
        block_layouts = layouts.withColumn("block", F.explode("blocks")).drop("blocks")
        row = F.col("row_idx")
        projection = {
            "block": _block_index(),
            "texts": F.col("cells.v"),
            "fill": self.colour_rule.fill(),
        }
        return (
            self.rows.withColumns(projection)
            .select(*self.sheet, row, *projection)
            .join(block_layouts, [*self.sheet, "block"])
            .where(
                (row > F.col("header_row"))
                & (F.col("is_last") | (row <= F.col("end_row")))
            )
        )


def _text_at(position: Column) -> Column:
    return empty_to_null(F.get("texts", position))


def _block_index() -> Column:
    return F.floor(F.col("row_idx") / BLOCK_ROWS)


def _aggregate_block_boundaries(rows: DataFrame, sheet_key: Sequence[str]) -> DataFrame:
    """Aggregate each block of rows into its candidate section boundaries.

    `starts` holds the block's first row with each marker. `stops` (exclusive table ends) and
    `headers` keep only the first match after each start, plus the first in the block, which is
    needed for a section that started in an earlier block. A stop on the next block's first row is
    provisional: that block's `resumes_at` cancels it if the table continues.
    """
    row = F.col("row_idx").cast("bigint")
    first_cell = cell_text(0)
    texts = F.col("cells.v")
    is_table_row = first_cell.isNotNull() & ~has_summary_keyword(first_cell)
    indexed_texts = F.struct(row.alias("row"), texts.alias("texts"))
    marker_rows = {
        f"marker_{index}": F.when(first_cell.contains(marker), row)
        for index, marker in enumerate(SECTION_MARKERS.values())
    }
    blocks = (
        rows.withColumns(
            {
                "block": _block_index(),
                "table_row": F.when(is_table_row, row),
                "header": F.when(is_header(texts), indexed_texts),
                **marker_rows,
            }
        )
        .groupBy(*sheet_key, "block")
        .agg(
            F.array(*map(F.min, marker_rows)).alias("starts"),
            F.collect_list("table_row").alias("table_rows"),
            F.collect_list("header").alias("headers"),
        )
    )
    block_start = F.col("block") * BLOCK_ROWS
    start_rows = F.array_compact("starts")
    next_rows = F.transform(
        F.concat("table_rows", start_rows), lambda position: position + 1
    )
    search_starts = F.array_prepend(start_rows, block_start)
    return blocks.withColumn("stops", F.array_except(next_rows, "table_rows")).select(
        *sheet_key,
        "block",
        "starts",
        F.array_compact(F.transform(search_starts, _first_stop_after)).alias("stops"),
        F.array_compact(F.transform(search_starts, _first_header_from)).alias(
            "headers"
        ),
        F.when(F.array_contains("table_rows", block_start), block_start).alias(
            "resumes_at"
        ),
    )


def _first_stop_after(row: Column) -> Column:
    return F.array_min(F.filter("stops", lambda stop: stop > row))


def _first_header_from(row: Column) -> Column:
    return F.array_min(F.filter("headers", lambda header: header["row"] >= row))


def _build_section(start: Column, index: Column) -> Column:
    """Build the section struct for the marker at `index`, or null if the marker was not found."""
    later_starts = F.array_compact(F.slice("starts", index + 2, len(SECTION_MARKERS)))
    end = F.coalesce(F.get(later_starts, 0), _first_stop_after(start)) - 1
    next_header = _first_header_from(start)
    header = F.when(
        next_header["row"] <= F.least(end, start + HEADER_SEARCH_ROWS - 1), next_header
    )
    section = F.struct(
        F.get(F.lit(list(SECTION_MARKERS)), index).alias("invoice_type"),
        start.cast("int").alias("start_row"),
        end.cast("int").alias("end_row"),
        header["row"].cast("int").alias("header_row"),
        F.transform(header["texts"], or_empty).alias("headings"),
    )
    return F.when(start.isNotNull(), section)


def _sheet_status(sections: Column) -> Column:
    missing_sales = F.array_except(F.lit(list(SALES_TYPES)), sections["invoice_type"])
    return (
        F.when(F.size(sections) == 0, NO_SECTIONS)
        .when(
            F.exists(sections, lambda section: section["header_row"].isNull()),
            NO_HEADER,
        )
        .when(F.size(missing_sales) > 0, NO_SALES_SECTION)
        .otherwise(STATUS_OK)
    )
