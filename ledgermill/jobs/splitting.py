"""Jobs that only split sheets into invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.cells import DEFAULT_COLOUR_RULE, ColourRule
from ledgermill.functions.money import sum_money_columns
from ledgermill.functions.periods import month_of_sheet
from ledgermill.functions.text import map_lookup
from ledgermill.operators.sheet_audits import rejected_measures
from ledgermill.operators.sheets import SheetSplit, is_splittable
from ledgermill.operators.uploads import outline_previous_months
from ledgermill.sources.results import ResultFolder, Run
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import LINE_HEADINGS, SECTION_NAMES, UPLOADED_SHEET_KEY


def split_sheets(
    sheet_rows: DataFrame,
    results: ResultFolder,
    colour_rule: ColourRule = DEFAULT_COLOUR_RULE,
) -> None:
    """Split all sheets and publish `details`, `rejected_measures` and `unsplittable_sheets`."""
    with results.publish() as run:
        split = SheetSplit(sheet_rows, colour_rule=colour_rule)
        run.replace("unsplittable_sheets", _get_unsplittable_sheets(split))
        run.replace("rejected_measures", rejected_measures(write_details(run, split)))


def write_details(run: Run, split: SheetSplit, keep_earlier: bool = False) -> DataFrame:
    """Write `details` partitioned by section and return the written detail lines.

    Ordered by `row_idx`, each section of a sheet ends with its totals row. Totals are aggregated
    from the written lines, so the largest table is parsed once, written once and never sorted.
    """
    write = run.append if keep_earlier else run.replace
    write("details", _with_section(split.detail_lines()), ["section"])
    lines = run.written("details")
    run.append("details", _with_section(split.totals_rows(lines)), ["section"])
    return lines


def split_previous_months(
    uploads: DataFrame, sheet_rows: DataFrame, results: ResultFolder
) -> None:
    """Publish `lines` for each upload's previous month, including colour-marked lines.

    Also publishes `section_totals` and `skipped_uploads` with their status. Line IDs are derived
    from row position, so they are deterministic across runs and task retries.
    """
    section_key = [*UPLOADED_SHEET_KEY, "invoice_type"]
    with results.publish() as run:
        split = SheetSplit(
            sheet_rows, materialize(outline_previous_months(uploads, sheet_rows))
        )
        run.replace("skipped_uploads", _get_unsplittable_sheets(split))
        sheet_month = month_of_sheet(F.col("sheet_name"))
        lines = split.lines().select(
            *UPLOADED_SHEET_KEY,
            "row_idx",
            F.concat_ws(":", "upload_id", sheet_month, "row_idx").alias("line_uid"),
            *LINE_HEADINGS,
            "invoice_type",
            sheet_month.alias("sheet_month"),
        )
        run.replace("lines", _with_section(lines), ["section"])
        totals = (
            run.written("lines")
            .unionByName(
                split.sections().select(*section_key), allowMissingColumns=True
            )
            .groupBy(*section_key)
            .agg(
                F.count("line_uid").alias("line_count"),
                *sum_money_columns("net_amount", "tax_amount"),
            )
        )
        run.replace("section_totals", totals)


def quarantine_measures(sheet_rows: DataFrame, results: ResultFolder) -> None:
    """Publish only `rejected_measures`, for manual correction."""
    with results.publish() as run:
        run.replace(
            "rejected_measures",
            rejected_measures(SheetSplit(sheet_rows).booked_lines()),
        )


def _with_section(lines: DataFrame) -> DataFrame:
    return lines.withColumn("section", map_lookup("invoice_type", SECTION_NAMES))


def _get_unsplittable_sheets(split: SheetSplit) -> DataFrame:
    return split.outline.where(~is_splittable()).select(*split.sheet, "status")
