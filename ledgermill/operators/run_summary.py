"""Per-upload diagnostics for the run ledger: failed stage, line counts and available sheets."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.money import null_to_zero
from ledgermill.operators.closing import Closing
from ledgermill.operators.joins import build_key_prefilter, prefilter_by_keys
from ledgermill.operators.sheets import (
    NO_HEADER,
    NO_SALES_SECTION,
    NO_SECTIONS,
    SheetSplit,
    is_splittable,
)
from ledgermill.operators.uploads import NO_SHEET, list_available_sheets
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import STATUS_OK, SECTION_NAMES, UPLOADED_SHEET_KEY

SECTION_COUNT_COLUMNS = tuple(
    f"{name}_{outcome}"
    for name in SECTION_NAMES.values()
    for outcome in ("kept", "marked")
)


def summarize_runs(
    closing: Closing, classified_uploads: DataFrame, sheet_rows: DataFrame
) -> DataFrame:
    """Build the closing report for the uploads, with SECTION_COUNT_COLUMNS and failure details.

    A section's counts are null unless the sheet could be split and contains that section.
    `available_sheets` is populated only when the requested sheet is missing.
    """
    status, split = F.col("status"), closing.split
    # Kept lines of valid uploads are already stored, so only the few excluded rows need splitting.
    excluded_rows = _extract_excluded_rows(
        classified_uploads, sheet_rows, split.colour_rule.is_marked()
    )
    line_dfs = [
        closing.lines.withColumn("fate", F.lit("kept")),
        _get_excluded_lines(classified_uploads, excluded_rows),
    ]
    outcome_dfs = [df.select("upload_id", "invoice_type", "fate") for df in line_dfs]
    count_aggs, summary_columns = [], {}
    for section, name in SECTION_NAMES.items():
        has_section = is_splittable() & F.array_contains(
            "sections.invoice_type", section
        )
        for outcome in ("kept", "marked"):
            is_counted = (F.col("invoice_type") == section) & (F.col("fate") == outcome)
            count_aggs.append(F.count_if(is_counted).alias(f"{name}_{outcome}"))
            summary_columns[f"{name}_{outcome}"] = F.when(
                has_section, null_to_zero(f"{name}_{outcome}")
            )

    summary_columns["available_sheets"] = F.when(
        status == NO_SHEET, F.concat_ws(", ", "sheets")
    )
    summary_columns["failed_stage"] = (
        F.when(status.isin(NO_SECTIONS, NO_HEADER), "split")
        .when(status == NO_SALES_SECTION, "ledgers")
        .when(status != STATUS_OK, "validation")
    )
    counts = reduce(DataFrame.union, outcome_dfs).groupBy("upload_id").agg(*count_aggs)
    available_sheets = list_available_sheets(excluded_rows.where("lacks_sheet"))
    enriched_uploads = classified_uploads.join(counts, "upload_id", "left").join(
        available_sheets, "upload_id", "left"
    )
    return closing.report(enriched_uploads.withColumns(summary_columns).drop("sheets"))


def _extract_excluded_rows(
    classified_uploads: DataFrame, sheet_rows: DataFrame, is_marked: Column
) -> DataFrame:
    """Materialize, in a single scan, the rows the summary needs in addition to the stored lines.

    Marked rows and rows of sheets without a sales section retain their cells and are tagged with
    the outcome (`fate`) they are counted under. Rows flagged only by `lacks_sheet` are used just to
    list the upload's available sheets.
    """
    status = F.col("status")
    is_unbooked = build_key_prefilter(
        classified_uploads.where(status == NO_SALES_SECTION), UPLOADED_SHEET_KEY
    )
    is_sheet_missing = build_key_prefilter(
        classified_uploads.where(status == NO_SHEET), ["upload_id"]
    )
    outcome = F.when(is_marked, "marked").when(is_unbooked, "kept")
    is_counted = F.col("fate").isNotNull()
    return materialize(
        prefilter_by_keys(sheet_rows, classified_uploads, ["upload_id"])
        .withColumns({"fate": outcome, "lacks_sheet": is_sheet_missing})
        .where(is_counted | F.col("lacks_sheet"))
        .withColumn("cells", F.when(is_counted, F.col("cells")))
    )


def _get_excluded_lines(
    classified_uploads: DataFrame, excluded_rows: DataFrame
) -> DataFrame:
    """Return marked lines from all split sheets and kept lines from those with no sales section."""
    is_unbooked = F.col("status") == NO_SALES_SECTION
    outcomes = F.when(is_unbooked, F.lit(["kept", "marked"])).otherwise(
        F.lit(["marked"])
    )
    outline = classified_uploads.withColumn("fate", F.explode(outcomes))
    return SheetSplit(excluded_rows, outline, [*UPLOADED_SHEET_KEY, "fate"]).lines()
