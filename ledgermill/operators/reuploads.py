"""Detect ledger changes when a month is re-uploaded, explicitly or as part of a later workbook."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.money import cast_to_total, null_to_zero
from ledgermill.functions.periods import month_of_sheet
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ledgers import aggregate_ledgers
from ledgermill.operators.ordering import OrderedGroups
from ledgermill.operators.sheets import SheetSplit, outline_sheets
from ledgermill.operators.uploads import (
    get_valid_requests,
    classify_uploads,
    prefilter_requested_rows,
    upload_sort_key,
)
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import (
    AMOUNT_COLUMNS,
    STATUS_OK,
    UPLOAD_PERIOD_KEY,
    UPLOADED_SHEET_KEY,
)


def compare_reuploads(
    uploads: DataFrame, sheet_rows: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Return the ledger differences between consecutive valid uploads for the same period.

    `with_counts` also compares invoice counts and adds `count_change`, in whole invoices.
    """
    sheet_rows = prefilter_requested_rows(uploads, sheet_rows)
    valid_uploads = materialize(classify_uploads(uploads, sheet_rows)).where(
        F.col("status") == STATUS_OK
    )
    upload_history = valid_uploads.select(
        *UPLOAD_PERIOD_KEY, *UPLOADED_SHEET_KEY, "uploaded_at"
    )
    upload_pairs = materialize(
        OrderedGroups.of(
            upload_history,
            UPLOAD_PERIOD_KEY,
            ["uploaded_at", "upload_id"],
            sized_by=upload_history,
        )
        .running_max("previous", upload_sort_key(), include_own=False)
        .rows.where(F.col("previous").isNotNull())
        .select(
            *UPLOADED_SHEET_KEY, F.col("previous.upload_id").alias("previous_upload_id")
        )
    )
    return _compare_sheets(upload_pairs, sheet_rows, valid_uploads, with_counts).drop(
        "sheet_name"
    )


def find_restatements(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return ledger differences between each closed month and its latest copy in a later workbook.

    Workbooks include sheets for earlier months, and corrections to those are not booked unless that
    month is re-uploaded. A sheet later than the requested month is assigned to the previous year.
    """
    valid_sheets = materialize(outline_sheets(sheet_rows)).where(
        F.col("status") == STATUS_OK
    )
    requests = get_valid_requests(uploads).select(
        *UPLOAD_PERIOD_KEY, "upload_id", "uploaded_at"
    )
    sheet_month = month_of_sheet(F.col("sheet_name"))
    requested_month = F.col("req_month")
    upload_pairs = (
        valid_sheets.join(requests, "upload_id")
        .groupBy(
            "company_id",
            F.col("acct_year") - (sheet_month > requested_month).cast("int"),
            "sheet_name",
        )
        .agg(
            F.max(upload_sort_key()).alias("newest"),
            F.max(F.when(sheet_month == requested_month, upload_sort_key())).alias(
                "closed"
            ),
        )
        .where(F.col("newest") > F.col("closed"))
        .selectExpr(
            "newest.upload_id", "sheet_name", "closed.upload_id AS previous_upload_id"
        )
    )
    return _compare_sheets(materialize(upload_pairs), sheet_rows, valid_sheets)


def _compare_sheets(
    upload_pairs: DataFrame,
    sheet_rows: DataFrame,
    outline: DataFrame,
    with_counts: bool = False,
) -> DataFrame:
    """Diff party totals between each sheet and the sheet of the same name in `previous_upload_id`.

    Only the sheets referenced by `upload_pairs` are split.
    """
    pair_members = upload_pairs.withColumnRenamed("upload_id", "new_id").withColumn(
        "upload_id", F.explode(F.array("previous_upload_id", "new_id"))
    )
    split = SheetSplit(
        sheet_rows, outline.join(pair_members, list(UPLOADED_SHEET_KEY), "left_semi")
    )
    totals = lookup_join(
        aggregate_ledgers(split.booked_lines(), UPLOADED_SHEET_KEY),
        pair_members,
        UPLOADED_SHEET_KEY,
    )

    invoice_count = F.when(
        F.lit(with_counts), F.col("invoice_count").cast("bigint")
    ).alias("count")
    is_new = F.col("upload_id") == F.col("new_id")
    measures = F.struct(*AMOUNT_COLUMNS, invoice_count)
    comparison_key = ["sheet_name", "ledger", "party_name", "previous_upload_id"]
    paired_totals = totals.groupBy("new_id", *comparison_key).agg(
        F.max(F.when(~is_new, measures)).alias("old"),
        F.max(F.when(is_new, measures)).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    count_change = (null_to_zero(new["count"]) - null_to_zero(old["count"])).alias(
        "count_change"
    )
    return paired_totals.where(~old.eqNullSafe(new)).select(
        F.col("new_id").alias("upload_id"),
        *comparison_key,
        change_kind.alias("change_kind"),
        old["gross_total"].alias("old_gross"),
        new["gross_total"].alias("new_gross"),
        cast_to_total(
            null_to_zero(new["net_amount"]) - null_to_zero(old["net_amount"])
        ).alias("net_change"),
        cast_to_total(
            null_to_zero(new["tax_amount"]) - null_to_zero(old["tax_amount"])
        ).alias("tax_change"),
        *([count_change] if with_counts else []),
    )
