"""Streaming month-end close for uploads, workbooks and raw sheet rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.jobs.month_end import (
    RUN_LEDGER,
    close_pending_uploads,
    record_runs,
    split_pending_uploads,
    split_workbooks,
    write_closed_tabs,
)
from ledgermill.operators.archive_history import with_code_as_of
from ledgermill.operators.closing import Closing
from ledgermill.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    prefilter_by_values,
)
from ledgermill.operators.ledgers import aggregate_ledgers
from ledgermill.operators.sheets import SheetSplit, outline_sheets
from ledgermill.operators.uploads import get_latest_per_period
from ledgermill.sources.results import Run
from ledgermill.sources.scratch import materialize
from ledgermill.streaming.publishing import (
    Feed,
    StaticTableLoader,
    union_with_stored_rows,
)
from ledgermill.vocabulary import (
    MEASURE_COLUMNS,
    STATUS_OK,
    UPLOAD_PERIOD_KEY,
    UPLOADED_SHEET_KEY,
)

# Stored sheet rows are partitioned by upload id range, so each batch can prune unaffected ranges.
UPLOADS_PER_FOLDER = 10_000


def build_upload_close_feed(
    uploads: DataFrame,
    load_sheet_rows: StaticTableLoader,
    load_customers: StaticTableLoader,
) -> Feed:
    """Build a feed that closes uploads and keeps the tables of each period's latest valid upload.

    The run ledger records all uploads; `periods` holds each period's current upload and metrics.
    """
    is_ok = F.col("status") == STATUS_OK

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        sheet_rows = load_sheet_rows()
        upload_statuses, split = split_pending_uploads(
            batch_df.distinct(), sheet_rows, run.folder
        )
        closing = Closing(split, load_customers())
        record_runs(run, closing, upload_statuses, sheet_rows)
        closed_uploads = run.written(RUN_LEDGER).where(is_ok)
        candidates = union_with_stored_rows(
            run, RUN_LEDGER, closed_uploads, UPLOAD_PERIOD_KEY
        ).where(is_ok)
        run.update("periods", get_latest_per_period(candidates), UPLOAD_PERIOD_KEY)
        latest_uploads = materialize(
            run.written("periods")
            .join(closed_uploads, "upload_id", "left_semi")
            .select("upload_id", *UPLOAD_PERIOD_KEY)
        )
        for name, table in {"details": closing.details(), **closing.tables()}.items():
            latest_rows = lookup_join(table, latest_uploads, ["upload_id"], "inner")
            run.update(name, latest_rows, UPLOAD_PERIOD_KEY, touched=latest_uploads)

    return Feed("uploads", uploads, write_batch)


def build_point_in_time_close_feed(
    uploads: DataFrame,
    load_sheet_rows: StaticTableLoader,
    load_history: StaticTableLoader,
) -> Feed:
    """Build a feed that closes and retains every upload, using customer codes as of upload time."""

    def add_customer_codes(totals: DataFrame) -> DataFrame:
        return with_code_as_of(materialize(totals), "uploaded_at", load_history())

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        close_pending_uploads(
            run, batch_df.distinct(), load_sheet_rows(), add_customer_codes
        )

    return Feed("uploads", uploads, write_batch)


def build_workbook_close_feed(
    files: DataFrame | StaticTableLoader, load_customers: StaticTableLoader
) -> Feed:
    """Build a feed that closes each xlsx file's monthly sheets, adding to earlier results."""

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        write_closed_tabs(
            run, *split_workbooks(batch_df), load_customers(), keep_earlier=True
        )

    return Feed("workbooks", files, write_batch)


def build_sheet_ledgers_feed(sheet_rows: DataFrame) -> Feed:
    """Build a feed that updates each sheet's `ledgers` as its rows arrive in any order.

    A late marker or subtotal can shift every section boundary, so incremental aggregation is not
    possible. Instead, rows are stored and each affected sheet is re-split from all its rows so far.
    """

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        rows = batch_df.withColumn(
            "upload_range", F.floor(F.col("upload_id") / UPLOADS_PER_FOLDER)
        )
        run.append("sheet_rows", rows, ["upload_range"])
        if run.folder.has("sheet_rows"):
            batch_keys = materialize(
                rows.select("upload_range", *UPLOADED_SHEET_KEY).distinct()
            )
            stored = prefilter_by_values(
                run.folder.read("sheet_rows"), batch_keys, ["upload_range"]
            )
            stored = prefilter_by_keys(stored, batch_keys, batch_keys.columns)
            rows = rows.unionByName(
                lookup_join(stored, batch_keys, batch_keys.columns, "left_semi")
            )
        outline = materialize(outline_sheets(rows))
        lines = SheetSplit(
            rows, outline.where(F.col("status") == STATUS_OK)
        ).booked_lines()
        # Redelivered rows do not affect the outline, but must be deduplicated before aggregation.
        dedup_columns = [
            *UPLOADED_SHEET_KEY,
            "row_idx",
            "invoice_type",
            "party_name",
            *MEASURE_COLUMNS,
        ]
        ledgers = aggregate_ledgers(
            lines.select(*dedup_columns).distinct(), UPLOADED_SHEET_KEY
        )
        run.update("ledgers", ledgers, UPLOADED_SHEET_KEY, touched=outline)

    return Feed("sheet_rows", sheet_rows, write_batch)
