"""Month-end close jobs for uploaded sheets and raw xlsx files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.cells import DEFAULT_COLOUR_RULE, ColourRule
from ledgermill.functions.money import null_to_zero
from ledgermill.functions.periods import month_of_sheet
from ledgermill.jobs.splitting import write_details
from ledgermill.operators.closing import CLOSING_METRICS, Closing, CustomerSource
from ledgermill.operators.joins import prefilter_by_keys
from ledgermill.operators.run_summary import summarize_runs
from ledgermill.operators.sheets import SheetSplit, outline_sheets
from ledgermill.operators.uploads import (
    DEFAULT_VOUCHER_NO,
    NO_SHEET,
    as_requests,
    validate_period,
    classify_uploads,
    prefilter_requested_rows,
    validate_uploads,
)
from ledgermill.sources.results import ResultFolder, Run
from ledgermill.sources.scratch import materialize
from ledgermill.sources.workbooks import (
    FILE_SHEET_KEY,
    read_workbook_rows_with_errors,
    unpack_workbooks,
    unreadable_files,
)
from ledgermill.vocabulary import COMPANY_MONTH_KEY, STATUS_OK

RUN_LEDGER = "run_ledger"


def screen_uploads(
    uploads: DataFrame, sheet_rows: DataFrame, results: ResultFolder
) -> None:
    """Split uploads into `accepted_uploads` and `refused_uploads` without parsing any sheet."""
    with results.publish() as run:
        validated = materialize(validate_uploads(uploads, sheet_rows))
        run.replace("accepted_uploads", validated.where(F.col("status") == STATUS_OK))
        run.replace("refused_uploads", validated.where(F.col("status") != STATUS_OK))


def close_uploads(
    uploads: DataFrame,
    sheet_rows: DataFrame,
    customers: DataFrame,
    results: ResultFolder,
    year: int | None = None,
    month: int | None = None,
    colour_rule: ColourRule = DEFAULT_COLOUR_RULE,
) -> None:
    """Close uploads not yet in the run ledger, optionally filtered by year or month.

    Output tables and run ledger entries are published together, so rerunning after an interruption
    processes the pending uploads without creating duplicates.
    """
    validate_period(year, month)
    requests = as_requests(uploads)
    if year is not None:
        requests = requests.where(F.col("acct_year") == year)
    if month is not None:
        requests = requests.where(F.col("req_month") == month)
    with results.publish() as run:
        close_pending_uploads(run, requests, sheet_rows, customers, colour_rule)


def close_pending_uploads(
    run: Run,
    uploads: DataFrame,
    sheet_rows: DataFrame,
    customers: CustomerSource,
    colour_rule: ColourRule = DEFAULT_COLOUR_RULE,
) -> None:
    """Within a run, close uploads not yet in the run ledger.

    Ledgers, vouchers and unmatched customers include the company and are partitioned by month.
    """
    classified, split = split_pending_uploads(
        uploads, sheet_rows, run.folder, colour_rule
    )
    lines = write_details(run, split, keep_earlier=True)
    closing = Closing(
        split, customers, lines, carried=[*COMPANY_MONTH_KEY, "uploaded_at"]
    )
    for name, table in closing.tables().items():
        if "acct_month" in table.columns:
            run.append(name, table.hint("rebalance", "acct_month"), ["acct_month"])
        else:
            run.append(name, table)
    record_runs(run, closing, classified, sheet_rows)


def split_pending_uploads(
    uploads: DataFrame,
    sheet_rows: DataFrame,
    results: ResultFolder,
    colour_rule: ColourRule = DEFAULT_COLOUR_RULE,
    state_table: str = RUN_LEDGER,
) -> tuple[DataFrame, SheetSplit]:
    """Return classified uploads not yet in `state_table`, and a `SheetSplit` of the valid ones."""
    if results.has(state_table):
        processed = prefilter_by_keys(results.read(state_table), uploads, ["upload_id"])
        uploads = materialize(uploads.join(processed, "upload_id", "left_anti"))
    rows = prefilter_requested_rows(uploads, sheet_rows)
    classified = materialize(classify_uploads(uploads, rows))
    return classified, SheetSplit(
        rows, classified.where(F.col("status") == STATUS_OK), colour_rule=colour_rule
    )


def record_runs(
    run: Run, closing: Closing, classified: DataFrame, sheet_rows: DataFrame
) -> None:
    """Append each classified upload's status and metrics to the run ledger."""
    summaries = summarize_runs(closing, classified, sheet_rows)
    run.append(RUN_LEDGER, summaries.withColumn("closed_at", F.current_timestamp()))


def load_workbooks(files: DataFrame, results: ResultFolder) -> None:
    """Parse workbooks directly into `sheet_rows` and list failures in `unreadable_files`.

    An unreadable file has a single row in `sheet_rows`, with a `problem` and no sheet or cells.
    """
    with results.publish() as run:
        run.replace("sheet_rows", read_workbook_rows_with_errors(files))
        run.replace(
            "unreadable_files", unreadable_files(files, run.written("sheet_rows"))
        )


def close_workbooks(
    files: DataFrame,
    customers: DataFrame,
    results: ResultFolder,
    month: int | None = None,
    voucher_no: int = DEFAULT_VOUCHER_NO,
    colour_rule: ColourRule = DEFAULT_COLOUR_RULE,
) -> None:
    """Close each workbook's month tabs, or only `month` if given, overwriting previous output."""
    with results.publish() as run:
        tabs, split = split_workbooks(files, month, voucher_no, colour_rule)
        write_closed_tabs(run, tabs, split, customers)


def split_workbooks(
    files: DataFrame,
    month: int | None = None,
    voucher_no: int = DEFAULT_VOUCHER_NO,
    colour_rule: ColourRule = DEFAULT_COLOUR_RULE,
) -> tuple[DataFrame, SheetSplit]:
    """Return the workbooks' month tabs with their status, and a `SheetSplit` of the valid ones.

    A file with no matching tabs gets a file-level status. Vouchers use the file's received date.
    """
    validate_period(None, month)
    workbooks = unpack_workbooks(files)
    tab_month = month_of_sheet(F.col("sheet_name"))
    rows = workbooks.rows.where(
        tab_month.isNotNull() if month is None else tab_month == month
    )
    file_status = F.when(F.col("reason").isNull(), NO_SHEET).otherwise("unreadable")
    tabs = materialize(
        files.drop("file_bytes")
        .join(workbooks.unreadable.select("file_id", "reason"), "file_id", "left")
        .join(outline_sheets(rows, FILE_SHEET_KEY), "file_id", "left")
        .withColumns(
            {
                "status": F.coalesce("status", file_status),
                "month": tab_month,
                "voucher_no": F.lit(voucher_no),
                "voucher_date": F.col("received_at").cast("date"),
            }
        )
    )
    return tabs, SheetSplit(
        rows, tabs.where(F.col("status") == STATUS_OK), FILE_SHEET_KEY, colour_rule
    )


def write_closed_tabs(
    run: Run,
    tabs: DataFrame,
    split: SheetSplit,
    customers: DataFrame,
    keep_earlier: bool = False,
) -> None:
    """Write the output tables for valid tabs, `quarantine` for failed tabs, and the run ledger."""
    write = run.append if keep_earlier else run.replace
    write("quarantine", get_failed_tabs(tabs))
    closing = Closing(split, customers, write_details(run, split, keep_earlier))
    write(RUN_LEDGER, closing.report(tabs))
    for name, table in closing.tables().items():
        write(name, table)


def read_closed_tabs(results: ResultFolder) -> DataFrame:
    """Read each tab's status and metrics from the run ledger. File-level rows have month 0."""
    month = null_to_zero("month").alias("sheet_month")
    return results.read(RUN_LEDGER).select("file_id", month, "status", *CLOSING_METRICS)


def get_failed_tabs(tabs: DataFrame) -> DataFrame:
    """Return the tabs and files that failed validation, with their status and reason."""
    return tabs.where(F.col("status") != STATUS_OK).select(
        "file_name", *FILE_SHEET_KEY, "status", "reason"
    )
