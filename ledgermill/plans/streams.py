"""File-source streaming queries. Rerunning with the same `output_dir` processes only new files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.text import or_empty
from ledgermill.jobs.archives import load_customer_history
from ledgermill.jobs.month_end import read_closed_tabs
from ledgermill.operators.archives import last_source
from ledgermill.operators.closing import CLOSING_METRICS
from ledgermill.operators.voucher_template import read_template
from ledgermill.sources.archives import (
    read_published_entries,
    read_archives,
    read_customers,
)
from ledgermill.sources.import_files import open_import_files
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import read_table, read_table_stream
from ledgermill.sources.workbooks import open_workbook_files
from ledgermill.streaming import archives, closing, invoice_lines
from ledgermill.vocabulary import (
    AMOUNT_COLUMNS,
    ARCHIVE_ENTRY_KEY,
    COMPANY_MONTH_KEY,
    CUSTOMER,
    NAME_FIELDS,
    UPLOAD_PERIOD_KEY,
    PartyKind,
)


def upload_stream_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Run the close on incoming uploads; return each period's latest valid upload and metrics.

    Uses the same logic as `month_end_close`, so an upload's sheet rows must arrive first. An
    upload overwrites its period's tables only if it is valid and the most recent.
    """
    feed = closing.build_upload_close_feed(
        read_table_stream(spark, data_dir, "uploads"),
        lambda: read_table(spark, data_dir, "sheet_rows"),
        lambda: read_customers(spark, archive_dir or data_dir),
    )
    periods = feed.run(ResultFolder.at(spark, output_dir), interval).read("periods")
    ok_uploads = F.col("upload_count").alias("ok_uploads")
    metric_columns = [name for name in CLOSING_METRICS if name != "line_count"]
    return periods.select(*UPLOAD_PERIOD_KEY, "upload_id", ok_uploads, *metric_columns)


def live_archive_close_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Run the close on incoming uploads with point-in-time lookups; return all voucher lines.

    Uses the same logic as `month_end_close`, with customer codes as of `uploaded_at`, even for
    late-arriving uploads. `archive_dir` is the output directory of `live_archive`, or a data
    directory containing the imports and edits. It is reloaded for every micro-batch.
    """
    feed = closing.build_point_in_time_close_feed(
        read_table_stream(spark, data_dir, "uploads"),
        lambda: read_table(spark, data_dir, "sheet_rows"),
        lambda: load_customer_history(spark, archive_dir or data_dir),
    )
    results = feed.run(ResultFolder.at(spark, output_dir), interval)
    join_keys = ["upload_id", "row_no"]
    debits = results.read("receivables").withColumnRenamed("gross_rank", "row_no")
    party_names = debits.select(*join_keys, "party_name")
    lines = read_template(results.read("vouchers")).join(party_names, join_keys, "left")
    party_name = or_empty("party_name").alias("party_name")
    return lines.select(
        *join_keys, "account_code", party_name, "customer_code", "debit", "credit"
    )


def workbook_stream_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Run the close on incoming xlsx workbooks; return each monthly sheet's status and metrics.

    Each file is processed once, using the same logic as `workbook_close`. Move files into the
    input directory only after they are fully written.
    """
    load_files = partial(open_workbook_files, spark, data_dir, files_dir)
    feed = closing.build_workbook_close_feed(
        (
            load_files
            if files_dir
            else read_table_stream(spark, data_dir, "workbook_files")
        ),
        lambda: read_customers(spark, archive_dir or data_dir),
    )
    return read_closed_tabs(feed.run(ResultFolder.at(spark, output_dir), interval))


def sheet_stream_ledgers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate a stream of raw sheet rows into ledgers and return the ledgers.

    A sheet's rows may span batches and arrive out of order. Its ledgers are recomputed whenever
    new rows arrive, and deleted if the sheet can no longer be split into sections.
    """
    feed = closing.build_sheet_ledgers_feed(
        read_table_stream(spark, data_dir, "sheet_rows")
    )
    results = feed.run(ResultFolder.at(spark, output_dir), interval)
    return results.read("ledgers").drop("invoice_count")


def archive_import_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming import rows into the archives and return the active entries.

    Uses the same rules as `archive_bulk_upsert`. Conflicts are resolved by the received
    timestamp, not by arrival order in the stream.
    """
    import_rows = read_table_stream(spark, data_dir, "import_rows")
    feed = archives.build_import_rows_feed(import_rows, read_archives(spark, data_dir))
    entries = read_published_entries(
        feed.run(ResultFolder.at(spark, output_dir), interval)
    )
    return entries.select(
        *ARCHIVE_ENTRY_KEY, *NAME_FIELDS, last_source("last_batch_id")
    )


def import_file_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_dir: str | None = None,
    party_kind: PartyKind = CUSTOMER,
) -> DataFrame:
    """Upsert incoming CSV and xlsx files into the archives and return the active entries.

    Applies the rules of `customer_file_import` to both archives. `party_kind` specifies whether
    `files_dir` contains customer or supplier files.
    """
    load_files = partial(open_import_files, spark, data_dir, files_dir, party_kind)
    source = (
        load_files if files_dir else read_table_stream(spark, data_dir, "import_files")
    )
    feed = archives.build_import_files_feed(source, read_archives(spark, data_dir))
    entries = read_published_entries(
        feed.run(ResultFolder.at(spark, output_dir), interval)
    )
    return entries.select(
        *ARCHIVE_ENTRY_KEY, *NAME_FIELDS, last_source("last_import_id")
    )


def archive_edit_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply incoming upserts and deletes to the archives and return the active entries.

    The final state matches `archive_apply_edits`. An out-of-order upsert does not restore an
    entry removed by a newer delete.
    """
    edits = read_table_stream(spark, data_dir, "archive_edits")
    feed = archives.build_edits_feed(edits, read_archives(spark, data_dir))
    entries = read_published_entries(
        feed.run(ResultFolder.at(spark, output_dir), interval)
    )
    return entries.select(*ARCHIVE_ENTRY_KEY, *NAME_FIELDS, last_source("last_edit_id"))


def receivables_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate sales lines, including late data, and return monthly receivables.

    Produces the totals of `receivables_by_customer`, enriched with customer codes. Each
    micro-batch rewrites only the affected rows.
    """
    lines = read_table_stream(spark, data_dir, "invoice_lines")
    load_customers = partial(read_customers, spark, archive_dir or data_dir)
    feed = invoice_lines.build_receivables_feed(lines, load_customers)
    receivables = feed.run(ResultFolder.at(spark, output_dir), interval).read(
        "receivables"
    )
    return receivables.select(
        *COMPANY_MONTH_KEY,
        "party_name",
        "customer_code",
        *AMOUNT_COLUMNS,
        "invoice_count",
        "last_loaded_at"
    )


def unmatched_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per company and unmatched customer name; return all alerts so far.

    This lets a clerk add the customer before the month-end close. Each alert references an invoice
    line that triggered it.
    """
    lines = read_table_stream(spark, data_dir, "invoice_lines")
    load_customers = partial(read_customers, spark, archive_dir or data_dir)
    feed = invoice_lines.build_unmatched_alerts_feed(lines, load_customers)
    return feed.run(ResultFolder.at(spark, output_dir), interval).read("alerts")


def double_entry_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect incoming invoice lines that duplicate an earlier line; return all duplicates so far.

    Duplicates match on company, invoice type, party, invoice number and gross total, across all
    months. Lines whose invoice number contains no digits are skipped.
    """
    feed = invoice_lines.build_duplicate_entries_feed(
        read_table_stream(spark, data_dir, "invoice_lines")
    )
    duplicates = feed.run(ResultFolder.at(spark, output_dir), interval).read(
        "double_entries"
    )
    return duplicates.select("line_id", "original_line_id", "company_id", "gross_total")


def daily_intake_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count ingested and overdue invoice lines by load date and return the daily metrics.

    Month M is closed during M+1, so its lines are overdue if loaded in M+2 or later.
    """
    feed = invoice_lines.build_daily_intake_feed(
        read_table_stream(spark, data_dir, "invoice_lines")
    )
    return feed.run(ResultFolder.at(spark, output_dir), interval).read("daily_intake")
