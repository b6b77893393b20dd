"""Jobs that store each month's current invoice lines, receivables and payables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill.functions.lines import is_invoice_line
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ledgers import (
    aggregate_ledgers,
    compute_grand_totals,
    missing_sections,
    rank_monthly_totals,
    receivables,
)
from ledgermill.operators.matching import unmatched
from ledgermill.operators.ordering import number_rows
from ledgermill.operators.sheets import SheetSplit
from ledgermill.operators.uploads import (
    get_latest_per_period,
    classify_uploads,
    prefilter_requested_rows,
    upload_sort_key,
)
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.scratch import materialize
from ledgermill.sources.tables import CLOSED_MONTHS, INVOICE_LINES, SCHEMAS
from ledgermill.vocabulary import (
    COMPANY_MONTH_KEY,
    STATUS_OK,
    PAYABLE,
    RECEIVABLE,
    UPLOAD_PERIOD_KEY,
)

# A published line id packs the upload's serial number in the high bits and the row index in the low
# 31 bits. Serials start high enough to avoid collisions with line ids from other sources.
FIRST_SERIAL, ROW_BITS = 2**20, 31


def rebuild_ledgers(invoice_lines: DataFrame, results: ResultFolder) -> None:
    """Overwrite `receivables` and `payables` using company-months that have both sales sections.

    The others are listed in `incomplete_months`; `ledger_totals` holds the rebuilt grand totals.
    """
    with results.publish() as run:
        months = materialize(missing_sections(invoice_lines))
        is_complete = F.col("missing_sections") == ""
        complete_months = months.where(is_complete).select(*COMPANY_MONTH_KEY)
        run.replace("incomplete_months", months.where(~is_complete))
        totals = aggregate_ledgers(
            invoice_lines.where(is_invoice_line()), COMPANY_MONTH_KEY
        ).drop("line_count")
        complete_totals = lookup_join(
            totals, complete_months, COMPANY_MONTH_KEY, "left_semi"
        )
        ledgers = rank_monthly_totals(complete_totals, [*COMPANY_MONTH_KEY, "ledger"])
        run.replace("receivables", ledgers.where(F.col("ledger") == RECEIVABLE))
        run.replace("payables", ledgers.where(F.col("ledger") == PAYABLE))
        written_ledgers = run.written("receivables").unionByName(
            run.written("payables")
        )
        run.replace(
            "ledger_totals", compute_grand_totals(written_ledgers, complete_months)
        )


def export_unmatched(
    invoice_lines: DataFrame, customers: DataFrame, results: ResultFolder
) -> None:
    """Publish `unmatched_customers`, sorted by company-month and rank."""
    with results.publish() as run:
        unmatched_customers = unmatched(
            receivables(invoice_lines).drop("invoice_count"), customers
        )
        ranked = rank_monthly_totals(unmatched_customers)
        run.replace(
            "unmatched_customers", ranked.orderBy(*COMPANY_MONTH_KEY, "gross_rank")
        )


def apply_reuploads(
    uploads: DataFrame, sheet_rows: DataFrame, results: ResultFolder
) -> None:
    """Incrementally update `ledgers` from a batch of uploads.

    `current_uploads` tracks each period's source upload. A period is only overwritten by a newer
    valid upload, so the job is idempotent and batches may arrive out of order.
    """
    with results.publish() as run:
        rows = prefilter_requested_rows(uploads, sheet_rows)
        classified = classify_uploads(uploads, rows)
        newer_uploads = materialize(
            _get_newer_uploads(classified, results, "current_uploads")
        )
        periods = newer_uploads.select(*UPLOAD_PERIOD_KEY, "upload_id", "uploaded_at")
        totals = aggregate_ledgers(
            SheetSplit(rows, newer_uploads).booked_lines(), ["upload_id"]
        )
        run.update("current_uploads", periods, UPLOAD_PERIOD_KEY)
        ledgers = lookup_join(totals, periods, ["upload_id"])
        run.update("ledgers", ledgers, UPLOAD_PERIOD_KEY, touched=periods)


def publish_invoice_lines(
    uploads: DataFrame, sheet_rows: DataFrame, results: ResultFolder
) -> None:
    """Incrementally update `invoice_lines` by company-month from a batch of uploads.

    Uses the same rule as `apply_reuploads`, with `closed_months` as the state table. Uploads with
    no published lines go to `uploads_without_lines` as 'replaced', 'no_lines' or a failure status.
    """
    upload_key = ["upload_id"]
    with results.publish() as run:
        rows = prefilter_requested_rows(uploads, sheet_rows)
        classified = materialize(classify_uploads(uploads, rows))
        previous_state = (
            results.read(CLOSED_MONTHS) if results.has(CLOSED_MONTHS) else None
        )
        last_serial = (
            previous_state.agg(F.max("serial")).first()[0] if previous_state else None
        )
        newer_uploads = _get_newer_uploads(classified, results, CLOSED_MONTHS)
        serial = F.col("nth") + (last_serial or FIRST_SERIAL)
        newer_uploads = materialize(
            number_rows(newer_uploads, [], upload_key, "nth").withColumn(
                "serial", serial
            )
        )
        months = newer_uploads.select(
            *UPLOAD_PERIOD_KEY, "acct_month", "upload_id", "uploaded_at", "serial"
        )

        booked = lookup_join(
            SheetSplit(rows, newer_uploads).booked_lines(), months, upload_key
        )
        lines = _to_invoice_lines(booked).hint("rebalance", "acct_month")
        run.update(
            INVOICE_LINES,
            lines,
            COMPANY_MONTH_KEY,
            touched=months,
            partition_by=["acct_month"],
        )
        counts = (
            run.written(INVOICE_LINES)
            .groupBy(upload_key)
            .agg(F.count("*").alias("line_count"))
        )
        run.update(
            CLOSED_MONTHS,
            months.join(counts, upload_key, "left").fillna(0),
            UPLOAD_PERIOD_KEY,
        )

        state = run.written(CLOSED_MONTHS)
        state = get_latest_per_period(
            state.unionByName(previous_state) if previous_state else state
        )
        reason = (
            F.when(F.col("status") != STATUS_OK, F.col("status"))
            .when(F.col("line_count").isNull(), "replaced")
            .when(F.col("line_count") == 0, "no_lines")
        )
        outcomes = classified.join(
            state.select(*upload_key, "line_count"), upload_key, "left"
        )
        uploads_without_lines = outcomes.select(
            *upload_key, reason.alias("reason")
        ).dropna()
        run.update(
            "uploads_without_lines",
            uploads_without_lines,
            upload_key,
            touched=classified,
        )


def _get_newer_uploads(
    classified: DataFrame, results: ResultFolder, state_table: str
) -> DataFrame:
    """Return each period's latest valid upload, unless `state_table` has it or a newer one."""
    latest = get_latest_per_period(classified.where(F.col("status") == STATUS_OK))
    if not results.has(state_table):
        return latest
    state = results.read(state_table).select(
        *UPLOAD_PERIOD_KEY, upload_sort_key().alias("stored")
    )
    is_newer = F.col("stored").isNull() | (upload_sort_key() > F.col("stored"))
    return latest.join(state, list(UPLOAD_PERIOD_KEY), "left").where(is_newer)


def _to_invoice_lines(lines: DataFrame) -> DataFrame:
    """Cast booked lines to the `invoice_lines` schema, with `upload_id` and `row_idx` prepended."""
    line_id = F.shiftleft("serial", ROW_BITS) + F.col("row_idx")
    enriched = lines.withColumns(
        {"line_id": line_id, "loaded_at": F.col("uploaded_at")}
    )
    schema = StructType.fromDDL(SCHEMAS[INVOICE_LINES])
    columns = [F.col(field.name).try_cast(field.dataType) for field in schema]
    return enriched.select("upload_id", "row_idx", *columns)
