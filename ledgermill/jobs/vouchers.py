"""Jobs that publish `vouchers`: journal vouchers in the accounting software's import template."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_sale
from ledgermill.functions.money import cast_to_total, null_to_zero
from ledgermill.operators.closing import build_sheet_voucher_lines
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ledgers import party_totals, rank_by_gross
from ledgermill.operators.matching import with_code
from ledgermill.operators.ordering import number_rows
from ledgermill.operators.reuploads import compare_reuploads
from ledgermill.operators.sheets import SheetSplit
from ledgermill.operators.uploads import (
    DEFAULT_VOUCHER_NO,
    as_requests,
    classify_uploads,
    prefilter_requested_rows,
)
from ledgermill.operators.voucher_template import (
    CLOSING_STYLE,
    STANDALONE_STYLE,
    fill_template,
    read_template,
)
from ledgermill.operators.vouchers import (
    line_summary,
    build_debits_and_vouchers,
    post_receivable_lists,
    post_receivables,
    voucher_totals,
    with_voucher_header,
)
from ledgermill.sources.results import ResultFolder, Run
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import (
    AMOUNT_COLUMNS,
    COMPANY_MONTH_KEY,
    STATUS_OK,
    RECEIVABLE,
    UPLOAD_PERIOD_KEY,
    UPLOADED_SHEET_KEY,
)

# Well above user-entered voucher numbers, so later uploads do not renumber a correction.
CORRECTION_NUMBER_OFFSET = 9000


def book_uploads(
    uploads: DataFrame,
    sheet_rows: DataFrame,
    customers: DataFrame,
    results: ResultFolder,
) -> None:
    """Publish one voucher per valid upload and list the rest in `uploads_without_voucher`."""
    is_ok = F.col("status") == STATUS_OK
    with results.publish() as run:
        sheet_rows = prefilter_requested_rows(uploads, sheet_rows)
        classified = materialize(classify_uploads(uploads, sheet_rows))
        run.replace(
            "uploads_without_voucher",
            classified.where(~is_ok).select("upload_id", "status"),
        )
        split = SheetSplit(sheet_rows, classified.where(is_ok))
        totals = party_totals(split.booked_lines().where(is_sale()), UPLOADED_SHEET_KEY)
        ranked = rank_by_gross(
            with_code(totals, customers), UPLOADED_SHEET_KEY, sized_by=sheet_rows
        )
        _write_by_upload(
            run, build_sheet_voucher_lines(split.outline, materialize(ranked))
        )


def book_corrections(
    uploads: DataFrame,
    sheet_rows: DataFrame,
    customers: DataFrame,
    results: ResultFolder,
) -> None:
    """Publish one correction voucher per re-upload that changed its month's sales.

    Posted vouchers cannot be replaced, so a correction holds only the deltas. The original voucher
    plus its corrections reconciles to the latest upload. Reductions are negative amounts on their
    usual debit or credit side. The attachment count is the change in invoice count. Lines with no
    amount are dropped.
    """
    upload_key = ["upload_id"]
    with results.publish() as run:
        differences = compare_reuploads(uploads, sheet_rows, with_counts=True)
        deltas = materialize(
            differences.where(F.col("ledger") == RECEIVABLE).select(
                *upload_key,
                "party_name",
                cast_to_total(
                    null_to_zero("new_gross") - null_to_zero("old_gross")
                ).alias("gross_total"),
                F.col("net_change").alias("net_amount"),
                F.col("tax_change").alias("tax_amount"),
                F.col("count_change").alias("invoice_count"),
            )
        )
        ranked = rank_by_gross(
            with_code(deltas, customers), upload_key, sized_by=deltas
        )
        debits = materialize(ranked.withColumnRenamed("gross_rank", "row_no"))
        posted = post_receivables(debits, debits.select(upload_key).limit(0))
        posted = materialize(posted.dropna("all", subset=["debit", "credit"]))
        with_sort_key = posted.withColumnRenamed("row_no", "place")
        lines = number_rows(
            with_sort_key, upload_key, ["place"], "row_no", sized_by=posted
        )
        lines = lookup_join(
            lines, _build_correction_headers(uploads, posted), upload_key
        )
        _write_by_upload(run, lines.select("*", line_summary(F.col("month"))))


def book_stored_details(
    invoice_lines: DataFrame,
    customers: DataFrame,
    results: ResultFolder,
    voucher_no: int = DEFAULT_VOUCHER_NO,
    voucher_date: date | None = None,
) -> None:
    """Publish one voucher per company-month from stored details, largest customers first."""
    with results.publish() as run:
        debits, company_months = build_debits_and_vouchers(invoice_lines, customers)
        lines = post_receivables(debits, company_months)
        _write_by_month(
            run,
            debits,
            with_voucher_header(lines, voucher_no, voucher_date),
            CLOSING_STYLE,
        )


def book_receivable_lists(
    receivable_rows: DataFrame,
    customers: DataFrame,
    results: ResultFolder,
    voucher_no: int = DEFAULT_VOUCHER_NO,
    voucher_date: date | None = None,
) -> None:
    """Publish one voucher per submitted receivables list, with one debit per row in input order."""
    with results.publish() as run:
        with_codes = with_code(receivable_rows, customers)
        debits = materialize(
            number_rows(
                with_codes,
                COMPANY_MONTH_KEY,
                ["row_id"],
                "row_no",
                sized_by=receivable_rows,
            )
        )
        # Every list has at least one row, so the debits already cover every voucher.
        lines = post_receivable_lists(
            debits, debits.select(*COMPANY_MONTH_KEY).limit(0)
        )
        _write_by_month(
            run,
            debits,
            with_voucher_header(lines, voucher_no, voucher_date),
            STANDALONE_STYLE,
        )


def _build_correction_headers(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each correction's month, date and a voucher number no upload in its period uses."""
    requests = as_requests(uploads)
    base_voucher_no = F.greatest(
        F.max("voucher_no"), F.lit(CORRECTION_NUMBER_OFFSET)
    ).alias("highest")
    corrections = requests.join(lines.select("upload_id").distinct(), "upload_id")
    order_cols = ["uploaded_at", "upload_id"]
    numbered = number_rows(
        corrections, UPLOAD_PERIOD_KEY, order_cols, "nth", sized_by=requests
    )
    period_offsets = requests.groupBy(*UPLOAD_PERIOD_KEY).agg(base_voucher_no)
    return lookup_join(numbered, period_offsets, UPLOAD_PERIOD_KEY).selectExpr(
        "upload_id", "month", "voucher_date", "highest + nth AS voucher_no"
    )


def _write_by_upload(run: Run, lines: DataFrame) -> None:
    sorted_lines = lines.orderBy("upload_id", "row_no")
    run.replace("vouchers", fill_template(sorted_lines, ["upload_id"], CLOSING_STYLE))


def _write_by_month(
    run: Run, debits: DataFrame, lines: DataFrame, style: dict[str, str]
) -> None:
    """Write monthly vouchers with their `voucher_totals` and `unmatched_customers`."""
    unmatched = debits.where(F.col("customer_code").isNull()).select(
        *COMPANY_MONTH_KEY, "row_no", "party_name", *AMOUNT_COLUMNS
    )
    sorted_unmatched = unmatched.orderBy(
        *COMPANY_MONTH_KEY, F.desc("gross_total"), "row_no"
    )
    run.replace("unmatched_customers", sorted_unmatched)
    # Sort by month so each task writes to only a few output partitions.
    sorted_lines = lines.orderBy("acct_month", "company_id", "row_no")
    run.replace(
        "vouchers",
        fill_template(sorted_lines, COMPANY_MONTH_KEY, style),
        ["acct_month"],
    )
    run.replace(
        "voucher_totals", voucher_totals(read_template(run.written("vouchers")))
    )
