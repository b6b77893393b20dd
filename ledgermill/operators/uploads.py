"""Validate and report on uploads, each of which requests a month-end close from a workbook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.periods import (
    month_in_file_name,
    month_label,
    month_sequence,
    previous_month,
)
from ledgermill.functions.text import or_empty
from ledgermill.operators.joins import prefilter_by_keys
from ledgermill.operators.ordering import number_rows
from ledgermill.operators.sheets import outline_sheets
from ledgermill.vocabulary import (
    COMPANY_MONTH_KEY,
    STATUS_OK,
    UPLOAD_PERIOD_KEY,
    UPLOADED_SHEET_KEY,
)

DEFAULT_YEAR = 2026
DEFAULT_VOUCHER_NO = 1
FIRST_YEAR, LAST_YEAR = 2000, 2100
MAX_UPLOAD_BYTES = 100 * 1024 * 1024

NO_SHEET = "no_sheet"


def validate_period(year: int | None, month: int | None) -> None:
    """Raise ValueError if the year or month is outside the valid range for an upload."""
    if month is not None and not 1 <= month <= 12:
        raise ValueError(f"the month must be 1 to 12, not {month}")
    if year is not None and not FIRST_YEAR <= year <= LAST_YEAR:
        raise ValueError(f"the year must be {FIRST_YEAR} to {LAST_YEAR}, not {year}")


def as_requests(uploads: DataFrame) -> DataFrame:
    """Fill in each upload's defaults and add its voucher date and requested sheet name."""
    return uploads.withColumns(
        {
            "acct_year": F.coalesce("req_year", F.lit(DEFAULT_YEAR)),
            "voucher_no": F.coalesce("voucher_no", F.lit(DEFAULT_VOUCHER_NO)),
            "voucher_date": F.col("uploaded_at").cast("date"),
            "month": F.col("req_month"),
            "sheet_name": month_label(F.col("req_month")),
        }
    )


def get_valid_requests(uploads: DataFrame) -> DataFrame:
    """Return the requests with a valid file and period, regardless of workbook contents."""
    return as_requests(uploads).where(_rejection_reason().isNull())


def list_available_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Collect each upload's sheet names into a sorted `sheets` array."""
    sheet_names = F.sort_array(F.collect_set("sheet_name"))
    return sheet_rows.groupBy("upload_id").agg(sheet_names.alias("sheets"))


def prefilter_requested_rows(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Cheaply prefilter rows to the requested sheets. Rows from other sheets may remain."""
    return prefilter_by_keys(sheet_rows, as_requests(uploads), UPLOADED_SHEET_KEY)


def validate_uploads(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return each request with its `status` and available sheets, without parsing any sheet."""
    ok_if_sheet_exists = F.when(
        F.array_contains("sheets", F.col("sheet_name")), STATUS_OK
    )
    return (
        as_requests(uploads)
        .join(list_available_sheets(sheet_rows), "upload_id", "left")
        .withColumns(
            {
                "status": F.coalesce(
                    _rejection_reason(), ok_if_sheet_exists, F.lit(NO_SHEET)
                ),
                "available_sheets": F.concat_ws(", ", "sheets"),
            }
        )
        .drop("sheets")
    )


def classify_uploads(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return each request with its sheet outline and `status` (OK if the month can be closed)."""
    return (
        as_requests(uploads)
        .join(outline_sheets(sheet_rows), list(UPLOADED_SHEET_KEY), "left")
        .withColumn(
            "status", F.coalesce(_rejection_reason(), "status", F.lit(NO_SHEET))
        )
        .withColumn(
            "acct_month", F.when(_rejection_reason().isNull(), _period_start_date())
        )
    )


def outline_previous_months(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Outline the sheet for `sheet_month`, the month before each upload's requested month."""
    previous_sheets = (
        uploads.where(_has_valid_month())
        .select("upload_id", previous_month(F.col("req_month")).alias("sheet_month"))
        .withColumn("sheet_name", month_label(F.col("sheet_month")))
    )
    outline = outline_sheets(
        prefilter_by_keys(sheet_rows, previous_sheets, UPLOADED_SHEET_KEY)
    )
    return previous_sheets.join(outline, list(UPLOADED_SHEET_KEY), "left").fillna(
        {"status": NO_SHEET}
    )


def upload_sort_key() -> Column:
    """Return a sort key that orders uploads from oldest to newest."""
    return F.struct("uploaded_at", "upload_id")


def get_latest_per_period(requests: DataFrame) -> DataFrame:
    """Return the latest request for each period, with the period's `upload_count`."""
    value_columns = [name for name in requests.columns if name not in UPLOAD_PERIOD_KEY]
    return (
        requests.groupBy(*UPLOAD_PERIOD_KEY)
        .agg(
            F.max_by(F.struct(*value_columns), upload_sort_key()).alias("latest"),
            F.count("*").alias("upload_count"),
        )
        .select(*UPLOAD_PERIOD_KEY, "latest.*", "upload_count")
    )


def list_upload_history(uploads: DataFrame) -> DataFrame:
    """Return all uploads numbered newest first, with a human-readable timestamp and size."""
    age = F.expr("timestamp_ntz '1970-01-01 00:00:00' - uploaded_at")
    history = uploads.select("upload_id", "file_name", "uploaded_at", "size_bytes")
    numbered = number_rows(
        history, [], [age, F.bitwise_not("upload_id")], "history_row"
    )
    size_kb = F.bround(F.col("size_bytes").cast("decimal(30,10)") / 1024, 1)
    return numbered.select(
        "upload_id",
        "history_row",
        "file_name",
        F.substring_index(F.col("uploaded_at").cast("string"), ".", 1).alias(
            "uploaded_text"
        ),
        size_kb.cast("decimal(18,1)").alias("size_kb"),
        month_in_file_name(F.col("file_name")).alias("name_month"),
    )


def find_missing_months(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return months in each company's requested range where no upload had the requested sheet."""
    sheets = (
        sheet_rows.select(*UPLOADED_SHEET_KEY)
        .distinct()
        .withColumn("delivered", F.lit(True))
    )
    requested_months = (
        as_requests(uploads)
        .where(_has_valid_month() & _has_valid_year())
        .withColumn("acct_month", _period_start_date())
        .select(*COMPANY_MONTH_KEY, *UPLOADED_SHEET_KEY)
    )
    expected_months = requested_months.groupBy("company_id").agg(
        F.explode(month_sequence("acct_month")).alias("acct_month")
    )
    return (
        requested_months.join(sheets, list(UPLOADED_SHEET_KEY), "left")
        .unionByName(expected_months, allowMissingColumns=True)
        .groupBy(*COMPANY_MONTH_KEY)
        .agg(
            F.count("upload_id").alias("upload_count"),
            F.count("delivered").alias("deliveries"),
        )
        .where(F.col("deliveries") == 0)
        .drop("deliveries")
    )


def _period_start_date() -> Column:
    return F.make_date("acct_year", "req_month", F.lit(1))


def _has_valid_month() -> Column:
    return F.col("req_month").isNotNull() & F.col("req_month").between(1, 12)


def _has_valid_year() -> Column:
    return F.col("acct_year").between(FIRST_YEAR, LAST_YEAR)


def _rejection_reason() -> Column:
    """Return the rejection reason based on request metadata alone, or null if it is valid."""
    return (
        F.when(or_empty("file_name") == "", "no_file")
        .when(F.col("size_bytes") > MAX_UPLOAD_BYTES, "too_large")
        .when(~_has_valid_month(), "bad_month")
        .when(~_has_valid_year(), "bad_year")
    )
