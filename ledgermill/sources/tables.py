"""Input tables, each stored in the data directory as a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgermill.operators.joins import lookup_join
from ledgermill.sources.filesystem import SharedPath
from ledgermill.sources.results import ResultFolder
from ledgermill.vocabulary import COMPANY_MONTH_KEY

_AMOUNTS_SCHEMA = (
    "gross_total decimal(18,2), net_amount decimal(18,2), tax_amount decimal(18,2)"
)
_ENTRY_SCHEMA = "party_code string, full_name string, short_name string"
CELLS_TYPE = "array<struct<v: string, fill: string>>"

SCHEMAS = {
    "uploads": (
        "upload_id bigint, company_id bigint, file_name string, req_year int, req_month int, "
        "voucher_no int, size_bytes bigint, uploaded_at timestamp_ntz"
    ),
    "sheet_rows": f"upload_id bigint, sheet_name string, row_idx int, cells {CELLS_TYPE}",
    "workbook_files": (
        "file_id bigint, company_id bigint, file_name string, received_at timestamp_ntz, "
        "file_bytes binary"
    ),
    "invoice_lines": (
        "line_id bigint, company_id bigint, acct_month date, invoice_type string, "
        "party_name string, invoice_date string, invoice_count int, invoice_no string, "
        f"{_AMOUNTS_SCHEMA}, remark string, loaded_at timestamp_ntz"
    ),
    "receivable_rows": (
        "row_id bigint, company_id bigint, acct_month date, party_name string, "
        f"{_AMOUNTS_SCHEMA}, invoice_count int"
    ),
    "customer_archive": f"entry_id bigint, {_ENTRY_SCHEMA}, parent_name string",
    "supplier_archive": f"entry_id bigint, {_ENTRY_SCHEMA}",
    "import_files": (
        "import_id bigint, party_kind string, file_name string, received_at timestamp_ntz, "
        "file_bytes binary"
    ),
    "import_rows": (
        f"batch_id bigint, row_no int, party_kind string, {_ENTRY_SCHEMA}, parent_name string, "
        "received_at timestamp_ntz"
    ),
    "archive_edits": (
        f"edit_id bigint, party_kind string, edit_kind string, {_ENTRY_SCHEMA}, parent_name string, "
        "edited_at timestamp_ntz"
    ),
    "search_terms": "term_id bigint, party_kind string, term string",
    "match_reviews": (
        "review_id bigint, written_name string, party_code string, same_party int, "
        "reviewed_at timestamp_ntz"
    ),
}

INVOICE_LINES = "invoice_lines"
CLOSED_MONTHS = "closed_months"

MAX_FILES_PER_BATCH = 1000
# By default, a file stream ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Invoice lines published to `data_dir` by a month-end close replace the stored lines for the same
    company and month.
    """
    reader = spark.read.schema(SCHEMAS[name])
    results = ResultFolder(spark, data_dir)
    if name != INVOICE_LINES or not results.has(name):
        return reader.parquet(_require_table_path(spark, data_dir, name))
    published = results.read(name).drop("upload_id", "row_idx")
    if not SharedPath(spark, table_path(data_dir, name)).exists():
        return published
    stored = reader.parquet(table_path(data_dir, name))
    closed_months = results.read(CLOSED_MONTHS)
    return published.unionByName(
        lookup_join(stored, closed_months, COMPANY_MONTH_KEY, "left_anti")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a file backlog in bounded micro-batches."""
    return spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing files, followed by any new files added to its directory."""
    path = _require_table_path(spark, data_dir, name)
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so express the single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return create_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(
            f"the table {name} is missing: there is nothing at {path}"
        )
    return path
