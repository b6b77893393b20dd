"""Parse CSV and xlsx archive import files into records, mapping columns by header."""

import csv
import io
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.cells import header_index
from ledgermill.functions.text import empty_to_null, or_empty, map_lookup
from ledgermill.operators.archives import FILE, clean_records
from ledgermill.sources.files import unpack_files
from ledgermill.sources.folders import read_folder
from ledgermill.sources.scratch import materialize
from ledgermill.sources.tables import read_table
from ledgermill.sources.xlsx import Workbook
from ledgermill.vocabulary import (
    ARCHIVE_HEADINGS,
    NAME_FIELDS,
    STATUS_OK,
    REQUIRED_FIELDS,
)

IMPORT_FILE_KEY = ("import_id", "party_kind")
RECORD_FIELDS = ("party_code", *NAME_FIELDS)


@dataclass(frozen=True)
class ParsedImports:
    """Parse result: all `files` with their status, and the cleaned `records` from valid files."""

    files: DataFrame
    records: DataFrame


def open_import_files(
    spark: SparkSession, data_dir: str, files_dir: str | None, kind: str
) -> DataFrame:
    """Read the files in `files_dir` as party `kind`, or the `import_files` table if it is unset."""
    if kind not in ARCHIVE_HEADINGS:
        raise ValueError(
            f"the kind must be one of {list(ARCHIVE_HEADINGS)}, not {kind}"
        )
    if files_dir:
        return read_folder(spark, files_dir, "import_id").withColumn(
            "party_kind", F.lit(kind)
        )
    return read_table(spark, data_dir, "import_files")


def parse_import_files(files: DataFrame) -> ParsedImports:
    """Parse and validate import files.

    Files that are unreadable or missing the code or name header yield no records. Records whose
    archive fields are all empty are treated as blank lines and dropped.
    """
    metadata_columns = [*IMPORT_FILE_KEY, "received_at"]
    record_schema = "position bigint, headings array<string>, texts array<string>"
    missing_headers = [
        F.when(_field_position(field) < 0, _field_heading(field))
        for field in REQUIRED_FIELDS
    ]
    parsed_rows = materialize(
        unpack_files(files, metadata_columns, _parse_records, record_schema).select(
            *metadata_columns,
            "position",
            "problem",
            empty_to_null(F.concat_ws(", ", *missing_headers)).alias("missing_columns"),
            *[
                F.get("texts", _field_position(field)).alias(field)
                for field in RECORD_FIELDS
            ],
        )
    )
    status = (
        F.when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("missing_columns").isNotNull(), "missing_columns")
        .otherwise(STATUS_OK)
    )
    file_statuses = parsed_rows.where("position = 0 or problem is not null").select(
        *metadata_columns, status.alias("status"), "missing_columns", "problem"
    )
    valid_rows = parsed_rows.where((F.col("position") > 0) & (status == STATUS_OK))
    valid_rows = valid_rows.drop("problem", "missing_columns")
    records = clean_records(valid_rows, FILE, "import_id", "position")
    return ParsedImports(
        file_statuses, records.where(F.concat(*map(or_empty, RECORD_FIELDS)) != "")
    )


def _field_heading(field: str) -> Column:
    header_by_kind = {
        kind: headers[field]
        for kind, headers in ARCHIVE_HEADINGS.items()
        if field in headers
    }
    return map_lookup("party_kind", header_by_kind)


def _field_position(field: str) -> Column:
    return header_index("headings", _field_heading(field))


def _parse_records(file_name: str, content: bytes) -> Iterator[dict]:
    """Yield the header row at position 0, then each data record along with the headers."""
    records = (
        _parse_csv_records(content)
        if file_name.endswith(".csv")
        else _parse_first_sheet_records(content)
    )
    headers = next(records, [])
    yield {"position": 0, "headings": headers}
    for position, values in enumerate(records, start=1):
        yield {"position": position, "headings": headers, "texts": values}


def _parse_csv_records(content: bytes) -> Iterator[list[str]]:
    text = content.decode("utf-8-sig")
    if not text.strip("\r\n"):
        raise ValueError("the file is empty")
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    return filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))


def _parse_first_sheet_records(content: bytes) -> Iterator[list[str | None]]:
    workbook = Workbook(content)
    rows = workbook.rows(list(workbook.tabs)[0])
    return filter(any, ([cell and cell[0] for cell in cells] for _, cells in rows))
