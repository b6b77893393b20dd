"""Parse xlsx invoice workbooks into rows of cells in the same format as `sheet_rows`."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.sources.files import unpack_files
from ledgermill.sources.folders import read_folder
from ledgermill.sources.scratch import materialize
from ledgermill.sources.tables import CELLS_TYPE, read_table
from ledgermill.sources.xlsx import Workbook

FILE_SHEET_KEY = ("file_id", "sheet_name")


@dataclass(frozen=True)
class ParsedWorkbooks:
    """The `rows` of all readable workbooks, and the `unreadable` files with their `reason`."""

    rows: DataFrame
    unreadable: DataFrame


def open_workbook_files(
    spark: SparkSession, data_dir: str, files_dir: str | None
) -> DataFrame:
    """Read workbooks from `files_dir` if given, otherwise from the `workbook_files` table."""
    if files_dir:
        return read_folder(spark, files_dir, "file_id")
    return read_table(spark, data_dir, "workbook_files")


def read_workbook_rows_with_errors(files: DataFrame) -> DataFrame:
    """Parse every file as xlsx regardless of extension. Each action on the result parses again.

    An empty sheet yields one row with no cells. An unreadable file yields one row with no sheet
    name and the error in `problem`.
    """
    schema = f"sheet_name string, row_idx int, cells {CELLS_TYPE}"
    return unpack_files(files, ["file_id"], _iter_sheet_rows, schema)


def unreadable_files(files: DataFrame, parsed_rows: DataFrame) -> DataFrame:
    """Return the files that failed to parse, each with its `reason`.

    `parsed_rows` is the materialized output of `read_workbook_rows_with_errors`.
    """
    errors = parsed_rows.where("problem is not null").selectExpr(
        "file_id", "problem AS reason"
    )
    return files.select("file_id", "file_name").join(errors, "file_id")


def unpack_workbooks(files: DataFrame) -> ParsedWorkbooks:
    """Parse the files once and materialize the result in a scratch table."""
    parsed_rows = materialize(read_workbook_rows_with_errors(files))
    return ParsedWorkbooks(
        rows=parsed_rows.where("problem is null").drop("problem"),
        unreadable=unreadable_files(files, parsed_rows),
    )


def explode_cells(rows: DataFrame) -> DataFrame:
    """Return one row per cell that has a value or a fill."""
    return (
        rows.select(
            *FILE_SHEET_KEY, "row_idx", F.posexplode("cells").alias("col_idx", "cell")
        )
        .where(F.col("cell").isNotNull())
        .select(
            *FILE_SHEET_KEY,
            "row_idx",
            "col_idx",
            F.col("cell.v").alias("cell_text"),
            "cell.fill",
        )
    )


def _iter_sheet_rows(_file_name: str, content: bytes) -> Iterator[dict]:
    workbook = Workbook(content)
    for sheet_name in workbook.tabs:
        is_empty = True
        for row_idx, cells in workbook.rows(sheet_name):
            is_empty = False
            yield {"sheet_name": sheet_name, "row_idx": row_idx, "cells": cells}
        if is_empty:
            yield {"sheet_name": sheet_name, "row_idx": 0, "cells": []}
