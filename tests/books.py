"""Builders for small test datasets. All names and amounts in the tests are synthetic."""

import os
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgermill.sources.tables import CELLS_TYPE, SCHEMAS, table_path

HEADER = ["单位名称", "日期", "发票张数", "发票号", "单票合计", "金额", "税额", "备注"]
YELLOW = "FFFFFF00"
GREEN = "FF92D050"
RED = "FFFF0000"
ORANGE = "FFFFC000"
APRIL = date(2026, 4, 1)


def _parse_arrow_schema(ddl):
    ddl = ddl.replace(CELLS_TYPE, "struct(v text, fill text)[]").replace("_ntz", "")
    with duckdb.connect() as conn:
        return conn.sql(f"CREATE TABLE t ({ddl}); FROM t").to_arrow_table().schema


ARROW_SCHEMAS = {name: _parse_arrow_schema(ddl) for name, ddl in SCHEMAS.items()}


class LedgerDataset:
    """A test data directory with one Parquet directory per table, each initially without rows."""

    def __init__(self, path):
        self.path = str(path)
        self._file_numbers = count()
        for name in SCHEMAS:
            Path(table_path(path, name)).mkdir(parents=True)
            self.add(name, [])

    def add(self, name, rows, written_at=None):
        """Append `rows` to a table as a new Parquet file. Missing columns default to null."""
        file_path = f"{table_path(self.path, name)}/{next(self._file_numbers)}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[name]), file_path)
        if written_at:
            os.utime(file_path, (written_at.timestamp(),) * 2)
        return self


def read_stored_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def upload(upload_id, **values):
    return {
        "upload_id": upload_id,
        "company_id": 1,
        "file_name": "4月发票.xlsx",
        "req_year": 2026,
        "req_month": 4,
        "uploaded_at": datetime(2026, 5, 1, 9, upload_id % 60),
    } | values


def make_sheet_line(name, net=100, fill=None, remark=None):
    """Build a sheet line in the standard column order, taxed at 13%."""
    tax = Decimal(net) * 13 / 100
    return [
        name,
        "2026-04-02",
        "1",
        "00000001",
        str(net + tax),
        (str(net), fill),
        str(tax),
        remark,
    ]


def make_month_grid(special=(), ordinary=(), purchases=None):
    """Build a well-formed monthly sheet. Pass None to omit a section."""
    sections = {
        "本月开出专票": special,
        "本月开出普票": ordinary,
        "本月收到进项": purchases,
    }
    grid = []
    for marker, lines in sections.items():
        if lines is not None:
            grid += [[marker], HEADER, *lines, ["小计"]]
    return grid


def sheet(upload_id, grid, name="4月", first_row=0):
    """Build `sheet_rows` records. Cells are text or (text, fill) pairs; None rows are skipped."""
    return [
        {
            "upload_id": upload_id,
            "sheet_name": name,
            "row_idx": index,
            "cells": [*map(_normalize_cell, row)],
        }
        for index, row in enumerate(grid, start=first_row)
        if row is not None
    ]


def make_invoice_line(line_id, party_name, net=100, **values):
    tax = round(Decimal(net) * 13 / 100, 2)
    return {
        "line_id": line_id,
        "company_id": 1,
        "acct_month": APRIL,
        "invoice_type": "专票",
        "party_name": party_name,
        "invoice_count": 1,
        "gross_total": net + tax,
        "net_amount": Decimal(net),
        "tax_amount": tax,
        "loaded_at": datetime(2026, 5, 1),
    } | values


def entry(entry_id, party_code, full_name, short_name=None, parent_name=None):
    return {
        "entry_id": entry_id,
        "party_code": party_code,
        "full_name": full_name,
        "short_name": short_name,
        "parent_name": parent_name,
    }


def edit(edit_id, edit_kind, party_code, full_name=None):
    return {
        "edit_id": edit_id,
        "party_kind": "customer",
        "edit_kind": edit_kind,
        "party_code": party_code,
        "full_name": full_name,
        "edited_at": datetime(2026, 1, edit_id),
    }


def make_import_row(batch_id, row_no, party_code, full_name, received_at):
    return {
        "batch_id": batch_id,
        "row_no": row_no,
        "party_kind": "customer",
        "party_code": party_code,
        "full_name": full_name,
        "received_at": received_at,
    }


def make_review_row(
    review_id, written_name, party_code, same_party, reviewed_at=datetime(2026, 1, 1)
):
    return {
        "review_id": review_id,
        "written_name": written_name,
        "party_code": party_code,
        "same_party": same_party,
        "reviewed_at": reviewed_at,
    }


def make_file_row(file_id, file_name, content, party_kind="customer", day=1):
    """Build a row for `workbook_files` or `import_files`."""
    return {
        "file_id": file_id,
        "import_id": file_id,
        "company_id": 1,
        "party_kind": party_kind,
        "file_name": file_name,
        "received_at": datetime(2026, 5, day),
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }


def _normalize_cell(cell):
    return (cell, None) if isinstance(cell, str) else cell
