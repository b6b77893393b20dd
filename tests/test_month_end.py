"""Test the outputs and restart behaviour of the closing, splitting and voucher jobs."""

from collections import Counter
from pathlib import Path

import pytest
from ledgermill.plans import ledgers, sheets, vouchers
from ledgermill.sources.results import ResultFolder
from tests.books import (
    APRIL,
    HEADER,
    YELLOW,
    entry,
    make_month_grid,
    sheet,
    make_invoice_line,
    read_stored_rows,
    make_sheet_line,
    upload,
)
from tests.support import collect_sorted_rows

POSTING_COLUMNS = ("account_code", "customer_code", "debit", "credit")
SPECIAL_CHARS_REMARK = ' <a & "b">\r\n\x01_x000D_ '


@pytest.fixture
def april(books):
    """Add three uploads: 1 is valid, 2 requests a missing sheet, and 3 has no header."""
    marked_line = make_sheet_line("丙", 9, YELLOW)
    special_lines = [
        make_sheet_line("甲", remark=SPECIAL_CHARS_REMARK),
        make_sheet_line("乙", 300),
        marked_line,
    ]
    grid = make_month_grid(
        special_lines, [make_sheet_line("甲", 50) + ["一部"]], [["丁", "", "两张"]]
    )
    grid[7] = [*HEADER, "部门"]
    books.add("uploads", [upload(1, voucher_no=7), upload(2, req_month=5), upload(3)])
    books.add(
        "sheet_rows", sheet(1, grid) + sheet(2, grid) + sheet(3, [["本月开出专票"]])
    )
    return books.add("customer_archive", [entry(1, "007", "甲公司", "甲")])


def test_split_preserves_extra_columns_and_reports_failures(spark, april, results):
    sheets.invoice_split(spark, april.path, results.path)
    partition_paths = [
        f"{path}/section=ordinary" for path in results.locations("details")
    ]
    ordinary_lines = (
        spark.read.parquet(*partition_paths).where("upload_id = 1").orderBy("row_idx")
    )
    assert [
        (row.party_name, row.other_columns) for row in ordinary_lines.collect()
    ] == [
        ("甲", {"部门": "一部"}),
        ("合计", None),
    ]
    assert collect_sorted_rows(results.read("unsplittable_sheets")) == [
        (3, "4月", "no_header")
    ]
    assert results.read("rejected_measures").count() == 2


def test_previous_month_split_keeps_marked_lines_and_reports_totals(
    spark, april, results
):
    sheets.invoice_split_previous_month(spark, april.path, results.path)
    totals = collect_sorted_rows(
        results.read("section_totals"), "invoice_type", "line_count", "net_amount"
    )
    assert totals == [("专票", 3, 409), ("普票", 1, 50), ("进项", 1, 0)]
    skipped = collect_sorted_rows(results.read("skipped_uploads"))
    assert skipped == [(1, "3月", "no_sheet"), (3, "3月", "no_sheet")]


def test_ledger_rebuild_in_input_directory_preserves_invoice_lines(spark, books):
    books.add(
        "invoice_lines",
        [make_invoice_line(1, "甲"), make_invoice_line(2, "乙", company_id=2)],
    )
    assert ledgers.party_ledgers_rebuild(spark, books.path, books.path).count() == 0
    books.add("invoice_lines", [make_invoice_line(3, "合计", invoice_type="普票")])
    assert ledgers.party_ledgers_rebuild(spark, books.path, books.path).count() == 1
    results = ResultFolder(spark, books.path)
    assert collect_sorted_rows(results.read("incomplete_months")) == [
        (2, APRIL, "普票")
    ]
    totals = collect_sorted_rows(
        results.read("ledger_totals"), "ledger", "party_count", "tax_amount"
    )
    assert totals == [("payable", 0, 0), ("receivable", 1, 13)]
    assert len(read_stored_rows(books.path, "invoice_lines")) == 3


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="invoice_lines is missing"):
        ledgers.party_ledgers_rebuild(spark, tmp_path)


def test_voucher_plus_corrections_reconciles_with_latest_upload(spark, books):
    versions = [
        make_month_grid([make_sheet_line("甲"), make_sheet_line("乙", 200)]),
        make_month_grid([make_sheet_line("甲", 400)], [make_sheet_line("丙")]),
        make_month_grid(
            [make_sheet_line("丙"), make_sheet_line("甲", 400)],
            purchases=[make_sheet_line("丁")],
        ),
        make_month_grid([make_sheet_line("甲", 300), make_sheet_line("丙")]),
    ]
    for upload_id, grid in enumerate(versions, start=1):
        books.add("uploads", [upload(upload_id)]).add(
            "sheet_rows", sheet(upload_id, grid)
        )
    books.add(
        "customer_archive", [entry(n, f"0{n}", name) for n, name in enumerate("甲乙丙")]
    )

    def compute_balances(lines):
        totals = Counter()
        for *account, debit, credit in collect_sorted_rows(lines, *POSTING_COLUMNS):
            totals[tuple(account)] += (debit or 0) - (credit or 0)
        return totals

    monthly_vouchers = vouchers.month_end_vouchers(spark, books.path)
    corrections = vouchers.correction_vouchers(spark, books.path)
    assert set(collect_sorted_rows(corrections, "upload_id", "voucher_no")) == {
        (2, 9001),
        (4, 9002),
    }
    postings = monthly_vouchers.where("upload_id = 1").union(corrections)
    assert compute_balances(postings) == compute_balances(
        monthly_vouchers.where("upload_id = 4")
    )


def test_correction_gets_unused_voucher_number_and_omits_zero_lines(spark, books):
    tax_adjusted_line = ["乙", None, "3", None, "113", "110", "3"]
    original_grid = make_month_grid(
        [make_sheet_line("甲", 0), make_sheet_line("乙"), make_sheet_line("丙")]
    )
    books.add("uploads", [upload(1, voucher_no=9001), upload(2, voucher_no=9001)])
    books.add(
        "sheet_rows",
        sheet(1, original_grid) + sheet(2, make_month_grid([tax_adjusted_line])),
    )
    lines = vouchers.correction_vouchers(spark, books.path)
    assert collect_sorted_rows(
        lines, "voucher_no", "row_no", *POSTING_COLUMNS, "attachments"
    ) == [
        (9002, 1, "122", "", -113, None, -1),
        (9002, 2, "501", "", None, -90, 0),
        (9002, 3, "2210102", "", None, -23, 0),
    ]


def test_written_voucher_totals_match_balance_check(spark, odd_dir, results):
    vouchers.receivable_voucher(spark, odd_dir, results.path)
    balance = vouchers.voucher_balance(spark, odd_dir)
    assert collect_sorted_rows(results.read("voucher_totals")) == collect_sorted_rows(
        balance
    )
    template_rows = vouchers.voucher_import_rows(spark, odd_dir)
    assert collect_sorted_rows(results.read("vouchers")) == collect_sorted_rows(
        template_rows
    )
    (table_dir,) = results.locations("vouchers")
    assert Path(table_dir, "acct_month=2026-03-01").is_dir()
