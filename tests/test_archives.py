"""Test importing, editing and exporting the customer and supplier archives."""

import csv
from itertools import product
from pathlib import Path

import pytest

from ledgermill.plans import archives, archives_sql, desk, streams, vouchers
from ledgermill.sources.archives import read_archives, read_customers
from tests.books import (
    LedgerDataset,
    edit,
    entry,
    make_file_row,
    make_invoice_line,
    read_stored_rows,
)
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stopped_before_publishing,
)
from tests.xlsx_files import grid_to_xml, build_workbook

FIELDS = ["party_code", "full_name", "short_name", "parent_name"]

# Synthetic files, some intentionally corrupt.
SUPPLIER_GRID = [
    ["备注", "供应商名称", "供应商编号"],
    None,
    ["x", " 丁厂", "0042"],
    ["", "无号"],
    ["x"],
]
FILES = [
    make_file_row(
        1,
        "later.csv",
        "\N{BYTE ORDER MARK}客户名称,客户编号,客户简称,客户名称\r\n\r\n"
        '"甲,""新""\n公司",\xa0001\t,NA,ignored\r\n'
        "丙\\,9,null\r\n"
        " ,10\r\n"
        ",,\r\n"
        "丙二,9\r\n",
        day=2,
    ),
    make_file_row(
        2, "earlier.csv", "客户编号,客户名称,总公司全称\n001,旧名,旧集团\nz,己,\n1,戊,"
    ),
    make_file_row(
        3,
        "s.CSV",
        build_workbook({"甲": grid_to_xml(SUPPLIER_GRID), "乙": ""}),
        "supplier",
    ),
    make_file_row(4, "wrong kind.csv", "供应商编号,供应商名称\n5,庚\n"),
    make_file_row(5, "padded heading.csv", "客户编号,客户名称 \n5,庚\n"),
    make_file_row(6, "headings only.csv", "客户编号,客户名称\n"),
    make_file_row(7, "gbk.csv", "客户编号,客户名称\n5,庚\n".encode("gbk")),
    make_file_row(8, "cut off.csv", '客户编号,客户名称\n5,庚\n6,"辛'),
    make_file_row(9, "text.xlsx", "客户编号,客户名称\n5,庚\n"),
    make_file_row(10, "empty.csv", b""),
    make_file_row(11, "null.csv", None),
]


@pytest.fixture
def office(books):
    books.add(
        "customer_archive",
        [entry(5, "001", "甲公司", "甲", "甲集团"), entry(8, "002", "乙公司")],
    )
    return books.add("supplier_archive", [entry(1, "42", "老厂")]).add(
        "import_files", FILES
    )


def get_codes_in_insertion_order(spark, results):
    customers = read_customers(spark, results.path)
    return [
        code for _, code in collect_sorted_rows(customers, "entry_id", "party_code")
    ]


def test_parses_files_into_trimmed_numbered_records(spark, office, results):
    assert collect_sorted_rows(
        archives.import_file_read(spark, office.path, results.path)
    ) == [
        (1, 1, "customer", "001", '甲,"新"\n公司', "NA", ""),
        (1, 2, "customer", "9", "丙\\", "null", ""),
        (1, 3, "customer", "9", "丙二", "", ""),
        (2, 1, "customer", "001", "旧名", "", "旧集团"),
        (2, 2, "customer", "z", "己", "", ""),
        (2, 3, "customer", "1", "戊", "", ""),
        (3, 1, "supplier", "0042", "丁厂", "", ""),
    ]
    skipped = collect_sorted_rows(
        results.read("skipped_records"), "import_id", "reject_reason"
    )
    assert skipped == [(1, "no_name"), (3, "no_code")]
    assert results.read("refused_files").count() == 7


def test_import_report_has_status_and_counts_per_file(spark, office):
    assert collect_sorted_rows(
        archives.import_file_report(spark, office.path).drop("party_kind")
    ) == [
        (1, "ok", None, 1, 2, 1),
        (2, "ok", None, 2, 1, 0),
        (3, "ok", None, 1, 0, 1),
        (4, "missing_columns", "客户编号, 客户名称", 0, 0, 0),
        (5, "missing_columns", "客户名称", 0, 0, 0),
        (6, "ok", None, 0, 0, 0),
        *[(import_id, "unreadable", None, 0, 0, 0) for import_id in range(7, 12)],
    ]


def test_upsert_keeps_latest_record_and_appends_new_codes(spark, office, results):
    expected = [
        ("001", '甲,"新"\n公司', "NA", "", 5, 1),
        ("002", "乙公司", None, None, 8, None),
        ("1", "戊", "", "", None, 2),
        ("9", "丙二", "", "", None, 1),
        ("z", "己", "", "", None, 2),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                archives.customer_file_import(spark, office.path, results.path)
            )
            == expected
        )
        assert get_codes_in_insertion_order(spark, results) == [
            "001",
            "002",
            "z",
            "1",
            "9",
        ]
    counts = collect_sorted_rows(
        results.read("import_report").where("import_id = 2"), "imported", "updated"
    )
    assert counts == [(2, 1)]


def test_streaming_import_matches_batch_regardless_of_arrival_order(
    spark, office, results, tmp_path
):
    archives.customer_file_import(spark, office.path, results.path)
    archives.supplier_file_import(spark, office.path, results.path)
    stream_source = LedgerDataset(tmp_path / "inbox")
    for table in ("customer_archive", "supplier_archive"):
        stream_source.add(table, read_stored_rows(office.path, table))
    for batch in (FILES[:1], FILES):
        stream_source.add("import_files", batch)
        streamed = streams.import_file_stream(
            spark, stream_source.path, stream_source.path
        )
    assert collect_sorted_rows(streamed, *FIELDS) == collect_sorted_rows(
        read_archives(spark, results.path), *FIELDS
    )
    assert desk.show_table(spark, stream_source.path, "import_report").count() == len(
        FILES
    )


def test_failed_import_leaves_archive_unchanged(spark, office, results):
    suppliers = archives.supplier_file_import(spark, office.path, results.path)
    assert collect_sorted_rows(suppliers) == [
        ("0042", "丁厂", "", None, 3),
        ("42", "老厂", None, 1, None),
    ]
    before = collect_sorted_rows(read_archives(spark, results.path))
    with stopped_before_publishing():
        archives.customer_file_import(spark, office.path, results.path)
    assert collect_sorted_rows(read_archives(spark, results.path)) == before


def test_vouchers_can_use_updated_archive(spark, office, results):
    office.add(
        "invoice_lines",
        [make_invoice_line(1, "己", 300), make_invoice_line(2, "甲公司")],
    )
    archives.customer_file_import(spark, office.path, results.path)
    lines = vouchers.receivable_voucher(spark, office.path, archive_dir=results.path)
    assert collect_sorted_rows(lines, "row_no", "customer_code")[:2] == [
        (1, "z"),
        (2, ""),
    ]


def test_bulk_upsert_is_idempotent(spark, odd_dir, results):
    archives.archive_bulk_upsert(spark, odd_dir, results.path)
    rerun_result = archives.archive_bulk_upsert(spark, odd_dir, results.path)
    assert_matches_sql(rerun_result, archives_sql.ARCHIVE_BULK_UPSERT, odd_dir)
    rejected_count = sum(
        row.rejected for row in archives.import_batch_counts(spark, odd_dir).collect()
    )
    assert results.read("rejected_rows").count() == rejected_count > 0


def test_reports_edit_outcomes_and_appends_recreated_entry(spark, office, results):
    edits = [
        edit(1, "delete", "001"),
        edit(2, "save", "new", "新"),
        edit(3, "save", "001", "甲再来"),
        edit(4, "save", "002", "乙改名"),
        edit(5, "save", "new", "新改名"),
        edit(6, "delete", "unknown"),
    ]
    office.add("archive_edits", edits + edits[:2])
    for _ in range(2):
        archives.archive_apply_edits(spark, office.path, results.path)
        assert get_codes_in_insertion_order(spark, results) == ["002", "new", "001"]
        outcomes = dict(
            collect_sorted_rows(results.read("edit_outcomes"), "edit_id", "outcome")
        )
        assert results.read("edit_outcomes").count() == len(edits)
        assert (
            " ".join(outcomes.values())
            == "deleted added added updated updated not_found"
        )


def test_late_arriving_edit_is_reported_as_superseded(spark, office, results):
    for batch in (
        [edit(5, "delete", "001")],
        [edit(1, "save", "001"), edit(2, "save", "9")],
    ):
        office.add("archive_edits", batch)
        archives.archive_apply_edits(spark, office.path, results.path)
    assert get_codes_in_insertion_order(spark, results) == ["002", "9"]
    outcomes = collect_sorted_rows(results.read("edit_outcomes"), "edit_id", "outcome")
    assert outcomes == [(1, "superseded"), (2, "added"), (5, "deleted")]


@pytest.mark.usefixtures("scattered")
def test_search_with_many_terms_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("ledgermill.operators.archives.FEW_SEARCH_TERMS", 0)
    assert_matches_sql(
        archives.archive_search(spark, odd_dir), archives_sql.ARCHIVE_SEARCH, odd_dir
    )


@pytest.mark.usefixtures("scattered")
def test_csv_export_is_sorted_by_code_and_round_trips(
    spark, sample_dir, results, tmp_path
):
    archives.archive_export(spark, sample_dir, results.path)
    (export_dir,) = results.locations("customer_export")
    stored = read_stored_rows(sample_dir, "customer_archive")
    expected = sorted([row[field] or "" for field in FIELDS] for row in stored)

    exported = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == ["客户编号", "客户名称", "客户简称", "总公司全称"]
        exported += records
    assert exported == expected

    imported = archives.customer_file_import(
        spark, LedgerDataset(tmp_path / "new").path, files_dir=export_dir
    )
    assert collect_sorted_rows(imported, *FIELDS) == sorted(
        tuple(map(str.strip, row)) for row in expected
    )


def test_export_preserves_special_characters(spark, books):
    # These names are intentionally malformed.
    names = sorted(map("".join, product('a",\\# \r\n\0', repeat=3)))
    books.add(
        "customer_archive", [entry(n, name, name) for n, name in enumerate(names)]
    )
    exported = collect_sorted_rows(
        archives.archive_export(spark, books.path), "export_row", "full_name"
    )
    assert exported == list(enumerate(names, start=1))


def test_workbook_export_round_trips(spark, odd_dir, books, results, tmp_path):
    exported_files = archives.archive_workbook_export(spark, odd_dir, results.path)
    assert dict(collect_sorted_rows(exported_files, "file_name", "data_rows")) == {
        "客户档案.1of1.xlsx": 8,
        "客户档案导入模板.1of1.xlsx": 0,
        "供应商档案.1of1.xlsx": 8,
        "供应商档案导入模板.1of1.xlsx": 0,
    }
    desk.fetch_archive_files(spark, results.path, tmp_path / "files")
    assert len(list((tmp_path / "files").iterdir())) == exported_files.count()
    records = archives.import_file_read(spark, books.path, files_dir=tmp_path / "files")
    stored = read_stored_rows(odd_dir, "customer_archive")
    trimmed = [tuple((row[field] or "").strip() for field in FIELDS) for row in stored]
    assert (
        collect_sorted_rows(records, *FIELDS)
        == sorted(row for row in trimmed if row[0] and row[1])
        != []
    )


def test_single_entries_are_saved_found_and_deleted(spark, office):
    def get_outcome(command, *entry_values):
        return command(spark, office.path, "customer", *entry_values).first().outcome

    assert get_outcome(desk.save_entry, "000", "丙公司", "Bing") == "added"
    assert get_outcome(desk.save_entry, "001", "甲有限公司") == "updated"
    assert get_outcome(desk.delete_entry, "002") == "deleted"
    updated_entry = desk.show_entry(spark, office.path, "customer", "001")
    assert collect_sorted_rows(updated_entry) == [
        ("customer", "001", 5, "甲有限公司", "", "")
    ]
    all_customers = desk.find_entries(spark, office.path, "customer").collect()
    assert [row.party_code for row in all_customers] == ["000", "001"]
    assert desk.find_entries(spark, office.path, "customer", "司bING").count() == 1
