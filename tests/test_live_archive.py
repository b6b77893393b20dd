"""Test archive updates (files, rows, edits) and point-in-time closing. All names are fictional."""

from datetime import datetime
from unittest.mock import patch

import pytest

from ledgermill.jobs.archives import load_customer_history
from ledgermill.operators import archive_history, joins
from ledgermill.operators.intervals import least_in_force
from ledgermill.plans import archives, streams
from ledgermill.sources.tables import read_table, read_table_stream
from ledgermill.streaming.closing import build_point_in_time_close_feed
from tests.books import (
    YELLOW,
    edit,
    entry,
    make_import_row,
    make_month_grid,
    make_file_row,
    sheet,
    make_sheet_line,
    upload,
)
from tests.support import (
    collect_sorted_rows,
    stopped_before_publishing,
    with_read_count,
)


def january_datetime(day):
    return datetime(2026, 1, day)


def make_customer_file(import_id, records, day):
    return make_file_row(import_id, "a.csv", f"客户编号,客户名称\n{records}") | {
        "received_at": january_datetime(day)
    }


def test_files_rows_and_edits_apply_in_chronological_order(spark, books, results):
    stored = [entry(n, code, f"old {code}") for n, code in zip([7, 3, 9, 10], "ABCD")]
    books.add("customer_archive", stored).add(
        "supplier_archive", [entry(1, "A", "mill")]
    )
    books.add(
        "import_files", [make_customer_file(99, "A,by file\nF, by file \n,no code", 2)]
    )
    books.add("import_files", [make_file_row(100, "empty.csv", b"")])
    rows = [
        make_import_row(50, n, code, "by row", january_datetime(2))
        for n, code in enumerate("EAG")
    ]
    books.add("import_rows", rows * 2)
    edits = [
        edit(1, "delete", "B"),
        edit(2, "save", "G", " by edit"),
        edit(3, "save", "B", "back"),
    ]
    books.add("archive_edits", [*edits, *edits, edit(4, "delete", "C")])

    with stopped_before_publishing():
        archives.live_archive(spark, books.path, results.path)
    for _ in range(2):
        assert collect_sorted_rows(
            archives.live_archive(spark, books.path, results.path)
        ) == [
            ("customer", "A", "by row", "", "", 1, "row"),
            ("customer", "B", "back", "", "", 6, "edit"),
            ("customer", "D", "old D", None, None, 2, "stored"),
            ("customer", "E", "by row", "", "", 4, "row"),
            ("customer", "F", "by file", "", "", 3, "file"),
            ("customer", "G", " by edit", "", "", 5, "edit"),
            ("supplier", "A", "mill", None, None, 1, "stored"),
        ]
        assert results.read("archive_history").count() == 14
    assert collect_sorted_rows(results.read("refused_files"), "import_id") == [(100,)]
    assert collect_sorted_rows(results.read("skipped_records"), "reject_reason") == [
        ("no_code",)
    ]


def test_vouchers_use_codes_as_of_upload_time_despite_late_arrival(
    spark, books, results
):
    def process_uploads(*days):
        for day in days:
            books.add(
                "sheet_rows", sheet(day, make_month_grid([make_sheet_line("甲")]))
            )
            books.add("uploads", [upload(day, uploaded_at=january_datetime(day))])
        return streams.live_archive_close_stream(spark, books.path, results.path)

    books.add(
        "customer_archive",
        [entry(1, "first", "甲公司", "甲"), entry(2, "second", "甲")],
    )
    books.add("import_files", [make_customer_file(1, "first,改名", 2)])
    books.add(
        "archive_edits", [edit(3, "delete", "second"), edit(5, "save", "second", "甲")]
    )
    books.add(
        "import_rows", [make_import_row(1, 1, "third", " 甲", january_datetime(4))]
    )
    with stopped_before_publishing():
        process_uploads(5, 3)
    lines = process_uploads(1, 2, 4)
    codes = dict(
        collect_sorted_rows(
            lines.where("party_name = '甲'"), "upload_id", "customer_code"
        )
    )
    assert codes == {1: "first", 2: "second", 3: "", 4: "third", 5: "third"}
    assert lines.count() == 15
    assert collect_sorted_rows(lines.where("upload_id = 1")) == [
        (1, 1, "122", "甲", "first", 113, None),
        (1, 2, "501", "", "", None, 100),
        (1, 3, "2210102", "", "", None, 13),
    ]


def test_running_close_stream_picks_up_published_archive_changes(
    spark, books, results, tmp_path
):
    def add_upload(upload_id):
        books.add(
            "sheet_rows", sheet(upload_id, make_month_grid([make_sheet_line("甲")]))
        )
        books.add("uploads", [upload(upload_id)])

    archive_dir = str(tmp_path / "archive")
    archives.live_archive(spark, books.path, archive_dir)
    feed = build_point_in_time_close_feed(
        read_table_stream(spark, books.path, "uploads"),
        lambda: read_table(spark, books.path, "sheet_rows"),
        lambda: load_customer_history(spark, archive_dir),
    )
    add_upload(1)
    query = feed.start(results, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        books.add("archive_edits", [edit(1, "save", "01", "甲")])
        archives.archive_apply_edits(spark, books.path, archive_dir)
        add_upload(2)
        query.processAllAvailable()
    finally:
        query.stop()
    codes = collect_sorted_rows(
        results.read("receivables"), "upload_id", "customer_code"
    )
    assert codes == [(1, None), (2, "01")]
    assert collect_sorted_rows(results.read("unmatched_customers"), "upload_id") == [
        (1,)
    ]


def test_sheet_rows_are_scanned_once_for_run_ledger_and_twice_for_split(
    spark, books, results
):
    valid_grid = make_month_grid(
        [make_sheet_line("甲"), make_sheet_line("乙", fill=YELLOW)]
    )
    sheet_rows = (
        sheet(1, valid_grid)
        + sheet(2, make_month_grid(None, [make_sheet_line("丙")]))
        + sheet(3, valid_grid, "5月")
    )
    books.add("uploads", map(upload, [1, 2, 3])).add("sheet_rows", sheet_rows)
    df, rows_read = with_read_count(read_table(spark, books.path, "sheet_rows"))
    build_point_in_time_close_feed(
        read_table_stream(spark, books.path, "uploads"),
        lambda: df,
        lambda: load_customer_history(spark, books.path),
    ).run(results)
    statuses = collect_sorted_rows(results.read("run_ledger"), "upload_id", "status")
    assert statuses == [(1, "ok"), (2, "no_sales_section"), (3, "no_sheet")]
    assert rows_read.value == 3 * len(sheet_rows)


@pytest.mark.parametrize("most_keys", [joins.MOST_BROADCAST_KEYS, 0])
def test_as_of_lookup_filters_history_to_requested_names(
    spark, books, monkeypatch, most_keys
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", most_keys)
    books.add(
        "customer_archive",
        [entry(1, "01", "甲公司", "甲", ""), entry(2, "02", "乙")] * 2,
    )
    books.add("customer_archive", [entry(3, None, "丙")])
    books.add(
        "archive_edits",
        [edit(2, "save", "01", "改名"), edit(3, "save", "02", "甲")] * 2,
    )
    expected = [
        (None, january_datetime(1), None),
        ("", january_datetime(1), None),
        ("丙", january_datetime(1), None),
        ("甲", None, "01"),
        *[("甲", january_datetime(1), "01")] * 2,
        ("甲", january_datetime(2), None),
        ("甲", january_datetime(3), "02"),
    ]
    schema = "party_name string, at timestamp_ntz"
    lookups = spark.createDataFrame([row[:2] for row in expected], schema)
    with patch.object(archive_history, "least_in_force", wraps=least_in_force) as spy:
        actual = archive_history.with_code_as_of(
            lookups, "at", load_customer_history(spark, books.path)
        )
    assert collect_sorted_rows(actual) == expected
    assert collect_sorted_rows(spy.call_args.args[0], "party_name") == [("甲",)] * 2
