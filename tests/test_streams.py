"""Streams must end up the same however their input is ordered, batched and interrupted."""

from datetime import datetime
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from ledgermill.operators.archives import changed_entries
from ledgermill.plans import streams, streams_sql
from ledgermill.sources.filesystem import SharedPath
from ledgermill.sources.tables import SCHEMAS, read_table, read_table_stream
from ledgermill.streaming.closing import build_upload_close_feed
from ledgermill.streaming.invoice_lines import build_duplicate_entries_feed
from ledgermill.streaming.publishing import ROCKSDB_STATE_STORE_CONF
from tests.books import (
    edit,
    entry,
    make_month_grid,
    sheet,
    make_invoice_line,
    read_stored_rows,
    make_sheet_line,
    upload,
)
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stopped_before_publishing,
)

STREAMS = [
    (streams.upload_stream_close, "uploads"),
    (streams.sheet_stream_ledgers, "sheet_rows"),
    (streams.archive_import_stream, "import_rows"),
    (streams.archive_edit_stream, "archive_edits"),
    (streams.receivables_stream, "invoice_lines"),
    (streams.unmatched_alert_stream, "invoice_lines"),
    (streams.double_entry_stream, "invoice_lines"),
    (streams.daily_intake_stream, "invoice_lines"),
]


def publish_then_stop(draft, listing, publish=SharedPath.rename):
    publish(draft, listing)
    raise OSError("stopped")


@pytest.mark.parametrize(("plan", "table"), STREAMS)
def test_shuffled_arrivals_with_stops_before_and_after_publishing(
    spark, odd_dir, books, results, plan, table
):
    for name in SCHEMAS.keys() - {table}:
        books.add(name, read_stored_rows(odd_dir, name))
    rows = read_stored_rows(odd_dir, table)
    Random(4).shuffle(rows)

    def deliver(part):
        books.add(table, rows[part::3])
        return plan(spark, books.path, results.path)

    stopped_after_publishing = patch.object(SharedPath, "rename", publish_then_stop)
    with stopped_after_publishing, pytest.raises(Exception, match="stopped"):
        deliver(0)
    with stopped_before_publishing():
        deliver(1)
    final = deliver(2)
    statement = getattr(streams_sql, plan.__name__.upper())

    if plan is streams.unmatched_alert_stream:
        final = final.select("company_id", "party_name")
        statement = f"SELECT company_id, party_name FROM ({statement})"
    assert_matches_sql(final, statement, odd_dir)
    assert results.listing().number == 3


def test_a_late_row_can_undo_a_sheet_and_a_repeated_one_counts_once(
    spark, books, results
):
    def deliver(rows):
        books.add("sheet_rows", rows)
        ledgers = streams.sheet_stream_ledgers(spark, books.path, results.path)
        return collect_sorted_rows(ledgers, "upload_id", "line_count")

    grid = make_month_grid([make_sheet_line("甲")])
    assert deliver(sheet(1, grid) + sheet(2, grid)) == [(1, 1), (2, 1)]
    headless_section = sheet(1, [["本月收到进项"]], first_row=50)
    assert deliver(headless_section + sheet(2, grid)) == [(2, 1)]


def test_an_earlier_line_that_arrives_late_becomes_the_original(spark, books, results):
    def deliver(*line_ids):
        books.add(
            "invoice_lines",
            [make_invoice_line(n, "甲", invoice_no="7") for n in line_ids],
        )
        repeats = streams.double_entry_stream(spark, books.path, results.path)
        return collect_sorted_rows(repeats, "line_id", "original_line_id")

    assert deliver(5, 6) == [(6, 5)]
    assert deliver(1) == deliver(1, 6) == [(5, 1), (6, 1)]


def test_a_line_seen_once_is_remembered_without_being_stored(spark, books, results):
    def deliver(*lines):
        books.add(
            "invoice_lines",
            [make_invoice_line(n, "甲", invoice_no=no) for n, no in lines],
        )
        repeats = streams.double_entry_stream(spark, books.path, results.path)
        return collect_sorted_rows(repeats, "line_id", "original_line_id")

    assert deliver((5, "7"), (6, "8")) == []
    assert deliver((1, "7"), (9, "7")) == [(5, 1), (9, 1)]
    assert collect_sorted_rows(results.read("originals"), "line_id") == [(1,)]


def test_a_file_written_long_ago_counts_when_it_is_finally_delivered(
    spark, books, results
):
    books.add("invoice_lines", [make_invoice_line(1, "甲")])
    streams.daily_intake_stream(spark, books.path, results.path)
    books.add(
        "invoice_lines", [make_invoice_line(2, "甲")], written_at=datetime(2020, 1, 1)
    )
    days = streams.daily_intake_stream(spark, books.path, results.path)
    assert collect_sorted_rows(days, "line_count") == [(2,)]


def test_a_running_close_sees_new_sheets_and_replaces_their_period(
    spark, books, results
):
    feed = build_upload_close_feed(
        read_table_stream(spark, books.path, "uploads"),
        lambda: read_table(spark, books.path, "sheet_rows"),
        lambda: read_table(spark, books.path, "customer_archive"),
    )
    books.add("sheet_rows", sheet(1, make_month_grid([make_sheet_line("甲")])))
    books.add("sheet_rows", sheet(2, make_month_grid([make_sheet_line("乙")])))
    books.add("uploads", [upload(1), upload(2, company_id=2)])
    query = feed.start(results, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        books.add("sheet_rows", sheet(3, make_month_grid())).add(
            "uploads", [upload(3), upload(4)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        collect_sorted_rows(results.read("vouchers"), "upload_id")
        == [(2,)] * 3 + [(3,)] * 2
    )
    assert collect_sorted_rows(results.read("unmatched_customers"), "party_name") == [
        ("乙",)
    ]
    statuses = dict(
        collect_sorted_rows(results.read("run_ledger"), "upload_id", "status")
    )
    assert statuses == {1: "ok", 2: "ok", 3: "ok", 4: "no_sheet"}


def test_state_is_on_disk_whatever_the_session_says(spark, books, results):
    books.add("invoice_lines", [make_invoice_line(1, "甲", invoice_no="7")])
    query = build_duplicate_entries_feed(
        read_table_stream(spark, books.path, "invoice_lines")
    ).start(results)
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONF)
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert any(Path(results.path, "_streams").rglob("*.changelog"))


def test_late_sheet_rows_read_only_the_stored_folders_that_they_touch(
    spark, books, results
):
    top = make_month_grid()[:2]
    rest = [make_sheet_line("甲"), *make_month_grid()[3:]]
    books.add("sheet_rows", [row for n in (1, 50_000, 90_000) for row in sheet(n, top)])
    streams.sheet_stream_ledgers(spark, books.path, results.path)
    # The folder in between is ruined on purpose, so that any attempt to read it would fail.
    (untouched,) = Path(*results.locations("sheet_rows"), "upload_range=5").glob(
        "*.parquet"
    )
    untouched.write_text("not Parquet")
    books.add(
        "sheet_rows", [row for n in (1, 90_000) for row in sheet(n, rest, first_row=2)]
    )
    ledgers = streams.sheet_stream_ledgers(spark, books.path, results.path)
    assert collect_sorted_rows(ledgers, "upload_id", "party_name") == [
        (1, "甲"),
        (90_000, "甲"),
    ]


def test_late_edits_push_their_codes_down_to_the_stored_archive(spark, books, results):
    books.add("customer_archive", [entry(n, f"{n:04d}", "旧") for n in range(1000)])
    streams.archive_edit_stream(spark, books.path, results.path)
    books.add(
        "archive_edits", [edit(1, "save", "0001", "新"), edit(2, "save", "9999", "新")]
    )
    with patch(
        "ledgermill.jobs.archives.changed_entries", wraps=changed_entries
    ) as merge:
        streams.archive_edit_stream(spark, books.path, results.path)
    plan = merge.call_args.args[0]._jdf.queryExecution().optimizedPlan().toString()
    assert " IN (0001,9999)" in plan or " IN (9999,0001)" in plan
    written = spark.read.parquet(results.locations("archives")[-1])
    assert collect_sorted_rows(written, "party_code", "entry_id") == [
        ("0001", 1),
        ("9999", 1000),
    ]
    assert collect_sorted_rows(results.read("last_entry_ids")) == [("customer", 1000)]


def test_streams_can_match_against_a_maintained_archive(spark, books, results):
    books.add("archive_edits", [edit(1, "save", "01", "甲")])
    streams.archive_edit_stream(spark, books.path, results.path)
    books.add("invoice_lines", [make_invoice_line(1, "甲"), make_invoice_line(2, "乙")])
    receivables = streams.receivables_stream(
        spark, books.path, archive_dir=results.path
    )
    assert dict(collect_sorted_rows(receivables, "party_name", "customer_code")) == {
        "甲": "01",
        "乙": "",
    }
    alerts = streams.unmatched_alert_stream(spark, books.path, archive_dir=results.path)
    assert collect_sorted_rows(alerts, "party_name") == [("乙",)]
