"""Test that every file in an input directory is either ingested or quarantined."""

import pytest

from ledgermill.plans import archives, streams
from tests.books import make_month_grid, make_sheet_line
from tests.support import collect_sorted_rows
from tests.xlsx_files import grid_to_xml, build_workbook

APRIL_WORKBOOK = build_workbook(
    {"4月": grid_to_xml(make_month_grid([make_sheet_line("甲")]))}
)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "_old").mkdir(parents=True)
    (input_dir / "_SUCCESS").touch()
    (input_dir / ".a.xlsx.crc").write_text("made-up checksum")
    return input_dir


def test_import_handles_empty_and_underscore_prefixed_files(
    spark, books, results, inbox
):
    (inbox / "_new.csv").write_text("客户编号,客户名称\n01,甲\n", encoding="utf-8")
    (inbox / "empty.csv").touch()
    records = archives.import_file_read(
        spark, books.path, results.path, files_dir=inbox
    )
    assert collect_sorted_rows(records, "party_code") == [("01",)]
    assert collect_sorted_rows(results.read("refused_files"), "status") == [
        ("unreadable",)
    ]


def test_empty_or_underscore_prefixed_file_triggers_micro_batch(
    spark, books, results, inbox
):
    def run_and_collect_statuses():
        close_result = streams.workbook_stream_close(
            spark, books.path, results.path, files_dir=inbox
        )
        return collect_sorted_rows(close_result, "status")

    (inbox / "empty.xlsx").touch()
    assert run_and_collect_statuses() == [("unreadable",)]
    (inbox / "_april.xlsx").write_bytes(APRIL_WORKBOOK)
    assert (
        run_and_collect_statuses()
        == run_and_collect_statuses()
        == [("ok",), ("unreadable",)]
    )
    assert results.listing().number == 2
