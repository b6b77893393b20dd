"""Check queries against hand-calculated results. All names and amounts are synthetic.

The dataset covers a tie (甲 and 乙 in December), null names and amounts, stale totals rows, a month
without sales, a month without rows, and a company with only a totals row.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgermill.cli import get_commands
from tests.books import (
    HEADER,
    YELLOW,
    LedgerDataset,
    edit,
    entry,
    make_import_row,
    make_month_grid,
    make_file_row,
    sheet,
    make_invoice_line,
    make_sheet_line,
    upload,
)
from tests.support import collect_sorted_rows

DEC = date(2025, 12, 1)
JAN = date(2026, 1, 1)
FEB = date(2026, 2, 1)
MAR = date(2026, 3, 1)
VALUE_ABBREVIATIONS = {
    DEC: "DEC",
    JAN: "JAN",
    FEB: "FEB",
    MAR: "MAR",
    None: "null",
    "": "''",
}
EARLY_TIMESTAMP = datetime(2026, 1, 1)


def line(
    line_id,
    month,
    invoice_type,
    name,
    net,
    invoice_no=None,
    invoice_date=None,
    **overrides,
):
    invoice_fields = {
        "invoice_no": invoice_no,
        "invoice_date": invoice_date,
        "invoice_type": invoice_type,
    }
    return make_invoice_line(
        line_id, name, net, acct_month=month, **invoice_fields, **overrides
    )


OFFICE_TABLES = {
    "invoice_lines": [
        line(
            1,
            DEC,
            "专票",
            "甲",
            100,
            "00000001-3",
            "2025-12-05",
            invoice_count=3,
            loaded_at=EARLY_TIMESTAMP,
        ),
        line(2, DEC, "普票", "乙", 100, "7", "11月30日", loaded_at=EARLY_TIMESTAMP),
        line(3, DEC, "专票", "合计", 999),
        line(4, DEC, "专票", None, 50),
        line(5, DEC, "进项", "甲", 300, "3", "2026/1/2"),
        line(6, FEB, "专票", "甲", 200, "3、6", "2026.2.30"),
        line(7, FEB, "普票", "甲", -50, "x"),
        line(8, FEB, "专票", "丙", 100, None, "46054")
        | dict.fromkeys(["gross_total", "tax_amount", "invoice_count"]),
        line(9, FEB, "专票", "合计", 5, company_id=2),
        line(10, MAR, "进项", "丁", 100, "", gross_total=Decimal(114)),
    ],
    "customer_archive": [
        entry(1, "001", "甲公司", "甲"),
        entry(2, "002", "甲", parent_name="甲公司"),
        entry(3, "003", "乙", ""),
    ],
    "supplier_archive": [entry(1, "01", "甲厂", "甲"), entry(2, "02", "甲")],
    "archive_edits": [
        edit(2, "delete", "001"),
        *[edit(3, "save", "001", "甲")] * 2,
        edit(4, "save", "003", "乙"),
        edit(5, "delete", "9"),
    ],
    "import_rows": [
        make_import_row(1, 1, "1", " 丙 ", datetime(2026, 1, 10)),
        make_import_row(1, 2, "003", "戊", datetime(2026, 1, 10)),
        make_import_row(2, 1, " ", "己", datetime(2026, 3, 5)),
        make_import_row(2, 2, "001", "甲公司", datetime(2026, 3, 5)),
    ],
    "receivable_rows": [
        make_invoice_line(0, name, net, row_id=row_id, acct_month=MAR)
        for row_id, (name, net) in enumerate(
            [("甲", 100), ("甲", 100), (None, 100), ("合计", 300)]
        )
    ],
    "workbook_files": [
        make_file_row(number, "a.xlsx", content, day=9 - number)
        for number, content in enumerate(
            ["same", "same", "other", "", "", None], start=1
        )
    ],
    "sheet_rows": sheet(1, [[None]], "空")
    + sheet(
        1,
        [
            *[
                ["本月开出专票"],
                HEADER,
                make_sheet_line("甲"),
                make_sheet_line("乙", 200, YELLOW),
            ],
            *[
                make_sheet_line(None),
                make_sheet_line("统计局"),
                ["小计", "", "", "", "565"],
            ],
            *[["本月开出普票"], ["单位名称", "日期", "", "备注", "单票合计"]],
            *[["丙", "", "", "", "1,000"], ["合计"], ["丁", "4月2日", "", "", "7"]],
        ],
    ),
}

EXPECTED_OFFICE_RESULTS = {
    "receivables_by_customer": """
        1 DEC 乙 113 100 13 1 1
        1 DEC 甲 113 100 13 3 2
        1 FEB 甲 169.5 150 19.5 2 1
        1 FEB 丙 0 100 0 0 2""",
    "payables_by_supplier": """
        1 DEC 甲 339 300 39 1 1 01
        1 MAR 丁 114 100 13 1 1 ''""",
    "customer_code_match": """
        甲 001 short_name 2
        乙 003 full_name 1
        丙 '' null 0""",
    "supplier_code_match": """
        甲 01 short_name 2
        丁 '' null 0""",
    "unmatched_customers": "1 FEB 丙 0 100 0 1",
    "unmatched_backlog": """
        customer 丙 1 1 FEB FEB 0 1
        supplier 丁 1 1 MAR MAR 114 1""",
    "ambiguous_aliases": """
        customer 甲 2 001 1 True
        customer 甲公司 2 001 1 False
        supplier 甲 2 01 1 True""",
    "ledger_grand_totals": """
        1 DEC receivable 2 200 26 200.00 26.00
        1 DEC payable 1 300 39 300.00 39.00
        1 FEB receivable 2 250 19.5 250.00 19.50
        1 FEB payable 0 0 0 0.00 0.00
        1 MAR receivable 0 0 0 0.00 0.00
        1 MAR payable 1 100 13 100.00 13.00
        2 FEB receivable 0 0 0 0.00 0.00
        2 FEB payable 0 0 0 0.00 0.00""",
    "section_statistics": """
        1 DEC 专票 1 2 3 113 100 13
        1 DEC 普票 1 0 1 113 100 13
        1 DEC 进项 1 0 1 339 300 39
        1 FEB 专票 2 0 1 226 300 26
        1 FEB 普票 1 0 1 -56.5 -50 -6.5
        1 MAR 进项 1 0 1 114 100 13
        2 FEB 专票 0 1 0 0 0 0""",
    "section_detail_with_totals where invoice_type = '专票' and month(acct_month) = 2": """
        1 FEB 专票 1 False 甲 2026.2.30 1 3、6 226 200 26 null
        1 FEB 专票 2 False 丙 46054 null null null 100 null null
        1 FEB 专票 3 True 合计 '' 1 '' 226 300 26 ''
        2 FEB 专票 1 True 合计 '' 0 '' 0 0 0 ''""",
    "consolidated_voucher": """
        DEC 1 122 乙 003 113 null 1
        DEC 2 122 甲 001 113 null 3
        DEC 3 501 '' '' null 200 4
        DEC 4 2210102 '' '' null 26 4
        FEB 1 122 甲 001 169.5 null 2
        FEB 2 122 丙 '' null null 0
        FEB 3 501 '' '' null 250 2
        FEB 4 2210102 '' '' null 19.5 2
        MAR 1 501 '' '' null null 0
        MAR 2 2210102 '' '' null null 0""",
    "trial_balance where account_code <> '2210102' or month(acct_month) = 3": """
        1 DEC 122 0 226 0 226
        1 JAN 122 226 0 0 226
        1 FEB 122 226 169.5 0 395.5
        1 MAR 122 395.5 0 0 395.5
        1 DEC 501 0 0 200 -200
        1 JAN 501 -200 0 0 -200
        1 FEB 501 -200 0 250 -450
        1 MAR 501 -450 0 0 -450
        1 MAR 2210102 -45.5 0 0 -45.5
        2 FEB 122 0 0 0 0
        2 FEB 501 0 0 0 0""",
    "vat_carry_forward": """
        1 DEC 26 39 0 0 13
        1 FEB 19.5 0 13 6.5 0
        1 MAR 0 13 0 0 13""",
    "customer_supplier_netting": "1 甲 282.5 339 282.5 -56.5",
    "line_arithmetic_check": """
        8 1 FEB 专票 missing_amount -100
        10 1 MAR 进项 mismatch 1""",
    "invoice_count_check": """
        1 ok 3 1 3
        2 ok 1 7 7
        5 ok 1 3 3
        6 count_differs 2 3 6
        7 unreadable null null null
        8 missing null null null
        10 missing null null null""",
    "duplicate_invoice_numbers": "1 专票 '' 3 2 1 6",
    "invoice_number_gaps": "1 专票 4 5 2",
    "invoice_date_cutoff": """
        1 2025-12-05 in_month
        2 2025-11-30 earlier
        5 2026-01-02 later
        6 null unreadable
        7 null missing
        8 FEB in_month
        10 null missing""",
    "tax_rate_breakdown where month(acct_month) = 2": """
        1 FEB 专票 13 1 200 26
        1 FEB 专票 -1 1 100 0
        1 FEB 普票 13 1 -50 -6.5""",
    "frequent_parties where ledger = 'receivable'": """
        receivable 甲 5 3
        receivable 乙 5 1
        receivable 丙 5 1""",
    "distinct_parties_estimate where ledger = 'receivable'": """
        receivable 2025-12 2 2
        receivable 2025 2 2
        receivable 2026-02 3 2
        receivable 2026 3 2
        receivable all 5 3""",
    "invoice_amount_quantiles where month(acct_month) = 2": """
        FEB 专票 1 226 226 226
        FEB 普票 1 -56.5 -56.5 -56.5""",
    "group_receivables": """
        001 282.5 2 282.5
        002 0 1 0
        003 113 1 113""",
    "alias_clusters": """
        001 001 2
        002 001 2
        003 003 1""",
    "customer_code_as_of": """
        1 001
        2 003
        6 002
        7 002
        8 ''""",
    "archive_lookup": """
        customer 001 True 1 甲公司 甲 null
        customer 003 True 3 乙 '' null
        customer 9 False null null null null""",
    "archive_change_history where party_kind = 'customer'": """
        customer 001 1 甲公司 甲 '' null 2026-01-02 00:00:00
        customer 001 2 甲 '' '' 2026-01-03 00:00:00 null
        customer 002 1 甲 '' 甲公司 null null
        customer 003 1 乙 '' '' null null""",
    "rematch_after_import": """
        丙 null 1 gained 1
        乙 003 null lost 1
        甲 001 002 moved 2""",
    "archive_monthly_growth where month(month_start) < 3": """
        customer JAN 1 4
        customer FEB 0 4
        supplier JAN 0 2
        supplier FEB 0 2""",
    "lost_leading_zeros": "customer 1 001 1 False",
    "receivable_list_check": "1 MAR 4 1 1 1 678 339",
    "resent_workbooks": "1 1 2 1",
    "sheet_profile": """
        1 4月 12 8 0 49 1
        1 空 0 0 0 0 0""",
    "header_layouts": """
        专票 单位名称|日期|发票张数|发票号|单票合计|金额|税额|备注 1 1 '' True
        普票 单位名称|日期||备注|单票合计 1 1 发票张数|发票号|金额|税额 False""",
    "sheet_row_accounting": """
        1 4月 专票 5 1 2 1 1
        1 4月 普票 1 0 0 0 1""",
    "colour_marked_lines": "1 4月 3 专票 乙 00000001 226 FFFFFF00 yellow",
    "measure_rejects": "1 4月 9 gross_total 普票 丙 1,000",
    "overlooked_lines": """
        1 4月 4 专票 unnamed null 00000001 113
        1 4月 5 专票 keyword 统计局 00000001 113
        1 4月 11 普票 after_end 丁 null 7""",
    "subtotal_reconciliation": """
        1 4月 6 专票 565 565 0 True
        1 4月 10 普票 null 0 null False""",
}

# April is uploaded twice and revised again in July's workbook. One customer has many invoices.
HISTORY_TABLES = {
    "uploads": [
        upload(1, size_bytes=256),
        upload(2, size_bytes=768, file_name="in/12月.xlsx"),
        upload(3, req_month=7, file_name="2026年7月.xlsx"),
        upload(63, req_month=6, file_name=None),
    ],
    "sheet_rows": [
        *sheet(
            1,
            make_month_grid(
                [make_sheet_line("甲"), make_sheet_line("乙"), make_sheet_line("戊")]
            ),
        ),
        *sheet(
            2,
            make_month_grid(
                [make_sheet_line("戊"), make_sheet_line("甲", 200)],
                [],
                [make_sheet_line("丙")],
            ),
        ),
        *sheet(
            3,
            make_month_grid([make_sheet_line("甲", 200)], [], [make_sheet_line("丙")]),
        ),
        *sheet(3, make_month_grid(), "7月"),
    ],
    "invoice_lines": [
        line(line_id, month, "专票", "甲", net)
        for line_id, (month, net) in enumerate(
            [
                (DEC, 10),
                *[(JAN, 100)] * 4,
                (FEB, 999),
                (FEB, 1000),
                (FEB, 100),
                (FEB, -100),
            ]
        )
    ],
}


def format_value(value):
    return (
        f"{value.normalize():f}"
        if isinstance(value, Decimal)
        else VALUE_ABBREVIATIONS.get(value, value)
    )


def assert_expected_output(spark, data_dir, tables, query_spec, expected):
    dataset = LedgerDataset(data_dir)
    for name, rows in tables.items():
        dataset.add(name, rows)
    query, _, condition = query_spec.partition(" where ")
    rows = collect_sorted_rows(
        get_commands()[query](spark, dataset.path).where(condition or "true")
    )
    actual = [" ".join(str(format_value(value)) for value in row) for row in rows]
    assert sorted(actual) == sorted(map(str.strip, expected.strip().splitlines()))


@pytest.mark.parametrize("query", EXPECTED_OFFICE_RESULTS)
def test_query_matches_expected_office_results(spark, tmp_path, query):
    assert_expected_output(
        spark, tmp_path, OFFICE_TABLES, query, EXPECTED_OFFICE_RESULTS[query]
    )
