"""Generate a small ledger dataset made up mostly of edge cases.

All data is synthetic, and the malformed strings are intentional. Values are drawn from short
lists so that duplicates, ties and collisions are common.
"""

from datetime import date, datetime
from decimal import Decimal
from random import Random

from ledgermill.operators.sheets import BLOCK_ROWS
from tests.books import GREEN, HEADER, ORANGE, RED, YELLOW, sheet

PARTY_NAMES = [
    *(
        "甲公司",
        "甲公司 ",
        "甲",
        "乙公司",
        "丙（北）厂",
        "丙(北)厂",
        "Acme",
        "ACME",
        "Été",
        "𠮷野",
    ),
    *(
        "ｚ",
        "",
        " ",
        "NA",
        "null",
        "合计",
        " 合计",
        "小计",
        "统计局",
        'A,"B"\\',
        "上\r\n下",
        "%_.*",
    ),
]
PADDED_CODES = [" 1", "1\t", "\N{IDEOGRAPHIC SPACE}002\xa0"]
CODES = ["1", "01", "001", "002", "00010", "k1", "K1", *PADDED_CODES, ""]
AMOUNTS = [
    None,
    *map(Decimal, "0 0.01 -0.50 1 12.50 13 100 100 113 -113 1000 -1234567.89".split()),
]
NUMBER_TEXTS = [
    *(
        None,
        "",
        "1",
        "2.5",
        "100",
        "113",
        "-0.005",
        "0.004999",
        "999999999999999.995",
        "0",
    ),
    *(
        "1000000000000000",
        " 1",
        "1\n",
        "1,000",
        "１２",
        "1e3",
        ".5",
        "5.",
        "+1",
        "#REF!",
    ),
]
DATE_TEXTS = [
    *(
        None,
        "",
        "2026-03-05",
        "2026-3-5 00:00:00",
        "2026-03-05 00:00:01",
        "2026/1/31",
        "2026/2/30",
    ),
    *(
        "2025.12.1",
        "2026年1月5日",
        "3月5日",
        "2月29日",
        "46086",
        "00000",
        "4608",
        "1899-12-31",
    ),
    *(
        "3000-01-01",
        "2026-03/05",
        " 2026-03-05",
        "2026-03-05\n",
        "2026-0-1",
        "２０２６-3-5",
        "待定",
    ),
]
INVOICE_NOS = [
    *(
        None,
        "",
        " ",
        "未开票",
        "00000007",
        "7",
        "00000010-12",
        "11-15/14、 20 ,20",
        "30-29",
        "99-101",
    ),
    *(
        "1000-1999",
        "1000-2000",
        "5,",
        "5\t",
        "1-2-3",
        "9" * 20,
        "9" * 19 + "7-8",
        "9" * 21,
        "0",
    ),
]
TIMES = [
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 2, 28, 23, 59, 59),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 3, 15),
    datetime(2026, 7, 1),
]
MONTHS = [date(2024, 2, 1), date(2025, 12, 1), date(2026, 1, 1), date(2026, 3, 1)]
FILLS = [None] * 12 + ["", YELLOW, GREEN.lower(), RED, ORANGE, "ffff00"]
FILE_NAMES = [None, "", "a/03月.xlsx", "12", "2026年3月", "4月/x", "1234567890月"]
MARKERS = ["本月开出专票", "二、本月开出普票", "本月收到进项明细："]
PARTY_KINDS = ["customer", "customer", "supplier"]


def populate_edge_case_rows(dataset, seed=1):
    rng = Random(seed)

    def generate_rows(size, id_column, **choices):
        ids = rng.sample(range(-5, size * 2), size)
        return [
            {id_column: row_id}
            | {name: rng.choice(values) for name, values in choices.items()}
            for row_id in ids
        ]

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 5)

    names = [None, *PARTY_NAMES]
    aliases = {"short_name": names + [None] * 20, "parent_name": names + ["无此公司"]}
    amounts = dict.fromkeys(("gross_total", "net_amount", "tax_amount"), AMOUNTS)
    ledger_fields = {
        "acct_month": MONTHS,
        "invoice_count": [None, 0, 1, 3, 2**31 - 1],
        **amounts,
    }

    for kind in ("customer", "supplier"):
        entries = generate_rows(8, "entry_id", full_name=PARTY_NAMES[:12], **aliases)
        codes = rng.sample(CODES, len(entries))
        dataset.add(
            f"{kind}_archive", [row | {"party_code": codes.pop()} for row in entries]
        )

    party_fields = {"party_kind": PARTY_KINDS, "full_name": names, **aliases}
    codes = CODES + ["2", "10"]
    imports = generate_rows(
        30,
        "row_no",
        batch_id=[1, 2, 3],
        party_code=[None, *codes],
        received_at=TIMES,
        **party_fields,
    )
    edit_kinds = ["save", "save", "delete"]
    edits = generate_rows(
        90,
        "edit_id",
        edit_kind=edit_kinds,
        party_code=codes,
        edited_at=TIMES,
        **party_fields,
    )
    redundant_edits = [
        edit | {"edit_id": edit["edit_id"] + 1000} for edit in edits[:20]
    ]
    dataset.add("import_rows", add_duplicates(imports))
    dataset.add("archive_edits", add_duplicates(edits + redundant_edits))

    lines = generate_rows(
        900,
        "line_id",
        company_id=[1] * 80 + list(range(2, 12)),
        invoice_type=["专票", "普票", "进项"],
        party_name=names + ["甲公司"] * 10,
        invoice_date=DATE_TEXTS,
        invoice_no=INVOICE_NOS,
        remark=[None, "", "长" * 3000],
        loaded_at=TIMES,
        **ledger_fields,
    )
    lines[0] |= dict.fromkeys(amounts, Decimal("9999999999999999.99")) | {
        "party_name": "甲公司"
    }
    dataset.add("invoice_lines", lines)
    receivables = generate_rows(
        80, "row_id", company_id=[1, 2, 3], party_name=names, **ledger_fields
    )
    dataset.add("receivable_rows", receivables)
    dataset.add(
        "search_terms",
        generate_rows(
            60, "term_id", party_kind=PARTY_KINDS, term=names + ["1甲", "É", "k"]
        ),
    )
    dataset.add(
        "match_reviews",
        generate_rows(
            80,
            "review_id",
            written_name=names,
            party_code=[None, *codes],
            same_party=[None, 0, 1, 2],
            reviewed_at=TIMES,
        ),
    )

    file_fields = {
        "received_at": TIMES,
        "file_name": ["a.xlsx", "a.csv"],
        "file_bytes": [None, b"", b"PK", b"\xff", b"a,b\n"],
    }
    dataset.add(
        "workbook_files", generate_rows(12, "file_id", company_id=[1, 2], **file_fields)
    )
    dataset.add(
        "import_files",
        generate_rows(12, "import_id", party_kind=PARTY_KINDS, **file_fields),
    )

    uploads = generate_rows(
        120,
        "upload_id",
        company_id=[1, 2, 3],
        file_name=FILE_NAMES + ["4月.xlsx"] * 20,
        req_year=[1999, 2101, 2025, *[None, 2026] * 12],
        req_month=[None, 0, 13, 1, 5, *[4] * 20],
        voucher_no=[None, 0, 7],
        size_bytes=[
            None,
            -256,
            0,
            256,
            768,
            100 * 2**20,
            100 * 2**20 + 1,
            2**63 - 1,
            *[5000] * 20,
        ],
        uploaded_at=TIMES,
    )
    rows = []
    for upload_id in [9999, *(row["upload_id"] for row in uploads[5:])]:
        for name in ["4月", rng.choice(["04月", "4月 ", "3月", "12月", ""])]:
            grid = generate_edge_case_grid(rng)
            start_row = rng.choice(
                [0, 0, BLOCK_ROWS - rng.randrange(len(grid)), 2**31 - len(grid)]
            )
            rows += sheet(upload_id, grid, name, start_row)
    rng.shuffle(rows)
    dataset.add("uploads", uploads)
    return dataset.add(
        "sheet_rows", [row | {"cells": row["cells"] or None} for row in rows]
    )


def generate_edge_case_grid(rng):
    """Generate a sheet grid that usually, but not always, has three sections with headers."""
    markers = [marker for marker in MARKERS if rng.random() < 0.92]
    if rng.random() < 0.08:
        rng.shuffle(markers)
    grid = [rng.choice([["标题"], [], [None, "本月开出专票"], ["", ("", RED)], HEADER])]
    for marker in markers:
        header = _generate_edge_case_header(rng)
        note_count = rng.choice([0] * 20 + [1, 2, 3, 4])
        notes = rng.choices([["单位：元"]] * 8 + [[" "], None], k=note_count)
        grid += [[marker], *notes, header]
        separator_rows = [
            None,
            [],
            [""],
            ["小计", "", "", "", "113"],
            ["以下留待下月统计"],
            header,
            [marker],
        ]
        for _ in range(rng.randrange(9)):
            is_invoice_line = rng.random() < 0.8
            grid.append(
                _generate_edge_case_line(rng, header)
                if is_invoice_line
                else rng.choice(separator_rows)
            )
    return grid


def _generate_edge_case_header(rng):
    nonstandard_headers = [
        rng.sample(HEADER, len(HEADER)),
        ["序号", *HEADER, "金额", "序号"],
        [*HEADER[:2], None, "", *HEADER[4:], "a|发票号", ""],
        HEADER[:2],
    ]
    return rng.choice(
        [HEADER] * 20 + nonstandard_headers * 4 + [["单位名称 ", *HEADER[1:]]]
    )


def _generate_edge_case_line(rng, header):
    values_by_column = {
        "单位名称": [None, *PARTY_NAMES],
        "日期": DATE_TEXTS[:4],
        "发票号": INVOICE_NOS[:5],
    }
    columns = [
        values_by_column.get(column_name, NUMBER_TEXTS) for column_name in header
    ]
    cells = [(rng.choice(values), rng.choice(FILLS)) for values in columns]
    return cells[: rng.choice([1, 5, 20, 20, 20, 20])]
