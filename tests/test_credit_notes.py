"""Test matching credit notes to invoices against a stack-based reference implementation."""

from random import Random

import pytest

from ledgermill.plans.line_audits import credit_note_matches
from tests.books import make_invoice_line
from tests.support import collect_sorted_rows


@pytest.mark.usefixtures("scattered")
def test_each_credit_note_cancels_the_latest_open_invoice(spark, books):
    rng = Random(6)
    lines = []
    expected = []
    open_invoices = {}
    for line_id in range(500):
        party, amount = rng.choice(
            [("甲", 100)] * 20 + [("甲", 200), ("乙", 100), ("", 100)]
        )
        stack = open_invoices.setdefault((party, amount), [])
        if rng.random() < 0.5:
            lines.append(make_invoice_line(line_id, party, amount))
            stack.append(line_id)
        else:
            lines.append(make_invoice_line(line_id, party, -amount))
            expected.append((line_id, stack.pop() if stack else None))
    matches = credit_note_matches(spark, books.add("invoice_lines", lines).path)
    assert collect_sorted_rows(matches, "line_id", "invoice_line_id") == expected
