"""Test year-to-date totals on edge cases and skewed data. All names and amounts are synthetic."""

from datetime import date

import pytest

from ledgermill.operators import partitioning
from ledgermill.operators.reports import _partition_gross_by_party
from ledgermill.plans.reports import party_year_to_date
from ledgermill.sources.tables import read_table
from tests.books import APRIL, make_invoice_line
from tests.support import get_executed_plan, collect_sorted_rows


def test_plan_has_one_shuffle_and_one_sort(spark, books):
    books.add("invoice_lines", [make_invoice_line(1, "甲"), make_invoice_line(2, "乙")])
    plan = get_executed_plan(party_year_to_date(spark, books.path))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("always_small", [partitioning.ALWAYS_SMALL_ROWS, 0])
def test_handles_nulls_duplicates_and_mid_month_dates(
    spark, books, monkeypatch, always_small
):
    monkeypatch.setattr(partitioning, "ALWAYS_SMALL_ROWS", always_small)
    december = date(2025, 12, 1)
    january = date(2026, 1, 1)
    mid_january = date(2026, 1, 15)
    february = date(2026, 2, 1)
    months = [None, None, december, december, january, mid_january, february]
    books.add(
        "invoice_lines",
        [make_invoice_line(1, "甲", acct_month=month) for month in months],
    )
    books.add("invoice_lines", [make_invoice_line(2, "甲", gross_total=None)])
    books.add(
        "invoice_lines", [make_invoice_line(3, None), make_invoice_line(4, "合计")]
    )
    books.add(
        "invoice_lines", [make_invoice_line(5, "", company_id=None, invoice_type=None)]
    )
    assert collect_sorted_rows(party_year_to_date(spark, books.path)) == [
        (None, "payable", "", APRIL, 113, 113, 0, 113),
        (1, "receivable", "甲", None, 226, 226, 0, 226),
        (1, "receivable", "甲", december, 226, 226, 0, 226),
        (1, "receivable", "甲", january, 113, 113, 226, -113),
        (1, "receivable", "甲", mid_january, 113, 226, 0, 113),
        (1, "receivable", "甲", february, 113, 339, 0, 113),
        (1, "receivable", "甲", APRIL, 0, 339, 0, 0),
    ]


@pytest.mark.usefixtures("scattered")
def test_skewed_party_is_aggregated_before_repartitioning(spark, books):
    books.add(
        "invoice_lines",
        [make_invoice_line(n, "甲", company_id=n % 2 * n) for n in range(60)],
    )
    partitioned_df = _partition_gross_by_party(
        read_table(spark, books.path, "invoice_lines")
    )
    assert partitioned_df.count() == 31
    assert collect_sorted_rows(
        partitioned_df.where("company_id = 0"), "gross_total"
    ) == [(30 * 113,)]
