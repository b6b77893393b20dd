"""Test sketch estimates against exact values on groups large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ledgermill.operators.estimates import (
    QUANTILES,
    estimate_amount_quantiles,
    estimate_distinct_parties,
)
from ledgermill.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.fixture
def lines(spark, odd_dir):
    synthetic_lines = spark.range(200_000).selectExpr(
        "add_months(date '2026-11-01', int(id % 3)) AS acct_month",
        "'专票' AS invoice_type",
        "concat('客户', hash(id) % 40000) AS party_name",
        "cast(pow(1.001, hash(id) % 9000) - 5 AS decimal(18,2)) AS gross_total",
    )
    return synthetic_lines.union(
        read_table(spark, odd_dir, "invoice_lines").select(*synthetic_lines.columns)
    )


def named(lines):
    return [row for row in collect_sorted_rows(lines) if row[2] not in (None, "合计")]


def test_distinct_party_estimates_are_within_five_percent(lines):
    names = defaultdict(list)
    for month, invoice_type, name, _ in named(lines):
        for period in (f"{month:%Y-%m}", f"{month:%Y}", "all"):
            names["payable" if invoice_type == "进项" else "receivable", period].append(
                name
            )
    estimates = collect_sorted_rows(estimate_distinct_parties(lines))
    assert [row[:2] for row in estimates] == sorted(names)
    for ledger, period, line_count, estimate in estimates:
        assert line_count == len(names[ledger, period])
        assert estimate == pytest.approx(len(set(names[ledger, period])), rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(lines):
    amounts = defaultdict(list)
    for month, invoice_type, _, gross in named(lines):
        if gross is not None:
            amounts[month, invoice_type].append(gross)
    estimates = collect_sorted_rows(estimate_amount_quantiles(lines))
    assert [row[:2] for row in estimates] == sorted(amounts)
    for month, invoice_type, line_count, *quantiles in estimates:
        sorted_amounts = sorted(amounts[month, invoice_type])
        assert line_count == len(sorted_amounts)
        for rank, amount in zip(QUANTILES.values(), quantiles, strict=True):
            min_rank = bisect_left(sorted_amounts, amount) + 1
            max_rank = bisect_right(sorted_amounts, amount)
            tolerance = 0.005 * line_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= rank * line_count <= max_rank + tolerance
            )
