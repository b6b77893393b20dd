"""Test column expressions against hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermill.functions import cells, invoice_numbers, money, periods, text
from ledgermill.sources.tables import CELLS_TYPE
from tests.books import GREEN, ORANGE, RED, YELLOW
from tests.support import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Return a helper that asserts an expression maps each dict key to its expected value."""

    def assert_expression_output(expression, expected):
        input_df = spark.createDataFrame([(key,) for key in expected], "given string")
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert (
                dict(input_df.select("given", expression(F.col("given"))).collect())
                == expected
            )

    return assert_expression_output


def test_parses_only_plain_numbers_and_rounds_half_away_from_zero(check):
    valid_numbers = {
        "12": "12",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "1.00" + "4" + "9" * 50: "1",
    }
    invalid_inputs = [
        None,
        "",
        " 1",
        "1\n",
        "1,000",
        "¥5",
        "１",
        "1e3",
        ".5",
        "5.",
        "+1",
        "1" * 16,
    ]
    check(
        cells.parse_number,
        {k: Decimal(v) for k, v in valid_numbers.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_summary_keywords_match_anywhere_in_name(check):
    expected = {
        "小计": True,
        "本月合计：": True,
        "市统计局": True,
        "会计": False,
        None: False,
    }
    check(cells.has_summary_keyword, expected)


@pytest.mark.parametrize("strict", [False, True])
def test_red_fill_is_marked_only_in_non_strict_mode(spark, strict):
    fills = [YELLOW, GREEN.lower(), "FFFF00", RED, ORANGE, None]
    input_df = spark.createDataFrame(
        [([("1", fill)],) for fill in fills], f"cells {CELLS_TYPE}"
    )
    actual = input_df.select(
        cells.ColourRule(position=0, strict=strict).is_marked()
    ).collect()
    assert [is_marked for (is_marked,) in actual] == [
        True,
        True,
        True,
        not strict,
        False,
        False,
    ]


def test_strips_only_leading_and_trailing_unicode_whitespace(check):
    padded = "\N{IDEOGRAPHIC SPACE}\xa0\t甲 乙\r\n\N{EM SPACE}"
    check(text.strip_white_space, {padded: "甲 乙", None: "", "007": "007"})


def test_clean_name_normalizes_case_whitespace_and_bracket_width(check):
    check(
        text.clean_name, {"ÉTÉ Co.\xa0（北 京）": "étéco.(北京)", " ": "", None: None}
    )


def test_parses_invoice_dates(check):
    march_5 = ["2026-3-5", "2026-03-05 00:00:00", "2026/3/05", "2026.03.5"]
    march_5 += ["2026年3月5日", "3月5日", "46086"]
    out_of_range = ["2026-02-30", "2月29日", "1899-12-31"]
    invalid_inputs = [*out_of_range, "2026-3/5", "2026/3/5 00:00:00", "4608", None]
    expected = dict.fromkeys(march_5, date(2026, 3, 5)) | dict.fromkeys(invalid_inputs)
    check(lambda raw_date: periods.parse_invoice_date(raw_date, F.lit(2026)), expected)


def test_parses_months_from_sheet_and_file_names(check):
    check(
        periods.month_of_sheet,
        {"4月": 4, "12月": 12, "04月": None, "13月": None, "4月\n": None},
    )
    check(
        periods.month_in_file_name,
        {"a/04月发票.xlsx": 4, "77": 77, "2026年3月.xlsx": None},
    )
    check(
        lambda month: periods.previous_month(month.cast("int")),
        {"1": 12, "2": 1, "12": 11},
    )


def test_expands_invoice_number_lists_and_ranges(check):
    def expand_invoice_numbers(raw_numbers):
        ranges = invoice_numbers.validate_ranges(
            invoice_numbers.parse_ranges(raw_numbers)
        )
        return F.sort_array(invoice_numbers.expand_ranges(ranges))

    expected = {
        "00012345-47": [12345, 12346, 12347],
        "9-11、 010 /3,3": [3, 9, 10, 11],
        "9" * 20: [10**20 - 1],
        "1-1000": list(range(1, 1001)),
    }
    check(
        expand_invoice_numbers,
        expected | dict.fromkeys(["1-1001", "19-8", "1,", "1;2", "1 - 2", "", None]),
    )


def test_tax_rates_round_exactly(check):
    def compute_tax_rate(pair):
        net, tax = (
            F.split(pair, " ")[i].try_cast(money.LINE_AMOUNT_TYPE) for i in (0, 1)
        )
        return money.tax_rate_percent(net, tax)

    valid_rates = {"100 12.50": 13, "-100 -13": 13, "100 -0.49": 0, "100 100.49": 100}
    just_below_midpoint = {"8000000000000000.01 1000000000000000": 12}
    invalid_inputs = [
        "100 -0.50",
        "100 100.50",
        "0 1",
        "none 1",
        "1 none",
        "0.01 9999999999999999",
    ]
    check(
        compute_tax_rate,
        valid_rates
        | just_below_midpoint
        | dict.fromkeys(invalid_inputs, money.UNKNOWN_RATE),
    )


def test_formats_money(check):
    expected = {"-1234.5": "-1,234.50", "-0.01": "-0.01", None: "0.00"}
    check(
        lambda amount: money.format_money(amount.cast(money.TOTAL_AMOUNT_TYPE)),
        expected,
    )
