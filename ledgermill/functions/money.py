"""Expressions for monetary amounts. Decimal types keep totals independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.vocabulary import AMOUNT_COLUMNS

LINE_AMOUNT_TYPE = "decimal(18,2)"
TOTAL_AMOUNT_TYPE = "decimal(28,2)"
UNKNOWN_RATE = -1


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def cast_to_total(amount: Column | str) -> Column:
    """Cast the amount to TOTAL_AMOUNT_TYPE, treating null as 0."""
    return null_to_zero(amount).cast(TOTAL_AMOUNT_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts, treating nulls as 0 and returning 0 for empty input."""
    return cast_to_total(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Sum counts, treating nulls as 0 and returning 0 for empty input."""
    return null_to_zero(F.sum(count))


def sum_money_columns(*column_names: str) -> list[Column]:
    """Return a `sum_money` aggregate for each column, aliased to its original name."""
    return [sum_money(name).alias(name) for name in column_names]


def sum_measures() -> list[Column]:
    """Return separate sum aggregates for gross, net, tax and invoice count."""
    return [
        *sum_money_columns(*AMOUNT_COLUMNS),
        sum_counts("invoice_count").alias("invoice_count"),
    ]


def format_money(amount: Column | str) -> Column:
    """Format the amount for display, e.g. '-1,234.50'. Null is formatted as '0.00'."""
    return F.format_number(null_to_zero(amount), 2)


def tax_rate_percent(net: Column, tax: Column) -> Column:
    """Return the implied tax rate as an integer percentage, or UNKNOWN_RATE if not in 0 to 100.

    Integer division rounds half away from zero exactly, whereas a decimal quotient would be
    rounded twice.
    """
    abs_net, abs_tax = F.abs(net), F.abs(tax)
    rounded = F.call_function("div", abs_tax * 200 + abs_net, abs_net * 2)
    sign = F.when((net < 0) == (tax < 0), 1).otherwise(-1)
    rate = F.when((abs_net > 0) & (abs_tax <= abs_net * 2), sign * rounded).cast("int")
    valid_rates = F.sequence(F.lit(0), F.lit(100))
    return F.coalesce(F.get(valid_rates, rate), F.lit(UNKNOWN_RATE))
