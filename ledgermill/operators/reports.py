"""Multi-month reports on companies and parties.

Window partitions stay bounded: they contain either monthly aggregates, limited by the number of
months, or the lines of a company that is known to fit in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_invoice_line, is_sale, is_sales_line, ledger
from ledgermill.functions.money import cast_to_total, sum_money, sum_money_columns
from ledgermill.operators.ledgers import get_top_parties
from ledgermill.operators.partitioning import in_large_group
from ledgermill.vocabulary import COMPANY_MONTH_KEY

TOP_CUSTOMER_COUNT = 10

_PARTY_KEY = ("company_id", "ledger", "party_name")


def compute_year_to_date(invoice_lines: DataFrame) -> DataFrame:
    """Compute each party's monthly gross, year-to-date total and month-over-month change."""
    month = F.col("acct_month")
    gross_col = "gross_total"
    # The input is already partitioned and sorted this way, so the window adds no shuffle or sort.
    party_window = Window.partitionBy(*_PARTY_KEY).orderBy("acct_year", month)
    is_consecutive_month = F.lag(month).over(party_window) == F.add_months(month, -1)
    previous_gross = cast_to_total(
        F.when(is_consecutive_month, F.lag(gross_col).over(party_window))
    )
    monthly_totals = _aggregate_party_months(_partition_gross_by_party(invoice_lines))
    return monthly_totals.withColumn("previous_month_gross", previous_gross).select(
        *_PARTY_KEY,
        month,
        gross_col,
        "year_to_date_gross",
        "previous_month_gross",
        cast_to_total(F.col(gross_col) - F.col("previous_month_gross")).alias(
            "change_gross"
        ),
    )


def get_top_customers(
    invoice_lines: DataFrame, top_n: int = TOP_CUSTOMER_COUNT
) -> DataFrame:
    """Return each company's top customers per year, with their share of all positive totals."""
    company_year_key = ["company_id", "acct_year"]
    yearly_totals = (
        invoice_lines.where(is_sales_line())
        .groupBy("company_id", F.year("acct_month").alias("acct_year"), "party_name")
        .agg(*sum_money_columns("gross_total"))
        .where(F.col("gross_total") > 0)
    )
    company_sales = yearly_totals.groupBy(*company_year_key).agg(
        F.sum("gross_total").cast("double").alias("sales")
    )
    running_window = Window.partitionBy(*company_year_key).orderBy("gross_rank")
    return (
        get_top_parties(yearly_totals, company_year_key, top_n)
        .join(company_sales, company_year_key)
        .select(
            *company_year_key,
            "gross_rank",
            "party_name",
            "gross_total",
            (F.col("gross_total") / F.col("sales")).alias("gross_share"),
            (F.sum("gross_total").over(running_window) / F.col("sales")).alias(
                "cumulative_share"
            ),
        )
    )


def compute_net_positions(invoice_lines: DataFrame) -> DataFrame:
    """Compute the offset and net position of parties that a company both sells to and buys from."""
    gross, receivable, payable = map(
        F.col, ("gross_total", "receivable_gross", "payable_gross")
    )
    return (
        invoice_lines.where(is_invoice_line() & (F.col("party_name") != ""))
        .groupBy("company_id", "party_name")
        .agg(
            sum_money(F.when(is_sale(), gross)).alias("receivable_gross"),
            sum_money(F.when(~is_sale(), gross)).alias("payable_gross"),
            (F.bool_or(is_sale()) & F.bool_or(~is_sale())).alias("both_ways"),
        )
        .where("both_ways")
        .drop("both_ways")
        .withColumns(
            {
                "offset_gross": cast_to_total(
                    F.greatest(F.least(receivable, payable), F.lit(0))
                ),
                "net_position": cast_to_total(receivable - payable),
            }
        )
    )


def carry_forward_input_tax(invoice_lines: DataFrame) -> DataFrame:
    """Compute each company's monthly VAT due, carrying unused input tax forward.

    The month-to-month recurrence has a closed form: cumulative tax paid is the running maximum of
    the cumulative balance (output tax minus input tax), floored at zero. The credit is that amount
    minus the current balance.
    """
    tax = F.col("tax_amount")
    monthly_tax = (
        invoice_lines.where(is_invoice_line())
        .groupBy(*COMPANY_MONTH_KEY)
        .agg(
            sum_money(F.when(is_sale(), tax)).alias("output_tax"),
            sum_money(F.when(~is_sale(), tax)).alias("input_tax"),
        )
    )
    running_window = Window.partitionBy("company_id").orderBy("acct_month")
    net_tax = F.col("output_tax") - F.col("input_tax")
    cumulative_paid = F.greatest(F.max("balance").over(running_window), F.lit(0))
    return (
        monthly_tax.withColumn("balance", F.sum(net_tax).over(running_window))
        .withColumn("credit_out", cast_to_total(cumulative_paid - F.col("balance")))
        .withColumn(
            "credit_in", cast_to_total(F.lag("credit_out").over(running_window))
        )
        .select(
            *monthly_tax.columns,
            "credit_in",
            cast_to_total(F.greatest(net_tax - F.col("credit_in"), F.lit(0))).alias(
                "tax_due"
            ),
            "credit_out",
        )
    )


def _partition_gross_by_party(invoice_lines: DataFrame) -> DataFrame:
    """Select the month and gross of the invoice lines and repartition them by party.

    Pre-aggregating by month costs an extra shuffle, so it is applied only to skewed companies with
    more than one task's share of the lines. No party then contributes more than that to a task.
    """
    lines = invoice_lines.where(is_invoice_line()).select(
        "company_id", ledger(), "party_name", "acct_month", "gross_total"
    )
    monthly_totals = lines.groupBy(*_PARTY_KEY, "acct_month").agg(
        *sum_money_columns("gross_total")
    )
    is_large = in_large_group(invoice_lines, ["company_id"])
    rows = (
        lines
        if is_large is None
        else lines.where(~is_large).unionByName(monthly_totals.where(is_large))
    )
    return rows.repartition(*_PARTY_KEY)


def _aggregate_party_months(rows: DataFrame) -> DataFrame:
    """Return one row per party and month, with its `gross_total` and `year_to_date_gross`.

    Both window sums share a single sort; grouping by month would also hold the rows in hash tables.
    """
    year_window = Window.partitionBy(*_PARTY_KEY, "acct_year").orderBy("acct_month")
    month_window = year_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        rows.withColumn("acct_year", F.year("acct_month"))
        .select(
            *_PARTY_KEY,
            "acct_year",
            "acct_month",
            cast_to_total(F.sum("gross_total").over(year_window)).alias(
                "year_to_date_gross"
            ),
            cast_to_total(F.sum("gross_total").over(month_window)).alias("gross_total"),
            (F.row_number().over(year_window) == F.rank().over(year_window)).alias(
                "opens_month"
            ),
        )
        .where("opens_month")
    )
