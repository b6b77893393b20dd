"""Journal vouchers: one debit per customer, then one credit each for revenue and output tax."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_sales_line
from ledgermill.functions.money import (
    cast_to_total,
    sum_counts,
    sum_money,
    sum_money_columns,
    format_money,
)
from ledgermill.functions.periods import month_label, month_sequence
from ledgermill.functions.text import or_empty, map_lookup
from ledgermill.operators.ledgers import (
    get_top_parties,
    party_totals,
    rank_by_gross,
    receivables,
)
from ledgermill.operators.matching import with_code
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import (
    ACCOUNT_TITLES,
    AMOUNT_COLUMNS,
    COMPANY_MONTH_KEY,
    OUTPUT_TAX_ACCOUNT,
    RECEIVABLE_ACCOUNT,
    REVENUE_ACCOUNT,
)

# Amount column summed for each credit account, in voucher line order.
CREDIT_COLUMN_BY_ACCOUNT = {
    REVENUE_ACCOUNT: "net_amount",
    OUTPUT_TAX_ACCOUNT: "tax_amount",
}

PREVIEW_HEAD_ROWS = 5
PREVIEW_SUMMARY_LENGTH = 10


def build_debits_and_vouchers(
    invoice_lines: DataFrame,
    customers: DataFrame,
    voucher_key: Sequence[str] = COMPANY_MONTH_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Return materialized sales totals per voucher and customer, and the distinct voucher keys.

    These are the inputs to `post_receivables`. Both come from a single scan, in which non-sales
    rows are aggregated under a null party name.
    """
    customer_name = F.when(is_sales_line(), F.col("party_name"))
    totals = materialize(
        party_totals(invoice_lines.withColumn("party_name", customer_name), voucher_key)
    )
    customer_totals = with_code(
        totals.where(F.col("party_name").isNotNull()), customers
    )
    # Vouchers that span all companies are always large, so skip counting their group sizes.
    ranked = rank_by_gross(
        customer_totals, voucher_key, totals if "company_id" in voucher_key else None
    )
    debits = materialize(ranked.withColumnRenamed("gross_rank", "row_no"))
    return debits, totals.select(*voucher_key).distinct()


def post_receivables(debits: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Build the debit and credit lines of each voucher. Zero and unused amounts are null.

    `vouchers` contains only the voucher key columns; a voucher without debits still gets its two
    credit lines. `debits` contains receivables with the same key columns, a consecutive `row_no`
    and a `customer_code` that is null for unmatched customers.
    """
    voucher_key = vouchers.columns
    debits = debits.withColumn("attachments", F.col("invoice_count").cast("bigint"))
    debit_lines = debits.select(
        *voucher_key,
        "row_no",
        *_debit_posting(F.col("gross_total")),
        F.lit(",".join(CREDIT_COLUMN_BY_ACCOUNT)).alias("counter_account"),
        "party_name",
        or_empty("customer_code").alias("customer_code"),
        "attachments",
    )
    credit_lines = (
        debits.unionByName(vouchers, allowMissingColumns=True)
        .groupBy(*voucher_key)
        .agg(
            F.count("row_no").alias("debit_count"),
            sum_counts("attachments").alias("attachments"),
            *sum_money_columns(*CREDIT_COLUMN_BY_ACCOUNT.values()),
        )
        .select(
            *voucher_key,
            F.inline(F.array(*_credit_rows())),
            F.lit(RECEIVABLE_ACCOUNT).alias("counter_account"),
            F.lit("").alias("party_name"),
            F.lit("").alias("customer_code"),
            "attachments",
        )
    )
    return debit_lines.unionByName(credit_lines).withColumns(
        {side: F.when(F.col(side) != 0, F.col(side)) for side in ("debit", "credit")}
    )


def post_receivable_lists(debits: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Build voucher lines from submitted receivable lists.

    Unlike in `post_receivables`, zeros are preserved, every line has one attachment and credit
    lines have an empty counter account.
    """
    is_debit = F.col("account_code") == RECEIVABLE_ACCOUNT
    return post_receivables(debits, vouchers).withColumns(
        {
            "debit": cast_to_total("debit"),
            "credit": cast_to_total("credit"),
            "counter_account": F.when(is_debit, F.col("counter_account")).otherwise(""),
            "attachments": F.lit(1).cast("bigint"),
        }
    )


def line_summary(month: Column) -> Column:
    """Build the `summary` column of a voucher line, such as '4月应收账款'."""
    account_title = map_lookup("account_code", ACCOUNT_TITLES)
    return F.concat(month_label(month), account_title).alias("summary")


def with_voucher_header(
    lines: DataFrame, voucher_no: int, voucher_date: date | None
) -> DataFrame:
    """Add the voucher template's header columns. Requires `acct_month`, also the default date."""
    month = F.month("acct_month")
    return lines.withColumns(
        {
            "month": month,
            "summary": line_summary(month),
            "voucher_no": F.lit(voucher_no),
            "voucher_date": F.coalesce(F.lit(voucher_date), "acct_month"),
        }
    )


def voucher_totals(
    lines: DataFrame, voucher_key: Sequence[str] = COMPANY_MONTH_KEY
) -> DataFrame:
    """Sum debits and credits per voucher and report imbalances without correcting them."""
    totals = lines.groupBy(*voucher_key).agg(
        F.count("*").alias("entry_count"),
        sum_money("debit").alias("debit_total"),
        sum_money("credit").alias("credit_total"),
    )
    return _with_balance(totals)


def check_balance(invoice_lines: DataFrame) -> DataFrame:
    """Compute `voucher_totals` for every company-month without numbering the voucher lines."""
    totals = _aggregate_voucher_metrics(invoice_lines).select(
        *COMPANY_MONTH_KEY,
        (F.col("debit_count") + len(CREDIT_COLUMN_BY_ACCOUNT)).alias("entry_count"),
        F.col("gross_total").alias("debit_total"),
        cast_to_total(F.col("net_amount") + F.col("tax_amount")).alias("credit_total"),
    )
    return _with_balance(totals)


def preview_vouchers(invoice_lines: DataFrame) -> DataFrame:
    """Return the first five and last three lines of each company-month's voucher as display text.

    The last three are the smallest debit and the two credits, so a full ranking is not needed.
    """
    top_customers = get_top_parties(
        receivables(invoice_lines), COMPANY_MONTH_KEY, PREVIEW_HEAD_ROWS
    )
    first_debits = top_customers.select(
        *COMPANY_MONTH_KEY,
        F.col("gross_rank").alias("row_no"),
        *_debit_posting(F.col("gross_total")),
        F.lit("head").alias("excerpt"),
    )
    last_debit = F.struct(
        F.col("debit_count").alias("row_no"), *_debit_posting(F.col("smallest_debit"))
    )
    is_head_credit = (F.col("account_code") != RECEIVABLE_ACCOUNT) & (
        F.col("row_no") <= PREVIEW_HEAD_ROWS
    )
    excerpts = F.when(is_head_credit, F.lit(["head", "tail"])).otherwise(
        F.lit(["tail"])
    )
    last_lines = (
        _aggregate_voucher_metrics(invoice_lines)
        .select(*COMPANY_MONTH_KEY, F.inline(F.array(last_debit, *_credit_rows())))
        .where(F.col("row_no") > 0)
        .withColumn("excerpt", F.explode(excerpts))
    )
    summary = line_summary(F.month("acct_month"))
    return first_debits.unionByName(last_lines).select(
        *COMPANY_MONTH_KEY,
        "excerpt",
        "row_no",
        "account_code",
        F.substring(summary, 1, PREVIEW_SUMMARY_LENGTH).alias("summary"),
        format_money("debit").alias("debit_text"),
        format_money("credit").alias("credit_text"),
    )


def compute_running_balances(invoice_lines: DataFrame) -> DataFrame:
    """Compute monthly balances for each company's three accounts, including inactive months.

    Each window partition has one row per calendar month, regardless of the invoice line count.
    """
    sales = _mask_non_sales(invoice_lines).select(*COMPANY_MONTH_KEY, *AMOUNT_COLUMNS)
    calendar = invoice_lines.groupBy("company_id").agg(
        F.explode(month_sequence("acct_month")).alias("acct_month")
    )
    postings = [
        _debit_posting(F.col("gross_total")),
        *map(_credit_posting, CREDIT_COLUMN_BY_ACCOUNT),
    ]
    movements = (
        sales.unionByName(calendar, allowMissingColumns=True)
        .groupBy(*COMPANY_MONTH_KEY)
        .agg(*sum_money_columns(*AMOUNT_COLUMNS))
        .select(*COMPANY_MONTH_KEY, F.inline(F.array(*map(F.struct, postings))))
    )
    net_change = F.col("debit") - F.col("credit")
    running_window = Window.partitionBy("company_id", "account_code").orderBy(
        "acct_month"
    )
    return movements.withColumn(
        "closing_balance", cast_to_total(F.sum(net_change).over(running_window))
    ).select(
        *COMPANY_MONTH_KEY,
        "account_code",
        cast_to_total(F.col("closing_balance") - net_change).alias("opening_balance"),
        "debit",
        "credit",
        "closing_balance",
    )


def _posting(account: str, debit: Column, credit: Column) -> list[Column]:
    return [
        F.lit(account).alias("account_code"),
        cast_to_total(debit).alias("debit"),
        cast_to_total(credit).alias("credit"),
    ]


def _debit_posting(amount: Column) -> list[Column]:
    return _posting(RECEIVABLE_ACCOUNT, amount, F.lit(0))


def _credit_posting(account: str) -> list[Column]:
    return _posting(account, F.lit(0), F.col(CREDIT_COLUMN_BY_ACCOUNT[account]))


def _credit_rows() -> list[Column]:
    """Build the credit line structs, numbered after the voucher's `debit_count` debit lines."""
    return [
        F.struct(
            (F.col("debit_count") + offset).alias("row_no"), *_credit_posting(account)
        )
        for offset, account in enumerate(CREDIT_COLUMN_BY_ACCOUNT, start=1)
    ]


def _mask_non_sales(invoice_lines: DataFrame) -> DataFrame:
    """Null out the party name and amounts of non-sales rows, preserving months without sales."""
    return invoice_lines.withColumns(
        {
            name: F.when(is_sales_line(), F.col(name))
            for name in ("party_name", *AMOUNT_COLUMNS)
        }
    )


def _aggregate_voucher_metrics(invoice_lines: DataFrame) -> DataFrame:
    """Compute `debit_count`, `smallest_debit` and the three amount totals per company-month."""
    debit = F.when(F.col("party_name").isNotNull(), F.col("gross_total"))
    return (
        _mask_non_sales(invoice_lines)
        .groupBy(*COMPANY_MONTH_KEY, "party_name")
        .agg(*sum_money_columns(*AMOUNT_COLUMNS))
        .groupBy(*COMPANY_MONTH_KEY)
        .agg(
            F.count(debit).alias("debit_count"),
            F.min(debit).alias("smallest_debit"),
            *sum_money_columns(*AMOUNT_COLUMNS),
        )
    )


def _with_balance(totals: DataFrame) -> DataFrame:
    difference = cast_to_total(F.col("debit_total") - F.col("credit_total"))
    return totals.withColumns({"difference": difference, "balanced": difference == 0})
