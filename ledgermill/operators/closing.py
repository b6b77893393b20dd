"""Close monthly sheets: derive details, ledgers, vouchers and unmatched customers from a split."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.money import cast_to_total, sum_counts, sum_money
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ledgers import aggregate_ledgers, rank_by_gross
from ledgermill.operators.matching import with_code
from ledgermill.operators.sheet_audits import rejected_measures
from ledgermill.operators.sheets import SheetSplit
from ledgermill.operators.voucher_template import CLOSING_STYLE, fill_template
from ledgermill.operators.vouchers import line_summary, post_receivables
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import (
    AMOUNT_COLUMNS,
    PAYABLE,
    RECEIVABLE,
    UPLOADED_SHEET_KEY,
)

CLOSING_METRICS = (
    "line_count",
    "receivable_count",
    "payable_count",
    "unmatched_count",
    "debit_total",
    "credit_total",
)

# The customer archive, or a custom matching function that adds `customer_code` to party totals.
CustomerSource = DataFrame | Callable[[DataFrame], DataFrame]


def build_sheet_voucher_lines(
    sheets: DataFrame, receivables: DataFrame, key: Sequence[str] = UPLOADED_SHEET_KEY
) -> DataFrame:
    """Build each sheet's voucher lines from its ranked receivables and their customer codes.

    `sheets` must contain the `key` columns plus `month`, `voucher_no` and `voucher_date`.
    """
    headers = sheets.select(*key, "month", "voucher_no", "voucher_date")
    debits = receivables.withColumnRenamed("gross_rank", "row_no")
    lines = lookup_join(post_receivables(debits, headers.select(*key)), headers, key)
    return lines.select("*", line_summary(F.col("month")))


class Closing:
    """The closing outputs for the sheets in a split; see also `build_sheet_voucher_lines`.

    Every table is derived from the split's `detail_lines` and the ranked ledgers, which are both
    materialized once. Pass `lines` to reuse lines that are already stored. `carried` lists non-null
    outline columns to propagate to the ledgers and every table derived from them.
    """

    def __init__(
        self,
        split: SheetSplit,
        customers: CustomerSource,
        lines: DataFrame | None = None,
        carried: Sequence[str] = (),
    ):
        self.split = split
        self.key = [*split.sheet, *carried]
        self.lines = materialize(split.detail_lines()) if lines is None else lines
        totals = aggregate_ledgers(self.lines, split.sheet)
        if carried:
            totals = lookup_join(totals, split.outline.select(*self.key), split.sheet)
        is_archive = isinstance(customers, DataFrame)
        totals = with_code(totals, customers) if is_archive else customers(totals)
        ranked = rank_by_gross(totals, [*split.sheet, "ledger"], sized_by=self.lines)
        self.ledgers = materialize(ranked)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to write alongside the details, keyed by name."""
        return {
            "receivables": self.receivables(),
            "payables": self.payables(),
            "vouchers": self.vouchers(),
            "unmatched_customers": self.unmatched_customers(),
            "rejected_measures": rejected_measures(self.lines, self.split.sheet),
        }

    def details(self) -> DataFrame:
        return self.lines.unionByName(self.split.totals_rows(self.lines))

    def receivables(self) -> DataFrame:
        return self.ledgers.where(F.col("ledger") == RECEIVABLE).drop("ledger")

    def payables(self) -> DataFrame:
        return self.ledgers.where(F.col("ledger") == PAYABLE).drop(
            "ledger", "customer_code"
        )

    def vouchers(self) -> DataFrame:
        """Return the voucher lines formatted for the import template."""
        lines = build_sheet_voucher_lines(
            self.split.outline, self.receivables(), self.key
        )
        return fill_template(lines, self.key, CLOSING_STYLE)

    def unmatched_customers(self) -> DataFrame:
        unmatched = self.receivables().where(F.col("customer_code").isNull())
        return unmatched.select(*self.key, "party_name", *AMOUNT_COLUMNS, "gross_rank")

    def report(self, requests: DataFrame) -> DataFrame:
        """Join outlined requests to their sheet's CLOSING_METRICS (null if it was not closed)."""
        sheet_key = list(self.split.sheet)
        is_sale = F.col("ledger") == RECEIVABLE
        gross, net, tax = (
            sum_money(F.when(is_sale, F.col(name))) for name in AMOUNT_COLUMNS
        )
        metrics = (
            self.ledgers.unionByName(
                self.split.outline.select(*sheet_key), allowMissingColumns=True
            )
            .groupBy(*sheet_key)
            .agg(
                sum_counts("line_count").alias("line_count"),
                F.count_if(is_sale).alias("receivable_count"),
                F.count_if(~is_sale).alias("payable_count"),
                F.count_if(is_sale & F.col("customer_code").isNull()).alias(
                    "unmatched_count"
                ),
                gross.alias("debit_total"),
                cast_to_total(net + tax).alias("credit_total"),
            )
        )
        return requests.drop("blocks", "sections").join(metrics, sheet_key, "left")
