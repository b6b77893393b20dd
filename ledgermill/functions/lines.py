"""Expressions that classify invoice rows by their `party_name` and `invoice_type`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.vocabulary import (
    CUSTOMER,
    PAYABLE,
    RECEIVABLE,
    SALES_TYPES,
    SUPPLIER,
    TOTALS_LABEL,
)


def is_invoice_line() -> Column:
    """Return whether the row is an invoice line: it has a party name and is not a totals row."""
    return F.col("party_name").isNotNull() & (F.col("party_name") != TOTALS_LABEL)


def is_sale() -> Column:
    """Return whether the row belongs to one of the two sales sections."""
    return F.col("invoice_type").isin(*SALES_TYPES)


def is_sales_line() -> Column:
    """Return whether the row is an invoice line in a sales section."""
    return is_invoice_line() & is_sale()


def ledger() -> Column:
    """Derive the `ledger` column: receivable for sales, payable for purchases."""
    return F.when(is_sale(), RECEIVABLE).otherwise(PAYABLE).alias("ledger")


def party_kind() -> Column:
    """Derive the `party_kind` column: customer for sales, supplier for purchases."""
    return F.when(is_sale(), CUSTOMER).otherwise(SUPPLIER).alias("party_kind")
