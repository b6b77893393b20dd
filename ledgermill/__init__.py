"""Invoice bookkeeping on Spark: from raw monthly sheets to ledgers and journal vouchers."""

__version__ = "0.1.0"
