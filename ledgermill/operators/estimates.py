"""Cross-company statistics, using mergeable sketches where exact results would require a sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_invoice_line, ledger
from ledgermill.functions.money import LINE_AMOUNT_TYPE

# 2**14 registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# This size keeps the quantile rank error within about 0.05% of the group size.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FREQUENCY_THRESHOLD_PER_THOUSAND = 5


def estimate_distinct_parties(invoice_lines: DataFrame) -> DataFrame:
    """Estimate the distinct party count per ledger by month, by year and overall ('all').

    The lines are scanned once to build monthly HLL sketches, which are merged for longer spans.
    """
    # Hash the names, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("party_name"), DISTINCT_SKETCH_BITS)
    time_spans = F.array(
        F.date_format("acct_month", "yyyy-MM"),
        F.date_format("acct_month", "yyyy"),
        F.lit("all"),
    )
    return (
        invoice_lines.where(is_invoice_line())
        .groupBy(ledger(), "acct_month")
        .agg(F.count("*").alias("line_count"), sketch.alias("parties"))
        .withColumn("time_span", F.explode(time_spans))
        .groupBy("ledger", "time_span")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("parties")).alias("party_estimate"),
        )
    )


def estimate_amount_quantiles(invoice_lines: DataFrame) -> DataFrame:
    """Estimate quantiles of the gross total per month and invoice type.

    The KLL sketch stores integer cents, so every quantile is an amount present in the data.
    """
    cents = (F.col("gross_total") * 100).cast("bigint")
    sketches = (
        invoice_lines.where(is_invoice_line() & F.col("gross_total").isNotNull())
        .groupBy("acct_month", "invoice_type")
        .agg(
            F.count("*").alias("line_count"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("amounts"),
        )
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank)).cast(
            "decimal(20,0)"
        )
        / 100
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(
        {name: amount.cast(LINE_AMOUNT_TYPE) for name, amount in quantiles.items()}
    ).drop("amounts")


def find_frequent_parties(
    invoice_lines: DataFrame,
    threshold_per_thousand: int = FREQUENCY_THRESHOLD_PER_THOUSAND,
) -> DataFrame:
    """Find the parties with at least the given share of their ledger's lines, using exact counts.

    Partial aggregation reduces a frequent name to one row per task before the shuffle, so no
    sketch is needed.
    """
    lines = invoice_lines.where(is_invoice_line()).select(ledger(), "party_name")
    ledger_counts = lines.groupBy("ledger").agg(F.count("*").alias("ledger_lines"))
    return (
        lines.groupBy("ledger", "party_name")
        .agg(F.count("*").alias("line_estimate"))
        .join(F.broadcast(ledger_counts), "ledger")
        .where(
            F.col("line_estimate") * 1000
            >= F.col("ledger_lines") * threshold_per_thousand
        )
        .select("ledger", "party_name", "ledger_lines", "line_estimate")
    )
