"""Streaming feeds that process invoice lines as they are loaded.

There are no watermarks, because late lines for long-closed months still count. Aggregations are
the only stateful operators used, since they partially aggregate before the shuffle. The others
would send every row of a hot key to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_invoice_line, is_sales_line
from ledgermill.functions.money import sum_measures, sum_money
from ledgermill.operators.joins import lookup_join, prefilter_by_keys
from ledgermill.operators.matching import unmatched, with_code
from ledgermill.sources.results import Run
from ledgermill.sources.scratch import materialize
from ledgermill.streaming.publishing import (
    Feed,
    StaticTableLoader,
    union_with_stored_rows,
)
from ledgermill.vocabulary import COMPANY_MONTH_KEY

# Lines that match on these columns record the same invoice.
ENTRY_COLUMNS = (
    "company_id",
    "invoice_type",
    "party_name",
    "invoice_no",
    "gross_total",
)
# For example, January's lines are overdue from the first of March.
MONTHS_UNTIL_OVERDUE = 2

# A hash of ENTRY_COLUMNS, plus the subset of those columns included in the output.
_ENTRY_KEY = ("entry", "company_id", "gross_total")


def build_receivables_feed(
    invoice_lines: DataFrame, load_customers: StaticTableLoader
) -> Feed:
    """Build a feed that upserts each company's monthly `receivables` with their customer codes."""
    key = [*COMPANY_MONTH_KEY, "party_name"]
    totals = (
        invoice_lines.where(is_sales_line())
        .groupBy(*key)
        .agg(*sum_measures(), F.max("loaded_at").alias("last_loaded_at"))
    )

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        receivables = with_code(batch_df, load_customers()).fillna(
            {"customer_code": ""}
        )
        run.update("receivables", receivables, key)

    return Feed("receivables", totals, write_batch)


def build_daily_intake_feed(invoice_lines: DataFrame) -> Feed:
    """Build the `daily_intake` feed: total and overdue line counts and gross by load date."""
    load_day = F.col("loaded_at").cast("date")
    gross = F.col("gross_total")
    is_overdue = load_day >= F.add_months("acct_month", MONTHS_UNTIL_OVERDUE)
    key = ["load_day", "invoice_type"]
    daily_totals = (
        invoice_lines.where(is_invoice_line())
        .withColumn("load_day", load_day)
        .groupBy(*key)
        .agg(
            F.count("*").alias("line_count"),
            sum_money(gross).alias("gross_total"),
            F.count_if(is_overdue).alias("overdue_lines"),
            sum_money(F.when(is_overdue, gross)).alias("overdue_gross"),
        )
    )
    return Feed(
        "intake", daily_totals, lambda run, df: run.update("daily_intake", df, key)
    )


def build_unmatched_alerts_feed(
    invoice_lines: DataFrame, load_customers: StaticTableLoader
) -> Feed:
    """Build a feed that appends to `alerts` the first time a company bills an unmatched name."""
    key = ["company_id", "party_name"]

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        party_names = batch_df.groupBy(*key).agg(
            F.min("line_id").alias("line_id"),
            F.min_by("acct_month", "line_id").alias("acct_month"),
        )
        alerts = unmatched(party_names, load_customers())
        if run.folder.has("alerts"):
            existing_alerts = prefilter_by_keys(
                run.folder.read("alerts"), batch_df, key
            )
            alerts = alerts.join(existing_alerts, key, "left_anti")
        run.append("alerts", alerts)

    sales = invoice_lines.where(is_sales_line()).select(*key, "line_id", "acct_month")
    return Feed("alerts", sales, write_batch)


def build_duplicate_entries_feed(invoice_lines: DataFrame) -> Feed:
    """Build a feed that records duplicate lines and their `original_line_id` in `double_entries`.

    The state store retains the line of every entry seen once and emits it in the batch where a
    duplicate arrives. A batch therefore reads only the two tables of duplicated entries, never the
    full line history. `originals` holds the earliest line of each. If an even earlier line arrives
    late, it becomes the original, and the previous original and its duplicates are remapped to it.
    """
    entry_hash = F.unhex(F.sha2(F.to_json(F.struct(*ENTRY_COLUMNS)), 256))
    numbered_lines = invoice_lines.where(
        is_invoice_line() & F.col("invoice_no").rlike("[0-9]")
    )
    lines = numbered_lines.withColumn("entry", entry_hash).select(
        *_ENTRY_KEY, "loaded_at", "line_id"
    )
    # Track both min and max so the first-seen line is retained even if the clock moves backwards.
    duplicate_markers = (
        lines.withColumn("batch_time", F.current_timestamp())
        .withColumn("arrival", F.struct("batch_time", "loaded_at", "line_id"))
        .groupBy(*_ENTRY_KEY)
        .agg(F.min("arrival").alias("first"), F.max("arrival").alias("last"))
        .where(F.col("first") != F.col("last"))
        .select(*_ENTRY_KEY, F.inline(F.array("first", "last")))
        .select(*lines.columns, F.lit(True).alias("is_repeated"))
    )

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        duplicate_keys = batch_df.where("is_repeated").select("entry")
        candidates = lookup_join(
            batch_df.drop("is_repeated"), duplicate_keys, ["entry"], "left_semi"
        )
        _upsert_originals_and_duplicates(run, materialize(candidates))

    lines_with_markers = lines.unionByName(duplicate_markers, allowMissingColumns=True)
    return Feed("double_entries", lines_with_markers, write_batch)


def _upsert_originals_and_duplicates(run: Run, candidates: DataFrame) -> None:
    """Upsert candidate lines into `originals` and `double_entries`; some may already be stored."""
    all_candidates = union_with_stored_rows(run, "originals", candidates, ["entry"])
    earliest = all_candidates.groupBy(*_ENTRY_KEY).agg(
        F.min(F.struct("loaded_at", "line_id")).alias("first")
    )
    run.update("originals", earliest.select(*_ENTRY_KEY, "first.*"), ["entry"])
    originals = run.written("originals").select(
        "entry", F.col("line_id").alias("original")
    )
    # Each line defaults to being its own original until it is identified as a duplicate.
    lines = all_candidates.select(
        *_ENTRY_KEY, "line_id", F.col("line_id").alias("original_line_id")
    )
    remapped = (
        lookup_join(
            union_with_stored_rows(run, "double_entries", lines, ["entry"]),
            originals,
            ["entry"],
        )
        .where(F.col("original_line_id") != F.col("original"))
        .select(*_ENTRY_KEY, "line_id", F.col("original").alias("original_line_id"))
    )
    run.update("double_entries", remapped.distinct(), ["entry", "line_id"])
