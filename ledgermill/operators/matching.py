"""Resolve party names on invoices to archive codes.

A name matches an entry if it exactly equals one of the entry's aliases: its full, short or parent
name. If several entries match, the oldest is used. Aliases are exploded and deduplicated before
being joined to invoices, so the match is an equi-join and shared aliases cause no fan-out.

An archive is either the table for one party kind or the union of both with a `party_kind` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_invoice_line, is_sales_line, party_kind
from ledgermill.functions.money import sum_measures, sum_money_columns
from ledgermill.functions.text import or_empty
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ledgers import rank_by_gross, receivables
from ledgermill.vocabulary import COMPANY_MONTH_KEY, NAME_FIELDS


def explode_aliases(archive: DataFrame) -> DataFrame:
    """Explode each entry into one row per distinct non-empty alias, added as `party_name`."""
    aliases = F.array_distinct(F.array(*_name_fields(archive)))
    return archive.withColumn("party_name", F.explode(aliases)).where(
        F.col("party_name") != ""
    )


def with_code(
    rows: DataFrame, archive: DataFrame, name: str = "customer_code"
) -> DataFrame:
    """Add the archive code matching each row's `party_name`, or null if there is no match."""
    join_key = _alias_key(archive)
    return lookup_join(
        rows,
        explode_aliases(archive)
        .groupBy(*join_key)
        .agg(_oldest_entry_value("party_code").alias(name)),
        join_key,
    )


def unmatched(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the rows whose `party_name` has no match in the archive."""
    join_key = _alias_key(archive)
    unmatched_rows = lookup_join(
        rows,
        explode_aliases(archive).select(*join_key).distinct(),
        join_key,
        "left_anti",
    )
    return unmatched_rows.select(*rows.columns)


def explain_matches(lines: DataFrame, archive: DataFrame, code_col: str) -> DataFrame:
    """Return each distinct name with its code, matched alias field and number of candidates."""
    matched_on = F.coalesce(
        *[
            F.when(F.col(field) == F.col("party_name"), field)
            for field in _name_fields(archive)
        ]
    )
    alias_lookup = (
        explode_aliases(archive)
        .groupBy("party_name")
        .agg(
            _oldest_entry_value("party_code").alias(code_col),
            _oldest_entry_value(matched_on).alias("matched_on"),
            F.count("*").alias("candidate_count"),
        )
    )
    names = lines.select("party_name").distinct()
    return names.join(alias_lookup, "party_name", "left").fillna(
        {code_col: "", "candidate_count": 0}
    )


def find_ambiguous_aliases(archives: DataFrame) -> DataFrame:
    """Find aliases shared by multiple entries.

    `shadowed` means an older entry's short or parent name takes precedence over a full-name match.
    """
    is_full_name = F.col("full_name").eqNullSafe(F.col("alias_name"))
    return (
        explode_aliases(archives)
        .withColumnRenamed("party_name", "alias_name")
        .groupBy("party_kind", "alias_name")
        .agg(
            F.count("*").alias("entry_count"),
            _oldest_entry_value("party_code").alias("chosen_code"),
            F.count_if(is_full_name).alias("full_name_count"),
            (F.bool_or(is_full_name) & ~_oldest_entry_value(is_full_name)).alias(
                "shadowed"
            ),
        )
        .where(F.col("entry_count") > 1)
    )


def rank_unmatched_names(invoice_lines: DataFrame, archives: DataFrame) -> DataFrame:
    """Rank the names missing from each archive by gross total across all companies and months."""
    party_key = ["party_kind", "party_name"]
    name_totals = (
        invoice_lines.where(is_invoice_line())
        .groupBy(party_kind(), "party_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("company_id").alias("company_count"),
            F.min("acct_month").alias("first_month"),
            F.max("acct_month").alias("last_month"),
            *sum_money_columns("gross_total"),
        )
    )
    unmatched_names = name_totals.join(
        explode_aliases(archives).select(*party_key).distinct(), party_key, "left_anti"
    )
    return rank_by_gross(unmatched_names, ["party_kind"]).withColumnRenamed(
        "gross_rank", "backlog_rank"
    )


def aggregate_receivables_by_code(
    invoice_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum receivables across all spellings of a customer; unmatched names share an empty code."""
    customer_lookup = (
        explode_aliases(customers)
        .groupBy("party_name")
        .agg(
            _oldest_entry_value("party_code").alias("party_code"),
            _oldest_entry_value("full_name").alias("full_name"),
        )
    )
    return (
        lookup_join(receivables(invoice_lines), customer_lookup, ["party_name"])
        .groupBy(
            *COMPANY_MONTH_KEY,
            or_empty("party_code").alias("customer_code"),
            "full_name",
        )
        .agg(F.count("*").alias("spelling_count"), *sum_measures())
    )


def aggregate_sales_by_entry(
    invoice_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum `gross_total` over the sales lines matched to each `entry_id`."""
    entry_lookup = (
        explode_aliases(customers)
        .groupBy("party_name")
        .agg(F.min("entry_id").alias("entry_id"))
    )
    matched_sales = receivables(invoice_lines, book=[]).join(entry_lookup, "party_name")
    return matched_sales.groupBy("entry_id").agg(*sum_money_columns("gross_total"))


def find_changed_matches(
    invoice_lines: DataFrame, old_archive: DataFrame, new_archive: DataFrame
) -> DataFrame:
    """Find customer names whose code changed between two archive snapshots, with voucher counts."""

    def build_code_lookup(archive: DataFrame, name: str) -> DataFrame:
        return (
            explode_aliases(archive)
            .groupBy("party_name")
            .agg(_oldest_entry_value("party_code").alias(name))
        )

    old_code = F.col("old_code")
    new_code = F.col("new_code")
    change_kind = (
        F.when(old_code.isNull(), "gained")
        .when(new_code.isNull(), "lost")
        .otherwise("moved")
    )
    changes = (
        build_code_lookup(old_archive, "old_code")
        .join(build_code_lookup(new_archive, "new_code"), "party_name", "full")
        .where(~old_code.eqNullSafe(new_code))
        .withColumn("change_kind", change_kind)
    )
    voucher_counts = (
        invoice_lines.where(is_sales_line())
        .groupBy("party_name")
        .agg(F.count_distinct(*COMPANY_MONTH_KEY).alias("voucher_count"))
    )
    return changes.join(voucher_counts, "party_name")


def _oldest_entry_value(value: Column | str) -> Column:
    return F.min_by(value, "entry_id")


def _name_fields(archive: DataFrame) -> list[str]:
    return [field for field in NAME_FIELDS if field in archive.columns]


def _alias_key(archive: DataFrame) -> list[str]:
    return (
        ["party_kind", "party_name"]
        if "party_kind" in archive.columns
        else ["party_name"]
    )
