"""Relationships between archive entries: company hierarchies, shared aliases, near duplicates."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.jobs.archives import merge_duplicates
from ledgermill.operators import company_groups
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.similarity import find_near_duplicates
from ledgermill.sources.archives import read_archives, read_customers
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import read_table
from ledgermill.vocabulary import ARCHIVE_ENTRY_KEY, NAME_FIELDS


def ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's ultimate parent, unless its parent chain contains a cycle.

    An entry's parent is the oldest entry whose full name matches its parent name. `group_name`
    also covers root companies that have no entry. A cycle is a data error in the archive.
    """
    return company_groups.find_ultimate_parents(read_customers(spark, data_dir))


def group_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's direct sales and its rolled-up total including subsidiaries.

    This measures exposure to a company group. Each subsidiary is counted once, at any depth, and
    sales are summed across all companies and months.
    """
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    return company_groups.roll_up_sales(invoice_lines, read_customers(spark, data_dir))


def alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer entries into connected components linked by shared aliases.

    Changing a name can affect matches across a cluster, so clean up one cluster at a time. Each
    cluster is identified by the code of its oldest entry.
    """
    return company_groups.cluster_by_alias(read_customers(spark, data_dir))


def near_duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of entries whose full names are within an edit distance of one.

    These are likely duplicates of the same party. Names are compared within each archive, ignoring
    case, whitespace and bracket width.
    """
    return find_near_duplicates(read_archives(spark, data_dir))


def archive_merge_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated archives and return each original code with its surviving entry.

    Entries whose names are equal or differ by one typo are merged into the oldest, unless reviews
    or short names conflict anywhere in their cluster; see `disputed_entries`. The output is a
    proposal and does not replace the live archives. `retired_names` lets old spellings still match.
    """
    results = ResultFolder.at(spark, output_dir)
    reviews = read_table(spark, data_dir, "match_reviews")
    merge_duplicates(read_archives(spark, data_dir), reviews, results)
    merged = results.read("merged_archives").withColumnRenamed(
        "party_code", "surviving_code"
    )
    return lookup_join(
        results.read("code_map"), merged, ["party_kind", "surviving_code"]
    ).select(
        *ARCHIVE_ENTRY_KEY,
        "surviving_code",
        "is_retired",
        *NAME_FIELDS,
        "merged_entries"
    )
