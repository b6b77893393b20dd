"""Group customers by parent name or shared aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.money import cast_to_total, null_to_zero
from ledgermill.functions.text import empty_to_null
from ledgermill.operators.graphs import (
    find_roots,
    connected_components,
    sum_descendants,
)
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.matching import explode_aliases, aggregate_sales_by_entry
from ledgermill.sources.scratch import materialize


def build_parent_edges(customers: DataFrame) -> DataFrame:
    """Return `node` and `parent` entry ids, resolving each parent name to its oldest entry."""
    parent_ids = customers.groupBy(F.col("full_name").alias("parent_name")).agg(
        F.min("entry_id").alias("parent")
    )
    parent_name = F.col("parent_name")
    children = customers.where(
        (parent_name != "") & ~parent_name.eqNullSafe(F.col("full_name"))
    )
    edges = lookup_join(children, parent_ids, ["parent_name"], "inner")
    return edges.select(F.col("entry_id").alias("node"), "parent")


def find_ultimate_parents(customers: DataFrame) -> DataFrame:
    """Find each entry's root, group name and depth; set `in_loop` if its chain reaches a cycle."""
    node_roots = find_roots(materialize(build_parent_edges(customers)))
    is_root = F.col("node").isNull()
    hierarchy = customers.join(
        node_roots, F.col("entry_id") == F.col("node"), "left"
    ).select(
        "party_code",
        F.when(is_root, F.col("entry_id")).otherwise(F.col("root")).alias("root"),
        F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
    )
    root_lookup = customers.select(
        F.col("entry_id").alias("root"),
        F.col("party_code").alias("top_code"),
        F.coalesce(empty_to_null("parent_name"), "full_name").alias("group_name"),
    )
    return lookup_join(hierarchy, root_lookup, ["root"]).select(
        "party_code",
        "top_code",
        "group_name",
        "depth",
        F.col("root").isNull().alias("in_loop"),
    )


def roll_up_sales(invoice_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each entry's own sales, plus its member count and sales including subsidiaries."""
    nodes = materialize(
        customers.join(
            aggregate_sales_by_entry(invoice_lines, customers), "entry_id", "left"
        )
        .select(
            F.col("entry_id").alias("node"),
            "party_code",
            cast_to_total("gross_total").alias("own_gross"),
        )
        .join(build_parent_edges(customers), "node", "left")
    )
    weighted_nodes = nodes.select(
        "node",
        "parent",
        F.lit(1).alias("member_count"),
        F.col("own_gross").alias("group_gross"),
    )
    group_totals = sum_descendants(weighted_nodes, ["member_count", "group_gross"])
    return nodes.join(group_totals, "node").select(
        "party_code",
        "own_gross",
        "member_count",
        cast_to_total("group_gross").alias("group_gross"),
    )


def cluster_entries(archive: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each entry's cluster `root` (oldest entry id), the root's code and the cluster size."""
    members = connected_components(edges)
    non_root_counts = members.groupBy("root").agg(F.count("*").alias("others"))
    clusters = archive.select(
        F.col("entry_id").alias("root"), F.col("party_code").alias("cluster_code")
    ).join(non_root_counts, "root")
    entries_with_root = archive.join(
        members, F.col("entry_id") == F.col("node"), "left"
    ).withColumn("root", F.coalesce("root", "entry_id"))
    return lookup_join(entries_with_root, clusters, ["root"]).select(
        *archive.columns,
        "root",
        F.coalesce("cluster_code", "party_code").alias("cluster_code"),
        (null_to_zero("others") + 1).alias("cluster_size"),
    )


def cluster_by_alias(customers: DataFrame) -> DataFrame:
    """Cluster entries that share aliases, directly or transitively.

    Linking each entry to the oldest entry with the same alias yields the same connected components
    as linking all pairs.
    """
    aliases = explode_aliases(customers).select("party_name", "entry_id")
    shared_aliases = (
        aliases.groupBy("party_name")
        .agg(F.min("entry_id").alias("oldest"), F.count("*").alias("bearers"))
        .where(F.col("bearers") > 1)
    )
    edges = lookup_join(aliases, shared_aliases, ["party_name"], "inner").select(
        "entry_id", "oldest"
    )
    return cluster_entries(customers, edges).select(
        "party_code", "cluster_code", "cluster_size"
    )
