"""Entity resolution: merge archive entries that refer to the same party."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.text import clean_name, empty_to_null
from ledgermill.operators.graphs import connected_components
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.matching import explode_aliases, unmatched
from ledgermill.operators.similarity import get_distinct_names, name_key
from ledgermill.operators.typos import PAIR_KEY, build_typo_edges
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import ARCHIVE_ENTRY_KEY, CUSTOMER, NAME_FIELDS


def find_survivors(archives: DataFrame, reviews: DataFrame) -> DataFrame:
    """Assign each entry a `surviving_code`: the code of its party's oldest entry.

    Entries belong to the same party if their cleaned full names are equal or differ by a typo,
    directly or transitively. For names at edit distance 1, reviewer verdicts override the fuzzy
    match in either direction.

    A cluster's `dispute` is 'short_names' if it has conflicting short names, or 'verdict' if it
    contains a pair that reviewers rejected. Either implies a false positive, so all of its fuzzy
    matches are dropped and only equal names and confirmed pairs are merged. If a resulting cluster
    still contradicts a verdict, none of its entries are merged.
    """
    short_name = empty_to_null(clean_name("short_name"))
    short_name_aggs = F.min(short_name).alias("short_name"), F.max(short_name).alias(
        "last_short_name"
    )
    names = materialize(get_distinct_names(archives, *short_name_aggs))
    verdicts = materialize(_aggregate_review_votes(archives, reviews))
    names = names.withColumn("node", name_key())
    reviewed_pairs = materialize(_find_reviewed_one_edit_pairs(names, verdicts))
    confirmed_edges = (
        reviewed_pairs.where("verdict > 0").select(*PAIR_KEY).toDF("node", "other")
    )
    edges = confirmed_edges.union(
        build_typo_edges(names, denied=reviewed_pairs.where("verdict < 0"))
    )
    initial_clusters = _assign_clusters(names, edges, verdicts)
    resolved_names = initial_clusters.where("dispute is null")
    if not (disputed_names := initial_clusters.where("dispute is not null")).isEmpty():
        retained_edges = confirmed_edges.join(disputed_names, "node", "left_semi")
        names_to_recluster = disputed_names.drop("root").withColumnRenamed(
            "dispute", "first_dispute"
        )
        reclustered_names = _assign_clusters(
            names_to_recluster, retained_edges, verdicts
        ).withColumns(
            {
                "root": F.when(~F.col("dispute").eqNullSafe("verdict"), F.col("root")),
                "dispute": F.col("first_dispute"),
            }
        )
        resolved_names = resolved_names.unionByName(
            reclustered_names.drop("first_dispute")
        )

    codes = archives.withColumnRenamed("entry_id", "name_id").select(
        name_key(), "party_code"
    )
    survivor_lookup = lookup_join(
        resolved_names, codes.toDF("root", "surviving_code"), ["root"]
    )
    survivor_lookup = survivor_lookup.select(
        "party_kind", "name", "surviving_code", "dispute"
    )
    cleaned_entries = archives.withColumn("name", clean_name("full_name"))
    surviving_code = F.coalesce("surviving_code", "party_code").alias("surviving_code")
    return lookup_join(cleaned_entries, survivor_lookup, ["party_kind", "name"]).select(
        *ARCHIVE_ENTRY_KEY, "entry_id", *NAME_FIELDS, surviving_code, "dispute"
    )


def merge_entries(survivors: DataFrame) -> DataFrame:
    """Merge each party's entries into the oldest, filling missing names from the next oldest.

    A parent name that refers to a retired entry's full name is updated to the survivor's full name.
    """

    def oldest_non_empty(field: str) -> Column:
        non_empty_value = F.min_by(field, F.when(F.col(field) != "", F.col("entry_id")))
        return F.coalesce(non_empty_value, F.min_by(field, "entry_id")).alias(field)

    survivor_key = ["party_kind", "surviving_code"]
    parent_key = ["party_kind", "parent_name"]
    merged = survivors.groupBy(
        "party_kind", F.col("surviving_code").alias("party_code")
    ).agg(
        F.min("entry_id").alias("entry_id"),
        *map(oldest_non_empty, NAME_FIELDS),
        F.count("*").alias("merged_entries"),
    )
    retired = (
        survivors.where("party_code <> surviving_code")
        .select(*survivor_key, "full_name")
        .distinct()
    )
    new_names = survivors.select(*ARCHIVE_ENTRY_KEY, "full_name").toDF(
        *survivor_key, "new_name"
    )
    parent_renames = lookup_join(
        retired.toDF(*survivor_key, "parent_name"), new_names, survivor_key
    ).drop("surviving_code")
    return (
        lookup_join(merged, parent_renames, parent_key)
        .withColumn("parent_name", F.coalesce("new_name", "parent_name"))
        .select(*merged.columns)
    )


def retired_names(survivors: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the aliases missing from the merged archives, as entries with the survivor's code.

    Every name that matched before the merge still matches the union of this result and `merged`.
    """
    alias_lookup = (
        explode_aliases(survivors)
        .groupBy("party_kind", "party_name")
        .agg(
            F.min_by("surviving_code", "entry_id").alias("party_code"),
            F.min("entry_id").alias("entry_id"),
        )
    )
    return unmatched(alias_lookup, merged).withColumnRenamed("party_name", "full_name")


def _assign_clusters(
    names: DataFrame, edges: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Add the `root` of each name's cluster and the cluster's `dispute` reason, if any."""
    clustered_names = materialize(
        names.join(connected_components(edges), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    # A rejected pair of identical names is a conflict only if multiple entries have that name.
    verdict_conflicts = (
        verdicts.where("verdict < 0")
        .withColumn("name", F.explode(F.array_distinct("pair")))
        .join(clustered_names, ["party_kind", "name"])
        .groupBy("root", "pair")
        .agg(F.count("*").alias("names"), F.sum("entries").alias("entries"))
        .where("names = 2 or (pair[0] = pair[1] and entries > 1)")
        .select("root", F.lit("verdict").alias("dispute"))
    )
    short_name_conflicts = (
        clustered_names.groupBy("root")
        .agg((F.min("short_name") < F.max("last_short_name")).alias("differ"))
        .where("differ")
        .select("root", F.lit("short_names"))
    )
    disputes = (
        verdict_conflicts.union(short_name_conflicts)
        .groupBy("root")
        .agg(F.max("dispute").alias("dispute"))
    )
    return materialize(lookup_join(clustered_names, disputes, ["root"]))


def _aggregate_review_votes(archives: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the net reviewer vote (yes minus no) for each `pair` of written and full names."""
    customers = archives.where(F.col("party_kind") == CUSTOMER)
    valid_reviews = reviews.where(
        F.col("same_party").isin(0, 1) & F.col("written_name").isNotNull()
    )
    pair = F.sort_array(F.array(clean_name("written_name"), clean_name("full_name")))
    return (
        lookup_join(valid_reviews, customers, ["party_code"], "inner")
        .groupBy("party_kind", pair.alias("pair"))
        .agg(F.sum(F.col("same_party") * 2 - 1).alias("verdict"))
    )


def _find_reviewed_one_edit_pairs(names: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the node keys and verdict of each reviewed archive name pair at edit distance 1."""
    pair = F.col("pair")
    one_edit_pairs = verdicts.where(F.levenshtein(pair[0], pair[1], 1) == 1)
    return (
        lookup_join(
            one_edit_pairs.withColumn("name", F.explode(pair)),
            names,
            ["party_kind", "name"],
            "inner",
        )
        .groupBy("party_kind", "pair", "verdict")
        .agg(F.min("node").alias("a_key"), F.max("node").alias("b_key"))
        .where("a_key <> b_key")
        .select(*PAIR_KEY, "verdict")
    )
