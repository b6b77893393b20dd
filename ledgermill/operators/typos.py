"""Build a sparse graph of names that differ by a typo, without enumerating all pairs.

Names that differ only at the same position form a substitution group, which is split into subgroups
(the `circle` column) by short name. One more subgroup contains the whole group; its edges start at
names without a short name, as these are compatible with any other. Each subgroup is connected to
one hub: the name with the fewest pairs denied by clerks. Names whose pair with the hub is denied
also become hubs, which preserves indirect paths around a denied edge. A group of n names with no
denied pairs therefore needs fewer than 2n edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.money import null_to_zero
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.similarity import (
    generate_single_deletions,
    filter_one_edit_pairs,
)
from ledgermill.sources.scratch import materialize

# In shorter names, a one-character difference is more likely a different party than a typo.
MIN_TYPO_NAME_LENGTH = 6
# Numerals distinguish branches and sites, so a differing numeral is not treated as a typo.
NUMERALS = "0-9〇一二三四五六七八九十"

PAIR_KEY = ("a_key", "b_key")


def build_typo_edges(names: DataFrame, denied: DataFrame) -> DataFrame:
    """Return name key pairs with the same connected components as all typo pairs not in `denied`.

    `names` is the output of `get_distinct_names` with a `short_name` column. A typo pair is two
    names that are one edit apart, meet the minimum length, have the same numerals and do not have
    conflicting short names.
    """
    denied = denied.select(*PAIR_KEY).union(denied.select(*reversed(PAIR_KEY)))
    variants = materialize(
        _find_shared_deletions(names.where(F.length("name") >= MIN_TYPO_NAME_LENGTH))
    )
    deletions = variants.where("cut > 0")
    originals = variants.where("cut = 0")
    pairs = (
        _join_name_pairs(deletions, originals, "rest")
        .union(_find_substitution_pairs(deletions, denied))
        .distinct()
    )
    return (
        filter_one_edit_pairs(pairs.join(denied, list(PAIR_KEY), "left_anti"), names)
        .where(F.coalesce(F.col("a.short_name") == F.col("b.short_name"), F.lit(True)))
        .where(_extract_numerals("a.name") == _extract_numerals("b.name"))
        .select(*PAIR_KEY)
    )


def _find_shared_deletions(names: DataFrame) -> DataFrame:
    """Return the deletion variants that occur more than once among names with the same numerals."""
    variants = generate_single_deletions(
        names, "short_name", _extract_numerals("name").alias("numerals")
    ).select("key", "cut", "short_name", F.xxhash64("rest", "numerals").alias("rest"))
    shared_hashes = materialize(
        variants.groupBy("rest").count().where("count > 1").drop("count")
    )
    return lookup_join(variants, shared_hashes, ["rest"], "left_semi")


def _find_substitution_pairs(variants: DataFrame, denied: DataFrame) -> DataFrame:
    """Pair each name with the hubs of its subgroups."""
    short_names = F.array_distinct(F.array("short_name", F.lit(None)))
    memberships = variants.withColumn("common", F.explode(short_names)).select(
        "key",
        F.xxhash64("rest", "cut", "common").alias("circle"),
        F.col("common").eqNullSafe(F.col("short_name")).alias("may_be_hub"),
    )
    denied_edges = denied.toDF("key", "opponent")
    primary_hubs = (
        memberships.where("may_be_hub")
        .join(denied_edges.groupBy("key").count(), "key", "left")
        .groupBy("circle")
        .agg(F.min(F.struct(null_to_zero("count"), "key"))["key"].alias("key"))
    )
    secondary_hubs = primary_hubs.join(denied_edges, "key").select("circle", "opponent")
    return _join_name_pairs(memberships, primary_hubs.union(secondary_hubs), "circle")


def _join_name_pairs(rows: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    sides = [
        df.select(join_key, F.col("key").alias(alias))
        for df, alias in zip((rows, lookup), PAIR_KEY)
    ]
    return (
        lookup_join(*sides, [join_key], "inner")
        .where("a_key <> b_key")
        .select(*PAIR_KEY)
    )


def _extract_numerals(column_name: str) -> Column:
    return F.regexp_replace(column_name, f"[^{NUMERALS}]", "")
