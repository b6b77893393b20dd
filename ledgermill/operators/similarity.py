"""Exact edit distance joins between cleaned names.

Symmetric deletion avoids a cross join. Two names within k edits become equal after deleting at
most k characters from each, so they are joined on the hashes of these deletion variants and then
verified. Names that share a variant differ in only k characters, so their number is bounded by the
alphabet rather than the archive size, and common words such as 有限公司 do not create hot keys.

`cut` is the 1-based position of the deleted character, or 0 for no deletion, and `rest` is the
variant's hash. Spark's size estimates ignore the fan-out from exploding names into variants, so
these joins use a merge hint to prevent a broadcast.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_sales_line
from ledgermill.functions.text import clean_name
from ledgermill.operators.joins import lookup_join, prefilter_by_keys
from ledgermill.operators.matching import unmatched
from ledgermill.operators.partitioning import repartition_by_hash
from ledgermill.sources.scratch import materialize

# Entries that share a name are paired in salt buckets (tiles) of about this size per side.
ENTRIES_PER_TILE = 1000

SUGGESTION_DISTANCE = 2
# The number of two-character deletions is quadratic in the length, so longer names are split into
# segments. Two edits affect at most two segments; the others form the blocking key (`frame`).
LONGEST_SHORT_NAME = 32
SEGMENTS = 8
# Blocking keys with more entries than this use deletion variants of the two excluded segments.
MOST_ENTRIES_PER_FRAME = 100


def get_distinct_names(archives: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per `party_kind` and cleaned full `name`.

    `entries` is the number of entries with that name, and `name_id` is the ID of the oldest.
    """
    return (
        archives.groupBy("party_kind", clean_name("full_name").alias("name"))
        .agg(
            F.min("entry_id").alias("name_id"),
            F.count("*").alias("entries"),
            *aggregates,
        )
        .where(F.col("name") != "")
    )


def name_key() -> Column:
    """Return the composite key for `get_distinct_names`. IDs are only unique within an archive."""
    return F.struct("name_id", "party_kind")


def generate_single_deletions(names: DataFrame, *carried: Column | str) -> DataFrame:
    """Explode each name into its variants with at most one character deleted.

    Returns the name's `key`, the deleted position (`cut`), the variant's hash (`rest`) and the
    pass-through columns in `carried`.
    """
    name = F.col("name")
    return (
        repartition_by_hash(
            names.select(name_key().alias("key"), name, *carried), "key"
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(name))))
        .withColumn(
            "rest", F.xxhash64("key.party_kind", _delete_char_at(name, F.col("cut")))
        )
        .drop("name")
    )


def filter_one_edit_pairs(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Keep (`a_key`, `b_key`) pairs at edit distance 1, adding the names as structs `a` and `b`."""
    for side in ("a", "b"):
        name_lookup = names.select(name_key(), F.struct(*names.columns)).toDF(
            f"{side}_key", side
        )
        pairs = lookup_join(pairs, name_lookup, [f"{side}_key"], "inner")
    same_kind = F.col("a.party_kind") == F.col("b.party_kind")
    return pairs.where(same_kind & (F.levenshtein("a.name", "b.name", 1) == 1))


def find_one_edit_pairs(names: DataFrame) -> DataFrame:
    """Return unique pairs from `get_distinct_names` at edit distance 1, as structs `a` and `b`."""
    variants = generate_single_deletions(names).select("rest", "key", "cut")
    is_substitution = (F.col("a_cut") == F.col("b_cut")) & (
        F.col("a_key") < F.col("b_key")
    )
    is_insertion = (F.col("a_cut") > 0) & (F.col("b_cut") == 0)
    candidate_pairs = (
        variants.toDF("rest", "a_key", "a_cut")
        .hint("merge")
        .join(variants.toDF("rest", "b_key", "b_cut"), "rest")
        .where(is_substitution | is_insertion)
        .select("a_key", "b_key")
        .distinct()
    )
    return filter_one_edit_pairs(candidate_pairs, names).select(
        "a.party_kind", "a", "b"
    )


def find_near_duplicates(archives: DataFrame) -> DataFrame:
    """Return all entry pairs within an archive whose cleaned full names are at most one edit apart.

    The search runs on distinct names, and only the matches are joined back to their entries. That
    join is salted, so that the pairs of a very frequent name are spread across many tasks.
    """
    names = materialize(get_distinct_names(archives))
    name_struct = F.struct(*names.columns)
    exact_duplicates = names.where(F.col("entries") > 1).select(
        "party_kind", name_struct.alias("a"), name_struct.alias("b")
    )
    salted_entries = lookup_join(
        archives.withColumn("name", clean_name("full_name")),
        names,
        ["party_kind", "name"],
        "inner",
    ).select(
        "party_kind",
        "name_id",
        F.pmod(F.xxhash64("entry_id"), _tile_count(F.col("entries"))).alias("tile"),
        F.struct("entry_id", "party_code").alias("entry"),
    )
    pairs = find_one_edit_pairs(names).unionByName(exact_duplicates)
    for side in ("a", "b"):
        salts = F.sequence(F.lit(0), _tile_count(F.col(f"{side}.entries")) - 1)
        pairs = pairs.withColumn(f"{side}_tile", F.explode(salts))
    for side in ("a", "b"):
        join_key = ["party_kind", f"{side}_id", f"{side}_tile"]
        pairs = pairs.withColumn(f"{side}_id", F.col(f"{side}.name_id")).join(
            salted_entries.toDF(*join_key, f"{side}_entry").hint("merge"), join_key
        )
    names_differ = F.col("a_id") != F.col("b_id")
    return pairs.where(names_differ | (F.col("a_entry") < F.col("b_entry"))).select(
        "party_kind",
        F.least("a_entry", "b_entry")["party_code"].alias("older_code"),
        F.greatest("a_entry", "b_entry")["party_code"].alias("newer_code"),
        names_differ.cast("int").alias("edit_distance"),
    )


def suggest_entries(invoice_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """For each unmatched customer name, find the entry with the closest full name within two edits.

    Ties are broken by the oldest entry. The result is exact.
    """
    invoice_names = invoice_lines.where(is_sales_line()).select("party_name").distinct()
    unmatched_names = materialize(
        unmatched(invoice_names, customers)
        .withColumn("name", clean_name("party_name"))
        .where(F.col("name") != "")
        .withColumn("wanted_id", F.xxhash64("name"))
    )
    known = materialize(
        customers.groupBy(clean_name("full_name").alias("name"))
        .agg(F.min(F.struct("entry_id", "party_code", "full_name")).alias("oldest"))
        .where(F.col("name") != "")
        .select("name", "oldest.*")
    )
    queries = unmatched_names.select("name", "wanted_id").distinct()
    entries = known.withColumnRenamed("name", "known_name")
    candidates = lookup_join(
        _generate_candidate_pairs(queries, known), entries, ["entry_id"], "inner"
    )
    distance = F.levenshtein("name", "known_name", SUGGESTION_DISTANCE).alias(
        "edit_distance"
    )
    best_matches = (
        lookup_join(candidates, queries, ["wanted_id"], "inner")
        .where(distance >= 0)
        .groupBy("name")
        .agg(
            F.min(F.struct(distance, "entry_id", "party_code", "full_name")).alias(
                "best"
            )
        )
    )
    return lookup_join(unmatched_names, best_matches, ["name"], "inner").select(
        "party_name",
        F.col("best.party_code").alias("customer_code"),
        "best.full_name",
        "best.edit_distance",
    )


def _generate_candidate_pairs(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Return candidate (`wanted_id`, `entry_id`) pairs that include each query's best match."""
    length = F.length("name")
    deltas = range(-SUGGESTION_DISTANCE, SUGGESTION_DISTANCE + 1)
    delta_pairs = [
        (a, b) for a in deltas for b in deltas if abs(a) + abs(b) <= SUGGESTION_DISTANCE
    ]
    query_keys = _generate_blocking_keys(
        queries.where(length > LONGEST_SHORT_NAME), "wanted_id", delta_pairs
    )
    known_keys = _generate_blocking_keys(
        known.where(length > LONGEST_SHORT_NAME + deltas[0]), "entry_id", [(0, 0)]
    )
    query_keys = materialize(
        lookup_join(query_keys, known_keys.groupBy("frame").count(), ["frame"], "inner")
    )
    is_rare_key = F.col("count") <= MOST_ENTRIES_PER_FRAME
    blocking_pairs = lookup_join(
        query_keys.where(is_rare_key), known_keys.drop("name"), ["frame"], "inner"
    )

    def select_unsegmented(
        names: DataFrame, id_column: str, max_length: int
    ) -> DataFrame:
        return names.where(length <= max_length).select(
            id_column, F.lit(0).alias("frame"), "name"
        )

    hot_key_queries = query_keys.where(~is_rare_key).drop("count")
    deletion_pairs = _match_deletion_variants(
        select_unsegmented(queries, "wanted_id", LONGEST_SHORT_NAME).unionByName(
            hot_key_queries
        ),
        select_unsegmented(
            known, "entry_id", LONGEST_SHORT_NAME + deltas[-1]
        ).unionByName(
            lookup_join(
                known_keys,
                hot_key_queries.select("frame").distinct(),
                ["frame"],
                "left_semi",
            )
        ),
    )
    return (
        blocking_pairs.select("wanted_id", "entry_id").union(deletion_pairs).distinct()
    )


def _generate_blocking_keys(
    names: DataFrame, id_column: str, delta_pairs: list[tuple[int, int]]
) -> DataFrame:
    """For each pair of a name's segments, return their text (`name`) and a blocking key (`frame`).

    The key hashes the text outside the two segments. Each item in `delta_pairs` is a possible
    change in their lengths; segment boundaries are derived from the name before that change.
    """
    combinations_sql = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'a', {a}, 'b', {b})"
        for i, j in combinations(range(SEGMENTS), 2)
        for a, b in delta_pairs
    )
    i, j, a, b = map(F.col, "ijab")
    length = F.length("name")
    boundaries = [
        F.floor(segment * (length - a - b) / SEGMENTS).cast("int") + offset
        for segment, offset in ((i, 0), (i + 1, a), (j, a), (j + 1, a + b))
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        F.substr("name", start + 1, stop - start)
        for start, stop in pairwise([F.lit(0), *boundaries, length])
    )
    return names.selectExpr("*", f"inline(array({combinations_sql}))").select(
        id_column,
        F.xxhash64(length - a - b, i, j, prefix, middle, suffix).alias("frame"),
        F.concat_ws(" ", first_segment, second_segment).alias("name"),
    )


def _match_deletion_variants(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Return (`wanted_id`, `entry_id`) pairs that share a blocking key and a deletion variant.

    Variants have up to two deletions. Entries that differ only at the deleted positions are equally
    close via that variant, so only the oldest is kept. It is selected before the shuffle, after
    prefiltering to the variants that occur in `queries`.
    """
    query_variants = materialize(
        _generate_deletion_variants(queries, "wanted_id").select("rest", "wanted_id")
    )
    known_variants = (
        prefilter_by_keys(
            _generate_deletion_variants(known, "entry_id"), query_variants, ["rest"]
        )
        .groupBy("rest", "first_cut", "second_cut")
        .agg(F.min("entry_id").alias("entry_id"))
    )
    return lookup_join(
        query_variants, known_variants.hint("merge"), ["rest"], "inner"
    ).select("wanted_id", "entry_id")


def _generate_deletion_variants(names: DataFrame, id_column: str) -> DataFrame:
    """Return the hash (`rest`) of every variant of each name with up to two characters deleted."""
    name = F.col("name")
    first_pos = F.col("first_cut")
    second_pos = F.col("second_cut")
    return (
        repartition_by_hash(names.select(id_column, "frame", "name"))
        .withColumn("second_cut", F.explode(F.sequence(F.lit(0), F.length(name))))
        .withColumn("name", _delete_char_at(name, second_pos))
        .withColumn(
            "first_cut",
            F.explode(F.sequence(F.lit(0), F.greatest(second_pos - 1, F.lit(0)))),
        )
        .select(
            id_column,
            first_pos,
            second_pos,
            F.xxhash64("frame", _delete_char_at(name, first_pos)).alias("rest"),
        )
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def _tile_count(entry_count: Column) -> Column:
    return F.ceil(entry_count / ENTRIES_PER_TILE)
