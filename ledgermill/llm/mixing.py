"""Mix sources to target weights using pivotal sampling and built-in Spark expressions only.

If a source's target is 1.4 times its size, every document is included once, plus a second time with
probability 0.4. Independent draws would miss the target by many documents. The pivotal method
(Deville and Tillé, 1998) instead pairs undecided documents and randomly transfers expected word
mass between them until one has an inclusion probability of 0 or 1. This preserves the marginal
probabilities and the total mass, and leaves one document undecided. The steps run as a tree
reduction: each small group passes its undecided document up a level, until one per source remains.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.rows import document_key, settle, unpack_rows
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ordering import OrderedGroups, number_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of candidates reduced per tree node (an average for leaf nodes).
FAN_IN = 128


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words. Null text has size 0."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    return settle(
        documents.select(_sampling_unit_key(), "doc_id", "source", size.alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""
    source = F.col("source")
    ranked = number_rows(
        sizes.select(source).distinct(), [], [source.isNull(), source], "rank"
    )
    idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        source, F.lit([float(weight) for weight in weights])[idx].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of `copies` to sample for each row of `compute_document_sizes`.

    A budget of `share` times the total word count is allocated to sources by `weight`. Each
    `target` is capped at `max_copies` times `source_size`, and the excess is redistributed by
    weight until no source exceeds its cap. The words `taken` from a source are within half a
    document of its target, because the last undecided document is rounded to the nearest copy.
    The plan is deterministic for a given seed, regardless of partitioning.

    Null is treated as a regular source. Duplicate weights for a source are summed. Sources without
    a positive weight and documents without words get no copies. `doc_id` may be null or duplicated;
    rows with the same id, text and source are sampled together as one larger document. Other
    columns are ignored, and empty input produces empty output.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative, and most_copies must be positive")
    sizes = sizes.select("unit", "doc_id", "source", "size", _source_key())
    units = settle(
        sizes.groupBy("source_key", "unit")
        .agg(F.sum("size").alias("words"))
        .where("words > 0")
    )
    sources = settle(_with_targets(units, weights, share, max_copies))
    rate = F.least(F.col("target") / F.col("source_size"), F.lit(max_copies))
    sources = sources.withColumns(
        {"whole": F.floor(rate), "chance": rate - F.floor(rate)}
    )

    candidates = lookup_join(
        units, sources.where("chance > 0"), ["source_key"], "inner"
    ).select(
        "source_key",
        F.pmod(F.xxhash64("unit", F.lit(seed)), F.col("unit_count")).alias("node"),
        _pivotal_candidate(
            F.col("unit"), F.col("words"), F.col("words") * F.col("chance")
        ).alias("open"),
    )
    max_units = sources.agg(F.max("unit_count")).first()[0] or 0
    selected = _tree_pivotal_sample(candidates, max_units, seed).withColumn(
        "extra", F.lit(1)
    )

    planned = lookup_join(sizes, sources, ["source_key"]).join(selected, "unit", "left")
    copies = F.when(
        F.col("size") > 0, F.col("whole") + F.zeroifnull("extra")
    ).otherwise(0)
    return planned.select(
        "unit",
        "doc_id",
        "source",
        "size",
        F.zeroifnull("source_size").alias("source_size"),
        F.zeroifnull("target").alias("target"),
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate rows according to the plan, adding or overwriting a 1-based `copy_no` column."""
    copy_counts = settle(plan.where("copies > 0").select("unit", "copies").distinct())
    rows = documents.select(_sampling_unit_key(), F.struct("*").alias("row")).join(
        copy_counts, "unit"
    )
    return unpack_rows(rows, copy_no=F.explode(F.sequence(F.lit(1), "copies")))


def _sampling_unit_key() -> Column:
    return F.xxhash64(document_key(), F.col("source").isNull(), "source").alias("unit")


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("source_key")


def _with_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute `source_size`, `unit_count` and `target` for each non-empty source.

    Uses water-filling: a target is the minimum of the source's cap and its weight times a common
    level. Sources saturate in order of cap / weight. Assuming that only the sources before a given
    one are saturated never overestimates the level, and is exact for the first unsaturated source.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies
    exact_weight = F.sum(weight.cast("decimal(28,12)")).alias("weight")
    sources = settle(
        units.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"), F.count("*").alias("unit_count"))
        .join(weights.groupBy(_source_key()).agg(exact_weight), "source_key", "left")
        .withColumn("weight", F.greatest(weight, F.lit(0)))
    )
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    sort_keys = [cap / weight.cast("double"), "source_key"]
    running_totals = (
        OrderedGroups.of(sources.where(weight > 0), [], sort_keys)
        .running_sum("limits", cap)
        .running_sum("weights", weight)
        .rows
    )
    words_left = F.lit(share * (total_words or 0)) - (F.col("limits") - cap)
    weight_left = F.lit(total_weight) - F.col("weights") + weight
    level = (
        running_totals.agg(F.max(words_left / weight_left.cast("double"))).first()[0]
        or 0.0
    )
    return sources.withColumn("target", F.least(cap.cast("double"), weight * level))


def _pivotal_candidate(unit: Column, word_count: Column, mass: Column) -> Column:
    """Build a candidate struct, where `mass` is the expected word count of its extra copy."""
    return F.struct(
        unit.alias("unit"), word_count.cast("double").alias("words"), mass.alias("mass")
    )


def _tree_pivotal_sample(candidates: DataFrame, max_nodes: int, seed: int) -> DataFrame:
    """Return the `unit` of each document selected for an extra copy."""
    selected_dfs = []
    while max_nodes > 1:
        group = F.col("entrants")
        initial = F.struct(
            group[0].alias("open"), F.array().cast("array<bigint>").alias("won")
        )
        remaining = F.slice(group, 2, F.size(group))
        reduced = F.reduce(
            remaining, initial, lambda acc, x: _pivotal_step(acc, x, seed)
        )
        candidates = settle(
            candidates.groupBy("source_key", F.expr(f"node div {FAN_IN}").alias("node"))
            .agg(F.sort_array(F.collect_list("open")).alias("entrants"))
            .select("source_key", "node", F.inline(F.array(reduced)))
        )
        selected_dfs.append(candidates.select(F.explode("won").alias("unit")))
        max_nodes = -(-max_nodes // FAN_IN)
    rounded_up = candidates.where("2 * open.mass >= open.words").select("open.unit")
    return reduce(DataFrame.union, selected_dfs, rounded_up)


def _pivotal_step(state: Column, incoming: Column, seed: int) -> Column:
    """Randomly assign two candidates' combined mass to one of them, preserving both expectations.

    If the mass reaches the recipient's word count, the recipient is selected and the donor stays
    undecided with the remainder. Otherwise the donor is rejected and the recipient stays undecided.
    """
    current = state["open"]
    mass = current["mass"] + incoming["mass"]
    upper = F.least(current["words"], mass)
    lower = mass - F.least(incoming["words"], mass)
    draw = F.xxhash64(current["unit"], incoming["unit"], F.lit(seed)) / 2.0**64 + 0.5

    def transfer(recipient: Column, donor: Column) -> Column:
        remainder = mass - recipient["words"]
        selected_state = F.struct(
            _pivotal_candidate(donor["unit"], donor["words"], remainder).alias("open"),
            F.array_append(state["won"], recipient["unit"]).alias("won"),
        )
        undecided_state = F.struct(
            _pivotal_candidate(recipient["unit"], recipient["words"], mass).alias(
                "open"
            ),
            state["won"].alias("won"),
        )
        return F.when(remainder >= 0, selected_state).otherwise(undecided_state)

    current_gains = draw * (upper - lower) < current["mass"] - lower
    return F.when(current_gains, transfer(current, incoming)).otherwise(
        transfer(incoming, current)
    )
