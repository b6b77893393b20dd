"""Graph algorithms implemented as iterative joins.

Each iteration doubles the distance covered, so a chain of n nodes takes about log2(n) iterations.
Every iteration replaces the previous checkpoint in the shared directory and collects convergence
metrics in the same job. Neighbour and descendant lists are never built, so high-degree nodes and
deep chains need no extra space.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgermill.functions.money import null_to_zero
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.scratch import IterationCheckpoints, materialize

logger = logging.getLogger(__name__)


def find_roots(edges: DataFrame) -> DataFrame:
    """Find `root` and `depth` for each `node` with a `parent`; both null if it reaches a cycle."""

    def advance_ancestors(state: DataFrame) -> DataFrame:
        return _join_ancestor(state, "depth", "arrived").select(
            "node",
            F.coalesce("above.ancestor", "ancestor").alias("ancestor"),
            (F.col("depth") + null_to_zero("above.depth")).alias("depth"),
            F.coalesce("above.arrived", F.lit(True)).alias("arrived"),
        )

    initial_state = edges.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("arrived"),
    )
    # Depths are contiguous, so once an iteration resolves no nodes, the rest all lead to cycles.
    final_state = _iterate_until_converged(
        advance_ancestors, initial_state, pending=~F.col("arrived")
    )
    return final_state.select(
        "node",
        F.when(F.col("arrived"), F.col("ancestor")).alias("root"),
        F.when(F.col("arrived"), F.col("depth")).alias("depth"),
    )


def sum_descendants(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum the weights of each `node` and its descendants via `parent`, counting each node once.

    Each node holds the sum over its descendants within the current distance, and propagates it to
    the ancestor at exactly that distance. Nodes that never stop receiving sums are on a cycle;
    each of them gets the total of all nodes on or leading into that cycle.
    """
    sum_exprs = [F.sum(name).alias(name) for name in weight_cols]

    def propagate_sums(state: DataFrame) -> DataFrame:
        advanced_state = _join_ancestor(state, "lowest").select(
            "node",
            "above.ancestor",
            F.least("lowest", "above.lowest").alias("lowest"),
            (F.col("above.lowest") < F.col("lowest")).alias("lowered"),
            *weight_cols,
        )
        messages = state.where(F.col("ancestor").isNotNull()).select(
            F.col("ancestor").alias("node"), F.lit(True).alias("received"), *weight_cols
        )
        return (
            advanced_state.unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("ancestor", "lowest", "lowered")
                ],
                (F.count("received") > 0).alias("received"),
                *sum_exprs,
            )
        )

    children = nodes.where("parent is not null")
    roots = nodes.where("parent is null")
    initial_state = children.withColumns(
        {"ancestor": F.col("parent"), "lowest": F.col("node")}
    )
    received = F.col("received")
    final_state = _iterate_until_converged(
        propagate_sums,
        initial_state,
        pending=received,
        moving=received & F.col("lowered"),
    )

    # Identify each cycle by its minimum node id.
    cycle_nodes = final_state.where(received).select(
        "node", F.col("lowest").alias("loop")
    )
    node_ancestors = children.join(final_state.select("node", "ancestor"), "node")
    cycle_sums = (
        lookup_join(
            node_ancestors,
            cycle_nodes.withColumnRenamed("node", "ancestor"),
            ["ancestor"],
            "inner",
        )
        .groupBy("loop")
        .agg(*sum_exprs)
    )
    return (
        final_state.where(~received)
        .unionByName(roots, allowMissingColumns=True)
        .unionByName(
            lookup_join(cycle_nodes, cycle_sums, ["loop"]), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(*sum_exprs)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node of its component.

    Root nodes are omitted from the result. Uses the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """

    def with_min_neighbour(current_edges: DataFrame, endpoint_col: str) -> DataFrame:
        min_neighbours = current_edges.groupBy(F.col("high").alias(endpoint_col)).agg(
            F.min("low").alias("lowest")
        )
        return lookup_join(current_edges, min_neighbours, [endpoint_col])

    def apply_star_steps(current_edges: DataFrame) -> DataFrame:
        large_star = with_min_neighbour(current_edges, "low").select(
            "high",
            F.coalesce("lowest", "low").alias("low"),
            F.col("lowest").isNotNull().alias("moved"),
        )
        needs_relink = F.col("low") != F.col("lowest")
        small_star = with_min_neighbour(materialize(large_star), "high").select(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | needs_relink).alias("moved"),
        )
        return small_star.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))

    initial_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    ).where(F.col("high") != F.col("low"))
    star_edges = _iterate_until_converged(
        apply_star_steps, materialize(initial_edges), moving=F.col("moved")
    )
    return star_edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _join_ancestor(state: DataFrame, *columns: str) -> DataFrame:
    """Add an `above` struct of the ancestor's `ancestor` and `columns`; null if it has no row."""
    ancestors = state.select(
        F.struct("ancestor", *columns).alias("above"), F.col("node").alias("ancestor")
    )
    return lookup_join(state, ancestors, ["ancestor"])


def _iterate_until_converged(
    step: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    pending: Column | bool = False,
    moving: Column | bool = False,
) -> DataFrame:
    """Apply `step` until no row matches `moving` and the `pending` count is zero or unchanged."""
    checkpoints = IterationCheckpoints()
    previous_pending = None
    while True:
        observation = Observation()
        count_exprs = (
            F.count_if(F.lit(pending)).alias("pending"),
            F.count_if(F.lit(moving)).alias("moving"),
        )
        with checkpoints.next():
            state = materialize(step(state).observe(observation, *count_exprs))
        metrics = observation.get
        logger.info("a pass of %s left %s", step.__qualname__, metrics)
        if metrics["moving"] == 0 and metrics["pending"] in (0, previous_pending):
            return state
        previous_pending = metrics["pending"]
