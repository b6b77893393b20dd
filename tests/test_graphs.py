"""Test the graph algorithms against plain Python reference implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from ledgermill.operators.graphs import (
    find_roots,
    connected_components,
    sum_descendants,
)
from tests.support import collect_sorted_rows


def build_parent_map(shape):
    """Build a node-to-parent map, using random IDs so their order does not reflect the shape."""
    rng = Random(shape)
    ids = rng.sample(range(1000), 200)
    edges_by_shape = {
        "chain": pairwise(ids[:129]),
        "long loop with a short tail": pairwise([*ids[:70], ids[2]]),
        "short loop with a long tail": pairwise([*ids[:70], ids[68]]),
        "loop of eight": pairwise([*ids[:8], ids[0]]),
        "star": [(node, ids[0]) for node in ids[1:]],
        "random": [(node, rng.choice(ids)) for node in ids[3:]],
    }
    return dict.fromkeys(ids) | dict(edges_by_shape[shape])


def trace_ancestors(parents, node):
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path, node is not None


pytestmark = pytest.mark.parametrize(
    "shape",
    [
        "chain",
        "long loop with a short tail",
        "short loop with a long tail",
        "loop of eight",
        "star",
        "random",
    ],
)


def test_find_roots_returns_root_and_depth(spark, shape):
    parents = build_parent_map(shape)
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    expected = []
    for node, _ in sorted(edges):
        path, has_cycle = trace_ancestors(parents, node)
        expected.append(
            (node, None, None) if has_cycle else (node, path[-1], len(path) - 1)
        )
    df = spark.createDataFrame(edges, "node long, parent long")
    assert collect_sorted_rows(find_roots(df)) == expected


def test_sum_descendants_counts_each_node_once(spark, shape):
    parents = build_parent_map(shape)
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(trace_ancestors(parents, node)[0], node + 1))
    nodes = [(node, parent, node + 1) for node, parent in parents.items()]
    df = spark.createDataFrame(nodes, "node long, parent long, weight long")
    assert collect_sorted_rows(sum_descendants(df, ["weight"])) == sorted(
        expected.items()
    )


def test_connected_components_are_labelled_by_min_node(spark, shape):
    edges = [edge for edge in build_parent_map(shape).items() if None not in edge]
    component = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component[src] | component[dst]
        component |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(nodes)) for node, nodes in component.items() if node > min(nodes)
    )
    df = spark.createDataFrame(edges * 2, "a long, b long")
    assert collect_sorted_rows(connected_components(df)) == expected
