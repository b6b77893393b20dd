"""Check the sparse typo graph against a brute-force comparison of all name pairs."""

from itertools import combinations
from random import Random

import pytest

from ledgermill.operators.typos import NUMERALS, MIN_TYPO_NAME_LENGTH, build_typo_edges
from tests.support import collect_sorted_rows
from tests.test_similarity import edit_distance

KEY_SCHEMA = "struct<name_id: bigint, party_kind: string>"


def compute_name_links(spark, short_names, denied=()):
    """Return the typo edges between the keys of `short_names` as pairs of key indices."""
    names_df = spark.createDataFrame(
        [
            ("customer", name_id, *pair)
            for name_id, pair in enumerate(short_names.items())
        ],
        "party_kind string, name_id bigint, name string, short_name string",
    )
    denied_df = spark.createDataFrame(
        [((a, "customer"), (b, "customer")) for a, b in denied],
        f"a_key {KEY_SCHEMA}, b_key {KEY_SCHEMA}",
    )
    edges_df = build_typo_edges(names_df, denied_df).selectExpr(
        "a_key.name_id a", "b_key.name_id b"
    )
    return [tuple(sorted(pair)) for pair in collect_sorted_rows(edges_df)]


def build_clusters(edges):
    clusters = set()
    for edge in edges:
        overlapping = {cluster for cluster in clusters if cluster.intersection(edge)}
        clusters = clusters - overlapping | {frozenset(edge).union(*overlapping)}
    return clusters


def is_typo(left, right, short_names):
    numerals = [[char for char in name if char in NUMERALS] for name in (left, right)]
    return (
        edit_distance(left, right) == 1
        and min(len(left), len(right)) >= MIN_TYPO_NAME_LENGTH
        and numerals[0] == numerals[1]
        and len({short_names[left], short_names[right]} - {None}) < 2
    )


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("denied_share", [0, 0.5])
def test_connected_components_match_brute_force(spark, denied_share):
    rng, short_names = Random(7), {}
    # Generate many small groups of similar synthetic names with mixed short names.
    for group_index in range(40):
        prefix = chr(0x5200 + group_index) * rng.choice([4, 5, 6])
        for _ in range(8):
            suffix = rng.choice(["", "甲", "乙", "丙", "丁", "三"]) + rng.choice(
                ["", "厂"]
            )
            short_names[prefix + suffix] = rng.choice([None, "东", "东", "西"])
    pairs = {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(short_names), 2)
        if is_typo(left, right, short_names)
    }
    denied = {pair for pair in sorted(pairs) if rng.random() < denied_share}
    edges = compute_name_links(spark, short_names, denied)
    assert set(edges) <= pairs - denied
    assert (
        build_clusters(edges) == build_clusters(pairs - denied)
        and len(build_clusters(edges)) > 20
    )


def test_edge_count_stays_linear_when_all_pairs_with_oldest_name_are_denied(spark):
    size = 3000
    similar_names = {f"北京{chr(0x6000 + n)}科技有限公司": None for n in range(size)}
    edges = compute_name_links(
        spark, similar_names, denied=[(0, n) for n in range(1, size)]
    )
    assert len(edges) < 2 * size
    assert build_clusters(edges) == {frozenset(range(1, size))}


def test_empty_input_returns_no_edges(spark):
    assert compute_name_links(spark, {}) == []
