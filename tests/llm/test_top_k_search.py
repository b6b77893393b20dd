"""Test KD-tree top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from ledgermill.llm.kd_tree import KdTree
from ledgermill.llm.top_k_search import top_k_inner_products
from tests.llm.corpus import frame
from tests.support import collect_sorted_rows

INTEGER_VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, v))), n) for n, v in rows if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("width", "largest"), [(2, 2), (3, 10**9), (32, 100)])
def test_search_is_exact_across_shards_and_blocks(spark, monkeypatch, width, largest):
    monkeypatch.setattr("ledgermill.llm.top_k_search.SHARD_ROWS", 300)
    monkeypatch.setattr("ledgermill.llm.top_k_search.BLOCK_ROWS", 10)
    monkeypatch.setattr("ledgermill.llm.kd_tree.LEAF_SIZE", 4)
    vectors = np.random.default_rng(width).integers(-largest, largest, (1200, width))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -100))
    result = top_k_inner_products(
        frame(spark, rows, INTEGER_VECTORS_SCHEMA),
        frame(spark, rows[::20], INTEGER_VECTORS_SCHEMA),
    )
    assert collect_sorted_rows(result) == list(brute_force_top_k(rows, rows[::20], 5))


def test_search_scans_few_leaves_and_prunes_by_initial_lower_bound():
    reads = []

    class ReadTrackingArray(np.ndarray):
        def __matmul__(self, query):
            reads.append(len(self))
            return np.asarray(self) @ query

    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    tree = KdTree.of(np.arange(len(vectors)), vectors)
    tree = KdTree(**vars(tree) | {"vectors": tree.vectors.view(ReadTrackingArray)})
    assert tree.search(vectors[0], 5, 0, (10**7, 0)) == [] and not reads
    assert len(tree.search(vectors[0], 5, 0, (-math.inf, 0))) == 5 and sum(reads) < 1000


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *[
            (1, [1.0, 2.0], 9),
            (1, [1.0, 2.0], 9),
            (2, [0.5], None),
            (2, [7.0], 9),
            (3, [], 9),
        ],
        *[(None, [9.0], 9), (4, None, 9), (5, [1.0, None], 9), (6, [math.nan], 9)],
        *[(7, [-math.inf], 9), (8, [1e200], 9)],
    ]
    vectors = frame(spark, rows, "vec_id bigint, vector array<double>, score int")
    assert collect_sorted_rows(top_k_inner_products(vectors, vectors)) == [
        *[(1, 1, 2, 0.5), (1, 2, 3, 0.0), (2, 1, 1, 0.5), (2, 2, 3, 0.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors = frame(spark, [(1, [1])], INTEGER_VECTORS_SCHEMA)
    assert collect_sorted_rows(top_k_inner_products(vectors, vectors.limit(0))) == []
    assert collect_sorted_rows(top_k_inner_products(vectors.limit(0), vectors)) == []
