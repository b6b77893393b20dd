"""Test mix targets against an iterative reference allocation, and pivotal rounding guarantees."""

from collections import Counter

import pytest

from ledgermill.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from tests.llm.corpus import TextGenerator, frame
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mix_allocation(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                s: 3 * sizes[s] if s in capped else scale * weights[s] for s in sizes
            }
        capped |= over_cap


def build_mix_plan(documents, **options):
    sizes = compute_document_sizes(documents)
    return plan_mix(sizes, assign_cyclic_weights(sizes, (1, 2, 3)), **options)


def test_source_totals_are_within_half_a_document_of_targets(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr("ledgermill.llm.mixing.FAN_IN", 8)
    generator = TextGenerator(1)
    counts = {"B": 400, "a": 2, "b": 52, "é": 60, "😀": 45, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * generator.randint(1, 40), source) for n, source in enumerate(sources)
    ]
    plan = build_mix_plan(frame(spark, rows, DOCUMENTS_SCHEMA)).collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_mix_allocation(sizes, dict(zip(counts, [1, 2, 3] * 2)))
    assert targets["b"] == 3 * sizes["b"]
    assert all(abs(sampled_sizes[source] - targets[source]) <= 20 for source in counts)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / row.source_size) < 1
    assert set(
        build_mix_plan(frame(spark, rows[::-1], DOCUMENTS_SCHEMA, 7)).collect()
    ) == set(plan)


def test_sampling_has_no_length_bias_and_varies_by_seed(spark):
    sizes = compute_document_sizes(
        frame(
            spark,
            [(n, "w " * (1, 50)[n % 2], "s") for n in range(6000)],
            DOCUMENTS_SCHEMA,
        )
    )
    weights = frame(spark, [("s", 1.0)], WEIGHTS_SCHEMA)
    plans = [plan_mix(sizes, weights, share=0.3, seed=seed) for seed in (0, 1)]
    samples = [
        collect_sorted_rows(plan.where("copies = 1"), "doc_id", "size")
        for plan in plans
    ]
    assert samples[0] != samples[1]
    for rows in samples:
        assert Counter(size for _, size in rows) == pytest.approx(
            {1: 900, 50: 900}, abs=80
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *[(1, None, "empty", 9, 9), (2, " ", "empty", 9, 9), (3, "", "x", 9, 9)],
        *[(4, "a b", "x", 9, None)] * 2,
        *[(None, "a", "x", 9, 9), (4, "c", "x", 9, 9), (5, "w " * 200_000, None, 9, 9)],
    ]
    documents = frame(spark, rows, f"{DOCUMENTS_SCHEMA}, copy_no int, unit int")
    plan = build_mix_plan(documents)
    assert collect_sorted_rows(
        plan, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 1, 6, 18.0, 3),
        *[(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0), (3, 0, 6, 18.0, 0), (4, 1, 6, 18.0, 3)],
        *[(4, 2, 6, 18.0, 6)] * 2,
        (5, 200_000, 200_000, pytest.approx(199_988), 200_000),
    ]
    mixed = apply_mix(documents, plan)
    assert mixed.columns == documents.columns
    assert mixed.count() == 13
    assert collect_sorted_rows(mixed.where("text = 'c'"), "copy_no", "unit") == [
        (1, 9),
        (2, 9),
        (3, 9),
    ]


def test_sources_without_positive_weight_get_zero_copies(spark):
    sizes = compute_document_sizes(
        frame(
            spark,
            [(n, "w", source) for n, source in enumerate("abcde")],
            DOCUMENTS_SCHEMA,
        )
    )
    weights = frame(
        spark,
        [("a", 0.5), ("a", 0.5), ("b", 0.0), ("c", None), ("d", -1.0)],
        WEIGHTS_SCHEMA,
    )
    copies = collect_sorted_rows(plan_mix(sizes, weights), "source", "copies")
    assert copies == [("a", 3), ("b", 0), ("c", 0), ("d", 0), ("e", 0)]


def test_empty_input_returns_no_rows(spark):
    documents = frame(spark, [], DOCUMENTS_SCHEMA)
    assert collect_sorted_rows(apply_mix(documents, build_mix_plan(documents))) == []
