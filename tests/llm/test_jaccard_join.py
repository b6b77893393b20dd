"""Test the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledgermill.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from ledgermill.llm.prefix_signatures import PrefixScheme
from ledgermill.llm.shingles import SLOT_MASK
from tests.llm.corpus import TextGenerator, frame, split_on_whitespace
from tests.support import in_order, collect_sorted_rows


def build_shingle_set(text, shingle_size):
    words = split_on_whitespace((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_jaccard_groups(rows, shingle_size, threshold_percent):
    shingle_sets = [build_shingle_set(text, shingle_size) for _, text in rows]
    groups = [doc_id for doc_id, _ in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return in_order(
        (row[0], len(shingles), group)
        for row, shingles, group in zip(rows, shingle_sets, groups)
    )


def generate_near_duplicate_clusters(generator):
    """Generate chain and star clusters of edited copies, some large enough to have frequent shingles."""
    boilerplate, texts = generator.words(60), []
    for num_words, num_copies in [
        (2, 3),
        (6, 30),
        (15, 30),
        (60, 50),
        (150, 50),
        (150, 4),
        (700, 6),
    ]:
        cluster = [generator.words(num_words)]
        for _ in range(num_copies):
            cluster.append(
                generator.edited(
                    generator.choice(cluster), generator.randint(0, 2 + num_words // 30)
                )
            )
        texts += cluster
    texts += [
        f"{boilerplate} {generator.words(generator.randint(1, 25))}" for _ in range(40)
    ]
    generator.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 45)])
def test_groups_match_brute_force(spark, length, percent):
    rows = generate_near_duplicate_clusters(TextGenerator(length))
    actual = collect_sorted_rows(
        find_near_duplicate_groups(frame(spark, rows), length, percent / 100)
    )
    assert actual == brute_force_jaccard_groups(rows, length, percent)


def test_groups_match_brute_force_when_blocks_exceed_tile_size(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr("ledgermill.llm.jaccard_join.CHUNK_WEIGHT", 1500)
    rows = generate_near_duplicate_clusters(TextGenerator(9))
    actual = collect_sorted_rows(find_near_duplicate_groups(frame(spark, rows), 3, 0.9))
    assert actual == brute_force_jaccard_groups(rows, 3, 90)


def test_representative_pairs_and_members_cover_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr("ledgermill.llm.jaccard_join.CHUNK_WEIGHT", 3000)
    rows = generate_near_duplicate_clusters(TextGenerator(7))
    representatives = {
        build_shingle_set(text, 3): doc_id for doc_id, text in reversed(rows)
    }
    pairs, members = find_similar_pairs(frame(spark, rows), 3, 0.8)
    assert collect_sorted_rows(pairs) == sorted(
        (*sorted([representatives[a], representatives[b]]), len(a & b) / len(a | b))
        for a, b in combinations(representatives, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    )
    assert collect_sorted_rows(members) == [
        (n, representatives[build_shingle_set(t, 3)] if t else n) for n, t in rows
    ]


@pytest.mark.parametrize("threshold", ["1/5", "2/3", "4/5", "9/10", "1"])
@pytest.mark.parametrize(
    "level_choices", [[0], [2], [9], [0, 1, 1, 3, 5, 15], [1] + [6] * 9]
)
def test_similar_sets_meet_minimum_signature_overlap(threshold, level_choices):
    rng = np.random.default_rng(4)
    scheme = PrefixScheme(Fraction(threshold))
    levels = rng.choice(np.array(level_choices, np.uint8), SLOT_MASK + 1)
    for union_size in [*range(1, 70), 150, 333, 1000]:
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        # Worst case: the sets differ in as many of their rarest tokens as the threshold allows.
        tokens = tokens[np.lexsort([tokens, levels[tokens & SLOT_MASK]])]
        num_differing = int(union_size * (1 - scheme.threshold))
        for num_left_only in {0, num_differing // 3, num_differing // 2}:
            token_sets = (
                np.delete(tokens, slice(num_left_only, num_differing)),
                tokens[num_left_only:],
            )
            shared = np.intersect1d(
                *(scheme.signatures(token_set, levels) for token_set in token_sets)
            )
            assert len(shared) >= max(
                scheme.least_shared(len(token_set)) for token_set in token_sets
            )


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(5)
    long_text = generator.words(100_000)
    boundary_text = " ".join(f"w{n}" for n in range(12))
    rows = [
        *[(1, None), (2, None), (3, ""), (4, "\n ")],
        *[(5, "One two"), (6, "one\tTWO"), (7, "É b c"), (8, "é b c")],
        *[
            (9, boundary_text),
            (10, boundary_text.removesuffix(" w11")),
            (11, boundary_text.removeprefix("w0 w1 ")),
        ],
        *[(12, long_text), (13, generator.edited(long_text, 50))],
    ]
    null_or_duplicate_id_rows = [
        (None, "one two"),
        (None, "all alone"),
        (7, "one two"),
        (8, "é b c"),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(
            frame(spark, rows + null_or_duplicate_id_rows), 3, 0.9
        )
    )
    expected = brute_force_jaccard_groups(rows, 3, 90)
    assert actual == in_order(
        [*expected, (None, 1, 5), (None, 1, None), (7, 1, 5), (8, 1, 8)]
    )
    assert {(10, 9, 9), (11, 8, 11), (2, 0, 2)} <= set(actual)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    generator = TextGenerator(6)
    text = generator.words(200)
    other_text = generator.words(200)
    rows = [
        *[
            (3, text, "c", 1),
            (2, generator.edited(text, 1), "b", None),
            (None, text, "d", 3),
        ],
        *[
            (4, other_text, "e", 4),
            (4, other_text, "e", 4),
            (5, None, None, 5),
            (6, None, "g", 6),
        ],
    ]
    documents = frame(spark, rows, "doc_id bigint, text string, doc string, leader int")
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_sorted_rows(deduplicated) == [rows[1], rows[3], rows[5], rows[6]]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(frame(spark, []))) == []
