"""Test seed-and-extend substring deduplication against brute-force window counting."""

from collections import Counter

import pytest

from ledgermill.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import TextGenerator, frame, split_on_whitespace
from tests.support import in_order, collect_sorted_rows


def reference_substring_dedup(rows, length):
    tokenized_docs = [split_on_whitespace(text) for _, text in rows]
    windows = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        starts = [i for i, window in enumerate(doc_windows) if counts[window] > 1]
        duplicate_positions = {i + offset for i in starts for offset in range(length)}
        remaining_words = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        yield doc_id, len(words), len(duplicate_positions), remaining_words


def assert_matches_reference(spark, rows, length, **options):
    result = remove_repeated_passages(frame(spark, rows), length, **options)
    actual = collect_sorted_rows(result, "doc_id", "n_words", "n_removed", "text")
    actual = in_order((*fields, split_on_whitespace(text)) for *fields, text in actual)
    assert actual == in_order(reference_substring_dedup(rows, length))
    assert 0 < sum(row[2] for row in actual) < sum(row[1] for row in actual)


@pytest.mark.parametrize("crowd", [1, 4, 1000])
def test_detects_shared_substrings_regardless_of_frequency(spark, scattered, crowd):
    generator = TextGenerator(1)
    passages = [split_on_whitespace(generator.words(120)) for _ in range(4)]
    rows = []
    for doc_id in range(90):
        start = generator.randrange(80)
        excerpt = " ".join(
            generator.choice(passages)[start : start + generator.randint(25, 45)]
        )
        rows.append(
            (
                doc_id,
                f"{generator.words(generator.randrange(30))}\n{excerpt}\t {generator.prose(1)}",
            )
        )
    assert_matches_reference(spark, rows, 35, crowd=crowd)


@pytest.mark.parametrize(("length", "anchor_words"), [(12, 1), (12, 5), (13, 12)])
def test_handles_ties_and_overlaps_with_two_word_vocabulary(
    spark, length, anchor_words
):
    generator = TextGenerator(2)
    rows = [
        (n, " ".join(generator.choices("ab", k=generator.randrange(50))))
        for n in range(40)
    ]
    assert_matches_reference(spark, rows, length, anchor_words=anchor_words, crowd=40)


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(3)
    duplicate_text = generator.words(40)
    long_text = generator.words(120_000)
    rows = [
        *[(1, None), (2, ""), (3, " \n"), (None, None)],
        *[(4, duplicate_text)] * 2,
        *[
            (5, generator.words(50)),
            (5, generator.words(50)),
            (None, generator.words(50)),
        ],
        *[(6, "la " * 35), (7, "lo " * 36), (8, "lu " * 5000), (9, "x" * 100_000)],
        *[
            (10, long_text),
            (None, long_text[-900:]),
            (11, long_text[5000:6000].upper()),
        ],
    ]
    assert_matches_reference(spark, rows, 35)


def test_preserves_whitespace_and_extra_columns_and_overwrites_output_columns(spark):
    rows = [
        (1, " x\n\na b c d\ty\nz ", "d", "r", "old"),
        (2, "q a b\nc d", None, None, None),
    ]
    schema = "doc_id int, text string, doc string, row string, N_WORDS string"
    documents = frame(spark, rows, schema)
    result = remove_repeated_passages(documents, min_words=3, anchor_words=2)
    assert result.columns == [
        "doc_id",
        "text",
        "doc",
        "row",
        "n_words",
        "n_removed",
        "repeats",
    ]
    assert collect_sorted_rows(result) == [
        (1, " x\n\ny\nz ", "d", "r", 7, 4, [{"start": 1, "stop": 5}]),
        (2, "q ", None, None, 5, 4, [{"start": 1, "stop": 5}]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_passages(frame(spark, []))) == []
