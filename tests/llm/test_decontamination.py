"""Test block-max WAND against brute-force BM25, and detection of injected benchmark leaks."""

import math
from collections import Counter

import numpy as np
import pytest

from ledgermill.llm.bm25 import K1, B, Bm25Index
from ledgermill.llm.decontamination import (
    LeakRules,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    split_at_last_sentence,
)
from tests.llm.corpus import TextGenerator, frame
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def brute_force_bm25(entries, queries):
    doc_freq = Counter(word for entry in entries for word in set(entry))
    avg_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (
                term_freq
                * (K1 + 1)
                / (term_freq + K1 * (1 - B + B * len(entry) / avg_length))
            )
            for word, term_freq in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            yield query_id, entry_id, sum(weights.get(word, 0) for word in query) / sum(
                weights.values()
            )


def is_contaminated(question, answer, text, rules):
    def find_match_starts(words, ngram_size):
        ngrams = (
            " ".join(words[pos : pos + ngram_size])
            for pos in range(len(words) - ngram_size + 1)
        )
        return {pos for pos, ngram in enumerate(ngrams) if f" {ngram} " in f" {text} "}

    def count_matched_words(part):
        ngram_size = min(rules.gram_words, len(part))
        count = len(
            {
                pos + offset
                for pos in find_match_starts(part, ngram_size)
                for offset in range(ngram_size)
            }
        )
        return count if count >= rules.least_overlap * len(part) else 0

    counts = [count_matched_words(part.split()) for part in (question, answer) if part]
    match_starts = find_match_starts(f"{question} {answer}".split(), rules.gram_words)
    offsets = range(rules.telling_words - rules.gram_words + 1)
    has_long_run = any(
        all(pos + offset in match_starts for offset in offsets) for pos in match_starts
    )
    return all(counts) or max(counts) >= rules.telling_words or has_long_run


@pytest.mark.parametrize("threshold", [0.051, 0.301, 0.701])
def test_wand_retrieves_exactly_the_entries_above_the_threshold(threshold, monkeypatch):
    monkeypatch.setattr("ledgermill.llm.bm25._CURSORS_AT_ONCE", 2000)
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.4, rng.integers(1, 25)).astype(np.uint64) for _ in range(101)]
    queries = rng.zipf(1.4, (80, 60)).astype(np.uint64)
    index = Bm25Index.of(entries)
    positions, term_ids = index.terms_of(queries.ravel())
    hits = zip(*index.search(positions // 60, term_ids, threshold))
    actual = {(query_id, entry_id): score for query_id, entry_id, score in hits}
    scores = brute_force_bm25(entries, [set(query) for query in queries])
    expected = {
        (query_id, entry_id): score
        for query_id, entry_id, score in scores
        if score >= threshold
    }
    assert expected and actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("shard_bytes", [6000, 1_000_000])
def test_detects_injected_items_at_any_position_without_false_positives(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr("ledgermill.llm.decontamination.SHARD_BYTES", shard_bytes)
    generator = TextGenerator(2)
    items = [
        (n, generator.words(20 + 3 * n) + "?", generator.words(1 + n % 9))
        for n in range(30)
    ]
    perturbations = [
        lambda question, answer: f"{question} {answer}",
        lambda question, answer: f"Q: “{question.upper()}”\nThe answer is: {answer}.",
        lambda question, answer: generator.edited(f"{question} {answer}", 2),
        lambda question, answer: question,
        lambda question, answer: " | ".join(f"{question} {answer}".split()),
    ]
    rows = [
        (
            n,
            f"{generator.words(n)} {perturbations[n // 30](*items[n % 30][1:])} {generator.words(150)}",
        )
        for n in range(150)
    ]
    rows += [(200 + n, generator.prose(20)) for n in range(60)]
    rows += [(300 + n, " ".join(sorted(f"{q} {a}".split()))) for n, q, a in items]
    rows += [(400 + n, f"{generator.words(40)} {answer}") for n, _, answer in items]
    leaks = find_leaks(frame(spark, rows), frame(spark, items, ITEMS_SCHEMA))
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (n, n % 30) for n in range(150)
    ]
    metrics = collect_sorted_rows(
        leaks, "doc_id", "score", "question_overlap", "answer_overlap", "longest_run"
    )
    assert metrics[5] == (5, 1.0, 1.0, 1.0, 41) and metrics[95] == (
        95,
        1.0,
        1.0,
        0.0,
        35,
    )


def test_detects_excerpts_of_13_to_25_words_at_every_offset(spark):
    generator = TextGenerator(4)
    sizes = [(20, 12), (50, 14), (13, 70)]
    items = [
        (n, generator.words(q), generator.words(a)) for n, (q, a) in enumerate(sizes)
    ]
    rows = [
        (
            n,
            f"{generator.words(60 + start)} {' '.join(words[start : start + length])} {generator.words(60)}",
        )
        for n, words in ((n, f"{q} {a}".split()) for n, q, a in items)
        for length in range(13, 26)
        for start in range(len(words) - length + 1)
    ]
    actual = collect_sorted_rows(
        find_leaks(frame(spark, rows), frame(spark, items, ITEMS_SCHEMA)),
        "doc_id",
        "item_id",
    )
    assert len(actual) == len(rows) and actual == [(n, n) for n, _ in rows]


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(gram_words=3, least_overlap=0.3, telling_words=7)]
)
def test_fragmented_leaks_match_brute_force(spark, rules):
    generator = TextGenerator(5)
    sizes = [(3, 1), (2, 3), (4, 0), (0, 8), (8, 2), (1, 14), (9, 9), (26, 30), (70, 5)]
    items = [
        (n, generator.words(q), generator.words(a)) for n, (q, a) in enumerate(sizes)
    ]
    items += [
        (20, "ha " * 20, generator.words(20)),
        (21, items[7][1], generator.words(6)),
    ]

    def make_fragmented_text(question, answer):
        words, parts = f"{question} {answer}".split(), []
        for _ in range(generator.randint(1, 8)):
            start = generator.randrange(len(words))
            parts += [
                *words[start : start + generator.randint(1, 9)],
                generator.words(generator.randint(1, 150)),
            ]
        return " ".join(parts)

    rows = list(
        enumerate(make_fragmented_text(q, a) for _, q, a in items for _ in range(60))
    )
    expected = [
        (doc_id, n)
        for doc_id, text in rows
        for n, q, a in items
        if is_contaminated(q, a, text, rules)
    ]
    leaks = find_leaks(frame(spark, rows), frame(spark, items, ITEMS_SCHEMA), rules)
    actual = collect_sorted_rows(leaks, "doc_id", "item_id")
    assert len(actual) == len(expected) and actual == expected
    assert {n for _, n in expected} == {n for n, _, _ in items}


@pytest.mark.parametrize("shard_bytes", [1500, 1_000_000])
def test_scores_use_global_benchmark_statistics_regardless_of_sharding(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr("ledgermill.llm.decontamination.SHARD_BYTES", shard_bytes)
    generator = TextGenerator(6)
    entries = [generator.words(18 + n % 15).split() for n in range(30)]
    excerpts = [entry[2:16] for entry in entries]
    items = frame(
        spark,
        [(n, " ".join(entry), None) for n, entry in enumerate(entries)],
        ITEMS_SCHEMA,
    )
    documents = frame(
        spark, [(n, " ".join(excerpt)) for n, excerpt in enumerate(excerpts)]
    )
    scores = brute_force_bm25(entries, [set(excerpt) for excerpt in excerpts])
    expected = {entry: score for query_id, entry, score in scores if query_id == entry}
    actual = dict(collect_sorted_rows(find_leaks(documents, items), "item_id", "score"))
    assert actual == pytest.approx(expected, abs=1e-6)


def test_returns_no_leaks_when_all_items_are_too_short_to_index(spark):
    documents = frame(spark, [(1, "a b c d e")])
    items = frame(spark, [(1, "a b", "c")], ITEMS_SCHEMA)
    assert collect_sorted_rows(find_leaks(documents, items)) == []


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    generator = TextGenerator(3)
    question = generator.words(10)
    answer = generator.words(10)
    items = [
        *[(1, question, None)] * 2,
        (None, "", answer),
        (3, None, None),
        (4, "the", "of"),
    ]
    clean_rows = [
        (1, None, 0),
        (2, "", 0),
        (3, "the of", None),
        (3, "the of", None),
        (4, "fine", 0),
    ]
    contaminated_rows = [
        (4, question, 0),
        (4, question, 0),
        (None, answer, 0),
        (5, f"{'x ' * 400_000}{question}", 0),
    ]
    documents = frame(
        spark, clean_rows + contaminated_rows, "doc_id bigint, text string, doc int"
    )
    leaks = find_leaks(documents, frame(spark, items, ITEMS_SCHEMA))
    assert collect_sorted_rows(drop_contaminated(documents, leaks)) == clean_rows
    report = build_contamination_report(documents, leaks)
    assert report.count() == 9
    flagged = collect_sorted_rows(
        report.where("contaminated"), "doc_id", "item_ids", "answer_overlap"
    )
    assert flagged == [(None, [], 1.0), (4, [1], None), (4, [1], None), (5, [1], None)]


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two? Three. "), (2, "Only 3.5 here.\n"), (3, None)]
    items = split_at_last_sentence(frame(spark, rows, "item_id int, text string"))
    assert collect_sorted_rows(items) == [
        (1, "One. Two? ", "Three. "),
        (*rows[1], None),
        (3, None, None),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    documents = frame(spark, [(1, "a b c d e")])
    items = frame(spark, [(1, "a b c d", "e")], ITEMS_SCHEMA)
    no_leaks = find_leaks(documents, items.limit(0))
    assert collect_sorted_rows(
        build_contamination_report(documents, no_leaks), "contaminated"
    ) == [(False,)]
    assert collect_sorted_rows(find_leaks(documents.limit(0), items)) == []
