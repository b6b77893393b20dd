"""Test quality scoring: held-out accuracy and the effect of site priors on borderline documents."""

import pytest
from pyspark.sql import functions as F

from ledgermill.llm.quality import score_quality, url_host, url_section
from tests.llm.corpus import LABELS_SCHEMA, TextGenerator, frame
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, host string, path string"


def run_quality_scoring(spark, rows, labels, schema=DOCUMENTS_SCHEMA, **options):
    documents = frame(spark, rows, schema)
    labels = frame(spark, labels, LABELS_SCHEMA)
    return score_quality(documents, labels, F.col("host"), F.col("path"), **options)


def test_rejects_held_out_low_quality_and_toxic_documents_and_keeps_clean_ones(spark):
    examples = TextGenerator(1).labelled_texts(900)
    rows = [(n, text, f"host {n % 7}", "en") for n, (text, _, _) in enumerate(examples)]
    labels = [(n, *example[1:]) for n, example in enumerate(examples[:500])]
    held_out = collect_sorted_rows(
        run_quality_scoring(spark, rows, labels, most_examples=400), "doc_id", "keep"
    )[500:]
    assert sum(keep != (examples[n][1:] == (1, 0)) for n, keep in held_out) <= 4


def test_site_priors_decide_borderline_documents_and_shrink_for_sparse_sites(
    spark, scattered
):
    generator = TextGenerator(2)
    borderline_text = "Some words | that say | little"
    examples = [(generator.prose(4), 1) for _ in range(60)] + [
        (generator.junk(), 0) for _ in range(60)
    ]
    examples += [(f"{borderline_text} {n}", n % 2) for n in range(40)]
    rows = [(n, text, f"other {n}", "/") for n, (text, _) in enumerate(examples)]
    sites = {("good", "/"): (80, 0), ("good", "/spam"): (0, 40), ("bad", "/"): (0, 80)}
    sites |= {("bad", "/new"): (0, 0), ("sparse", "/"): (0, 1), ("new", "/"): (0, 0)}
    for site, (num_clean, num_junk) in sites.items():
        texts = [generator.prose(4) for _ in range(num_clean)] + [
            generator.junk() for _ in range(num_junk)
        ]
        rows += [(None, text, *site) for text in texts] + [
            (-1, f"{borderline_text} 41", *site)
        ]
    labels = [(n, quality, 0) for n, (_, quality) in enumerate(examples)]
    borderline_scores = run_quality_scoring(spark, rows, labels).where("doc_id < 0")
    scores_by_site = {row.host + row.path: row for row in borderline_scores.collect()}

    assert scores_by_site["good/"].keep
    assert not any(
        scores_by_site[site].keep for site in ("good/spam", "bad/", "bad/new")
    )
    priors = [
        scores_by_site[site].path_quality
        for site in ("bad/", "bad/new", "sparse/", "new/", "good/")
    ]
    assert priors == sorted(priors)
    assert scores_by_site["new/"].path_quality == pytest.approx(163 / 367, abs=0.03)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    generator = TextGenerator(3)
    examples = generator.labelled_texts(200)
    clean_text = generator.prose(5)
    labels = [(n, *example[1:]) for n, example in enumerate(examples)]
    labels += [
        *labels[:20],
        (None, 0, 1),
        (-1, None, None),
        (-4, 0, 0),
        (-4, 1, 1),
        (999, 0, 0),
    ]
    rows = [(n, example[0], "a", None, "old") for n, example in enumerate(examples)]
    rows += [(-1, None, "a", "b", None), (-2, " ", "only", "blank", None)]
    rows += [(None, clean_text, None, None, "")]
    rows += [
        (-3, generator.prose(8000), "a", "b", None),
        *[(-4, clean_text, None, "b", None)] * 2,
    ]
    result = run_quality_scoring(
        spark, rows, labels, f"{DOCUMENTS_SCHEMA}, quality string"
    )
    edge_cases = result.where("doc_id < 0 or doc_id is null")
    expected_accepted = [(doc_id, True, 1) for doc_id in (None, -4, -4, -3)]
    expected_rejected = [(-2, False, 0), (-1, False, 0)]
    assert (
        collect_sorted_rows(edge_cases, "doc_id", "keep", F.round("quality"))
        == expected_accepted + expected_rejected
    )


@pytest.mark.parametrize("labels", [[], [(1, 0, 1)]])
def test_keeps_all_documents_when_labels_are_empty_or_single_class(spark, labels):
    rows = [(1, "some text", "a", "b"), (2, "$$$ $$$", "a", "b")]
    assert collect_sorted_rows(run_quality_scoring(spark, rows, labels), "keep") == [
        (True,),
        (True,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(run_quality_scoring(spark, [], [(1, 1, 0)])) == []


def test_extracts_host_and_section_from_url(spark):
    urls = [
        ("https://WWW.Example.org/news/a/b?x=/",),
        ("http://example.com/a",),
        ("::",),
        (None,),
    ]
    actual = collect_sorted_rows(
        frame(spark, urls, "url string"), url_host("url"), url_section("url")
    )
    assert actual == [
        (None, None),
        (None, None),
        ("example.com", ""),
        ("example.org", "news"),
    ]
