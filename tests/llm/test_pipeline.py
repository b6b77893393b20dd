"""Test the pipeline on a synthetic corpus with one injected case per stage, and on edge cases."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgermill.llm.rows import settle
from ledgermill.llm.tables import SCHEMAS
from tests.llm.corpus import TextGenerator, frame, make_arrow_table
from tests.support import collect_sorted_rows

TEXT_GENERATOR = TextGenerator(1)
LABELLED_TEXTS = TEXT_GENERATOR.labelled_texts(200)
ITEM = TEXT_GENERATOR.prose(3)
BOILERPLATE = TEXT_GENERATOR.prose(3)
LONG_LINE = TEXT_GENERATOR.words(300)
INJECTED_TEXTS = {
    1001: TEXT_GENERATOR.junk(),
    1002: f"{TEXT_GENERATOR.prose(3)} You dimwit, you numbskull.",
    1003: f"First.\n{BOILERPLATE}",
    1004: f"Second.\n{BOILERPLATE}",
    1005: BOILERPLATE,
    1006: LONG_LINE,
    1007: f"{LONG_LINE} and more",
    1008: f"{TEXT_GENERATOR.prose(4)} {ITEM} {TEXT_GENERATOR.prose(2)}",
}
DUPLICATE_ROW = (3, TEXT_GENERATOR.prose(4), "en", "a", 0)
EDGE_CASE_ROWS = [
    *[(1, None, None, None, None), (2, "", "en", "a", 0), DUPLICATE_ROW, DUPLICATE_ROW],
    *[
        (None, TEXT_GENERATOR.prose(4), None, None, None),
        (4, TEXT_GENERATOR.prose(5000), "en", None, 0),
    ],
]
# Expected output doc_ids when each stage runs on EDGE_CASE_ROWS.
EXPECTED_EDGE_CASE_IDS = {
    "quality_classifier": [None, 3, 3, 4],
    "line_dedup": [None, 1, 2, 3, 3, 4],
    "jaccard_join": [None, 1, 2, 3, 4],
    "decontamination": [None, 1, 2, 3, 3, 4],
    "source_mixing": [None, *[3] * 6, 4],
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    texts = {
        n: text for n, (text, _, _) in enumerate(LABELLED_TEXTS, start=100)
    } | INJECTED_TEXTS
    tables = {
        "documents": [
            (n, text, "en", "ab"[n % 2], len(text)) for n, text in texts.items()
        ],
        "labels": [
            (n, *example[1:]) for n, example in enumerate(LABELLED_TEXTS, start=100)
        ],
        "benchmark": [(1, ITEM)],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_its_injected_cases_and_keeps_clean_documents(
    spark, corpus_dir, monkeypatch
):
    outputs = []

    def capture_stage_output(df):
        outputs.append(settle(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "settle", capture_stage_output)
    mixed = corpus_pipeline.run(spark, corpus_dir)

    expected_ids = {
        n
        for n, example in enumerate(LABELLED_TEXTS, start=100)
        if example[1:] == (1, 0)
    } | set(INJECTED_TEXTS)
    for output, dropped_ids in zip(outputs, [{1001, 1002}, {1005}, {1007}, {1008}]):
        expected_ids -= dropped_ids
        assert output.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(output, "doc_id")
        } == expected_ids
    assert collect_sorted_rows(
        outputs[3].where("doc_id = 1004"), "text", "n_chars"
    ) == [("Second.", 7)]
    word_counts = {"a": 0, "b": 0}
    for source, text in collect_sorted_rows(mixed, "source", "text"):
        word_counts[source] += len(text.split())
    assert word_counts["b"] == pytest.approx(2 * word_counts["a"], abs=450)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, corpus_dir, name, stage
):
    schema = f"{SCHEMAS['documents']}, keep int, n_removed int, row int, copy_no int"
    documents = frame(spark, [(*row, 7, 7, 7, 7) for row in EDGE_CASE_ROWS], schema)
    actual = collect_sorted_rows(stage(spark, documents, corpus_dir), "doc_id")
    assert [doc_id for (doc_id,) in actual] == EXPECTED_EDGE_CASE_IDS[name]
    assert stage(spark, documents.limit(0), corpus_dir).isEmpty()
