"""Test line-window deduplication against a sequential reference implementation."""

import pytest

from ledgermill.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import TextGenerator, frame
from tests.support import collect_sorted_rows


def reference_line_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        non_blank_positions, removed_positions = [
            pos for pos, line in enumerate(lines) if line.strip()
        ], set()
        for start in range(len(non_blank_positions) - window_size + 1):
            positions = non_blank_positions[start : start + window_size]
            window = tuple(lines[pos].strip() for pos in positions)
            if window in seen:
                removed_positions.update(range(positions[0], positions[-1] + 1))
            seen.add(window)
        deduplicated = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
        yield doc_id, deduplicated, len(lines), len(removed_positions)


@pytest.mark.parametrize("length", [1, 3])
def test_removes_duplicate_windows_and_keeps_first_occurrence(spark, scattered, length):
    generator = TextGenerator(1)
    lines = ["a", " a\r", "b", "c", "d", "é", "f g", "", " "]
    rows = [
        (n, "\n".join(generator.choices(lines, k=generator.randrange(14))))
        for n in range(80)
    ]
    actual = collect_sorted_rows(remove_repeated_lines(frame(spark, rows), length))
    assert actual == list(reference_line_dedup(rows, length))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a\nb\nc\nlast", 0, "x"),
        *[(1, None, 1, None), (2, "", 2, None)],
        *[(3, "a\nb\nc\nd", 3, None)] * 2,
        *[(4, "new\na\nb\n\nc\nd\nend", None, None), (5, "a\nb", 5, None)],
    ]
    documents = frame(
        spark, rows, "doc_id bigint, text string, result int, n_lines string"
    )
    result = remove_repeated_lines(documents)
    assert result.columns == ["doc_id", "text", "result", "n_lines", "n_removed"]
    assert collect_sorted_rows(result) == [
        (None, "last", 0, 4, 3),
        *[(1, None, 1, 0, 0), (2, "", 2, 0, 0)],
        *[(3, "a\nb\nc\nd", 3, 4, 0)] * 2,
        *[(4, "new\nend", None, 7, 5), (5, "a\nb", 5, 2, 0)],
    ]


def test_keeps_shared_window_once_when_documents_have_same_id(spark):
    result = remove_repeated_lines(frame(spark, [(1, "a\nb\nc\nx"), (1, "y\na\nb\nc")]))
    assert collect_sorted_rows(result, "n_removed") == [(0,), (3,)]


def test_handles_document_with_many_lines(spark):
    rows = [(1, "\n".join(f"line {n % 150_000}" for n in range(200_000)))]
    assert collect_sorted_rows(remove_repeated_lines(frame(spark, rows))) == list(
        reference_line_dedup(rows, 3)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_lines(frame(spark, []))) == []
