"""Test queries on the sample corpus against reference SQL or values derived from the input."""

import html
import re
from hashlib import sha256

import pytest

from ledgermill.llm import queries, queries_sql
from ledgermill.llm.tables import SCHEMAS, read_corpus_table
from tests.books import read_stored_rows
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
    ],
    ids=["vectors", "lines", "jaccard", "substrings"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert (
        assert_matches_sql(query(spark, sample_dir), statement, sample_dir, SCHEMAS) > 0
    )


def test_conversations_round_trip(spark, sample_dir):
    digests = queries.chat_digests(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    actual = digests.drop("formatted_chars", "n_windows")
    assert assert_matches_sql(actual, queries_sql.CHAT_DIGESTS, sample_dir, SCHEMAS) > 0


def test_all_base_secrets_are_counted_and_listed(spark, sample_dir):
    result = queries.secret_spans(spark, sample_dir)
    counts = result.drop("base_sha256", "spans")
    assert (
        assert_matches_sql(counts, queries_sql.BASE_SECRET_COUNTS, sample_dir, SCHEMAS)
        > 0
    )
    base_only = result.where("spans not like '%format%'")
    assert base_only.where("base_sha256 <> sha2(spans, 256)").isEmpty()


def test_secret_spans_and_digest_cover_full_matches(spark, tmp_path):
    # Fake credentials, used only in this test.
    digest = "0123456789abcdef"
    access_key = "AKIA" + "X" * 14
    cases = [
        (None, ""),
        ("token=eleven-char", ""),
        (f'é😀 Token = "{digest}"', "assign:3:28,hex:12:28"),
        (f"{digest}api_key:{access_key}", "hex:0:17,assign:16:42,access:24:42"),
        (f"{access_key}SECRET=twelve.chars", "access:0:24,assign:18:37"),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        queries.secret_spans(spark, tmp_path), "doc_id", "spans", "base_sha256"
    )
    assert actual == [
        (n, spans, sha256(spans.encode()).hexdigest())
        for n, (_, spans) in enumerate(cases)
    ]


def test_html_main_text_matches_article_text(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    texts = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_stored_rows(sample_dir, "pages")
    }
    actual = collect_sorted_rows(
        queries.html_main_text(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == [
        (page_id, text, len(text)) for page_id, text in sorted(texts.items())
    ]


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    items = [normalize_text(row) for row in read_stored_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
    )
    assert dict(actual) == expected and any(expected.values())
