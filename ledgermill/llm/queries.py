"""Queries that run each operator on a full table in a data directory, with auditable output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm import decontamination, mixing, secret_scan
from ledgermill.llm.chat_formatting import format_windows, compute_conversation_digests
from ledgermill.llm.chat_template import make_bpe_token_counter
from ledgermill.llm.credential_examples import generate_synthetic_credentials
from ledgermill.llm.html_extraction import extract_main_text, fit_content_model
from ledgermill.llm.jaccard_join import find_near_duplicate_groups
from ledgermill.llm.line_dedup import remove_repeated_lines
from ledgermill.llm.quality import score_quality
from ledgermill.llm.substring_dedup import remove_repeated_passages
from ledgermill.llm.tables import read_corpus_table
from ledgermill.llm.top_k_search import top_k_inner_products

SOURCE_WEIGHTS = (1, 2, 3)
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_content_model(pages))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and compute digests of their turns and targets."""
    return compute_conversation_digests(
        format_windows(conversations, make_bpe_token_counter())
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    items = decontamination.split_at_last_sentence(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks = decontamination.find_leaks(documents, items)
    return decontamination.build_contamination_report(documents, leaks)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th vector, after quantizing to 1/256."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value))

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_k_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document, using round-robin source weights of 1, 2 and 3."""
    sizes = mixing.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(documents.select("doc_id", "text"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, shingle_words=3, threshold=0.9)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 35+ words; return word counts and a hash of the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized = F.trim(
        F.regexp_replace(
            F.ifnull("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        )
    )
    return remove_repeated_passages(documents, min_words=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and toxicity, using source as the host and language as the path."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    inputs = documents.select("doc_id", "text", "source", "lang")
    scored = score_quality(inputs, labels, host=F.col("source"), path=F.col("lang"))
    return scored.select(
        "doc_id", "keep", "quality", "toxicity", "host_quality", "path_quality"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the base-rule matches.

    A span covers the full match, so an assignment's span includes its keyword.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = secret_scan.label_credentials_by_rules(documents)
    formats = secret_scan.learn_formats(
        labelled, documents, known=generate_synthetic_credentials()
    )
    kinds = [kind for kind, _, _ in secret_scan.BASE_RULES]

    def filter_by_kind(*included_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*included_kinds))

    def to_match_span(secret: Column) -> Column:
        rank = F.array_position(F.lit([*kinds, secret_scan.LEARNED_KIND]), secret.kind)
        start = secret.match_start.alias("start")
        stop = secret.stop.alias("stop")
        return F.struct(start, rank.alias("rank"), stop, secret.kind.alias("kind"))

    def format_spans(secrets: Column) -> Column:
        matches = F.sort_array(F.transform(secrets, to_match_span))
        spans = F.transform(
            matches, lambda m: F.concat_ws(":", m.kind, m.start, m.stop)
        )
        return F.array_join(spans, ",")

    return secret_scan.find_secrets(documents, formats).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
