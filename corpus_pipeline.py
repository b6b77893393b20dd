"""Five-stage pipeline that filters, deduplicates and samples raw documents into a training mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_at_last_sentence,
)
from ledgermill.llm.jaccard_join import drop_near_duplicates
from ledgermill.llm.line_dedup import remove_repeated_lines
from ledgermill.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from ledgermill.llm.quality import score_quality
from ledgermill.llm.queries import SOURCE_WEIGHTS
from ledgermill.llm.rows import settle
from ledgermill.llm.tables import read_corpus_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, toxic and empty documents using the quality classifier."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    scored = score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))
    return scored.where("keep").select(*DOCUMENT_COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents that become blank.

    `n_chars` is recomputed for modified documents. All others, even null or empty, are unchanged.
    """
    is_unchanged = F.col("n_removed") == 0
    return (
        remove_repeated_lines(docs)
        .where(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Uses a Jaccard threshold of 0.8 on five-word shingles. Blank documents are kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty documents are kept."""
    benchmark_items = split_at_last_sentence(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), find_leaks(docs, benchmark_items)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using source weights that cycle through 1, 2 and 3.

    Each document appears up to three times, numbered by `copy_no`. The total word count is roughly
    preserved. Documents without words are excluded.
    """
    sizes = compute_document_sizes(docs)
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return apply_mix(docs.select(*DOCUMENT_COLUMNS), plan)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the `documents`, `labels` and `benchmark` tables in `sf_dir`.

    Each stage's output is written as Parquet to the shared folder and read back. Stages keep only
    the `documents` columns, leave null, tie and duplicate handling to their operators, and return
    empty output for empty input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
