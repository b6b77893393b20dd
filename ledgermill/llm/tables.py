"""Corpus tables, each stored in the data directory as a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored. It is expected to have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, name))
