"""Helpers for document keys, pass-through columns and materializing intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.sources.scratch import materialize

# Sentinel for null IDs, so that they sort last.
MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return the non-null surrogate key `doc`, which distinguishes texts sharing a `doc_id`."""
    return F.xxhash64("doc_id", F.col("text").isNull(), "text").alias("doc")


def pack_rows(documents: DataFrame) -> DataFrame:
    """Add the `doc` key and nest all input columns in a `row` struct to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add the result columns, replacing any with the same name."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return rows.select(*columns.values())


def settle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and delete its shuffle files immediately.

    The table survives executor loss, so no retry needs those files. Spark would otherwise keep them
    until a garbage collection, and shuffle data from every step of a job would accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
