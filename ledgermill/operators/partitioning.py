"""Repartitioning and skew detection for cases where Spark's defaults balance tasks poorly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Groups up to this size fit easily in one task, regardless of their share of the table.
ALWAYS_SMALL_ROWS = 10_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the tasks per stage: the shuffle partition count, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_by_hash(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Hash-partition the rows across all cores by `key`, or by all columns if no key is given.

    Spark sizes partitions in bytes, which would leave only a few tasks to unpack or explode a
    compact input. An explicit partition count prevents it from coalescing the partitions again.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *(key or rows.columns))


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by `key` across all cores if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )


def in_large_group(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching skewed keys, or None if there are none.

    A key is skewed if its row count exceeds both ALWAYS_SMALL_ROWS and the average rows per task.
    There are fewer such keys than tasks, so their hashes can be inlined in the predicate.
    """
    key_hash, count = F.xxhash64(*key), F.col("count")
    group_sizes = rows.groupBy(key_hash.alias("key_hash")).count()
    rows_per_task = group_sizes.agg(
        F.sum(count) / get_parallelism(rows.sparkSession)
    ).scalar()
    large_groups = group_sizes.where(
        (count > ALWAYS_SMALL_ROWS) & (count > rows_per_task)
    ).collect()
    return (
        key_hash.isin([group.key_hash for group in large_groups])
        if large_groups
        else None
    )
