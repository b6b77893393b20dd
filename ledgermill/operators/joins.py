"""Skew-tolerant joins and join key prefilters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits the broadcast table of 64-bit hashes to a few tens of megabytes.
MOST_BROADCAST_KEYS = 1_000_000
# Maximum size of an IN-list filter, which lets the scan prune partitions and skip row groups.
MOST_LISTED_VALUES = 200


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions across
    tasks. Skew join optimization needs a plain shuffle on both sides, so it does not apply when
    Spark reuses the partitioning from an aggregation on the same key. Adding a hash to the join
    key prevents that reuse, and lets the sort compare integers instead of long strings.
    """
    key_hash = F.xxhash64(*key)
    left = rows.withColumn("_key_hash", key_hash)
    right = table.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *key], how).drop("_key_hash")


def prefilter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in `filter_keys`, as far as is possible without a shuffle.

    This keeps small batches over a large table cheap: each key column's values or min/max range
    are pushed down to the file scan, and the key hashes are broadcast if there are few enough.
    The result may contain false positives.
    """
    bounds = [F.struct(*map(agg_func, key)) for agg_func in (F.min, F.max)]
    key_count, min_values, max_values = filter_keys.agg(F.count("*"), *bounds).first()
    for column, low, high in zip(key, min_values, max_values):
        rows = rows.where(F.col(column).between(F.lit(low), F.lit(high)))
    if key_count > MOST_BROADCAST_KEYS:
        return rows
    if 1 < key_count <= MOST_LISTED_VALUES:
        rows = prefilter_by_values(rows, filter_keys, key)
    key_hashes = F.broadcast(filter_keys.select(F.xxhash64(*key).alias("_wanted")))
    return rows.join(key_hashes, F.xxhash64(*key) == F.col("_wanted"), "left_semi")


def build_key_prefilter(filter_keys: DataFrame, key: Sequence[str]) -> Column:
    """Build a composable, shuffle-free predicate that matches the keys in `filter_keys`.

    As with `prefilter_by_keys`, false positives are possible. If there are too many keys to
    broadcast, every row matches.
    """
    if filter_keys.count() > MOST_BROADCAST_KEYS:
        return F.lit(True)
    return F.xxhash64(*key).isin(F.broadcast(filter_keys.select(F.xxhash64(*key))))


def prefilter_by_values(
    rows: DataFrame, filter_values: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter each column to its values in `filter_values`, unless they exceed the IN-list limit."""
    distinct_rows = (
        filter_values.select(*columns)
        .distinct()
        .limit(MOST_LISTED_VALUES + 1)
        .collect()
    )
    if len(distinct_rows) <= MOST_LISTED_VALUES:
        for column in columns:
            rows = rows.where(
                F.col(column).isin({row[column] for row in distinct_rows})
            )
    return rows
