"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, so
duplicate vectors do not cause skew. Each query first searches one shard. Its kth match there is the
threshold for all other shards, which prune nodes that cannot beat it and return only better matches.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgermill.llm.arrays import from_list_array, offsets_to_row_indices, ranges
from ledgermill.llm.batches import Columns, per_group, map_groups
from ledgermill.llm.kd_tree import KdTree
from ledgermill.llm.rows import settle

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
# No inner product of vectors below this squared norm overflows a 64-bit integer.
_MAX_SQUARED_NORM = {"bigint": 2.0**63 * (1 - 1e-9), "double": 1e300}


def top_k_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, skip_own_id: bool = True
) -> DataFrame:
    """Return up to k best matches per query as `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need `vec_id` and `vector` columns. Scores are exact integers if both hold integers,
    and doubles otherwise. Ties go to the smaller id. Shorter vectors are zero-padded.

    Rows with a null id are dropped, as are vectors that are null, contain a null or non-finite
    component, or are large enough to overflow a score. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored, and an empty input yields no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = [
        df.schema["vector"].dataType.elementType for df in (vectors, queries)
    ]
    score_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    vectors, queries = (
        settle(_clean_vectors(df, score_type)) for df in (vectors, queries)
    )
    num_queries = queries.count()
    num_shards = math.ceil(vectors.count() / SHARD_ROWS) or 1

    def search_shards(shard_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        num_blocks = math.ceil(queries_per_shard / BLOCK_ROWS) or 1
        vector_rows = vectors.withColumns(
            {"shard": _hash_bucket(num_shards), "block": _explode_buckets(num_blocks)}
        )
        query_rows = shard_queries.withColumns(
            {"asks": F.lit(True), "block": _hash_bucket(num_blocks, seed=1)}
        )
        rows = query_rows.unionByName(vector_rows, allowMissingColumns=True)
        return map_groups(
            rows.withColumn("tile", F.col("shard") * num_blocks + F.col("block")),
            "tile",
            per_group("tile", partial(_search_tile, k=k, skip_own_id=skip_own_id)),
            f"query_id bigint, vec_id bigint, score {score_type}",
        )

    first_pass = settle(
        search_shards(
            queries.withColumn("shard", _hash_bucket(num_shards)),
            num_queries / num_shards,
        )
    )
    thresholds = _rank_matches(first_pass).where(F.col("rank") == k)
    thresholds = thresholds.select(
        F.col("query_id").alias("vec_id"), F.struct("score", "vec_id").alias("kth")
    )
    fanout_queries = (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("shard", _explode_buckets(num_shards))
        .where(F.col("shard") != _hash_bucket(num_shards))
    )
    return _rank_matches(
        first_pass.union(search_shards(fanout_queries, num_queries))
    ).where(F.col("rank") <= k)


def _clean_vectors(df: DataFrame, element_type: str) -> DataFrame:
    squared_norm = F.reduce(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.where(
            F.col("vec_id").isNotNull()
            & (squared_norm < _MAX_SQUARED_NORM[element_type])
        )
        .groupBy("vec_id")
        .agg(F.min("vector").cast(f"array<{element_type}>").alias("vector"))
    )


def _hash_bucket(num_buckets: int, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_buckets - 1)))


def _rank_matches(matches: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score")


def _search_tile(tile: pa.RecordBatch, k: int, skip_own_id: bool) -> Columns:
    """Build the KD-tree for one shard and run one block of queries against it."""
    values, offsets = from_list_array(tile["vector"])
    matrix = np.zeros((tile.num_rows, max(np.diff(offsets).max(), 1)), values.dtype)
    matrix[offsets_to_row_indices(offsets), ranges(0, np.diff(offsets))] = values
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].is_valid().to_numpy(zero_copy_only=False)

    query_ids, vec_ids, scores = [], [], []
    if is_query.any() and not is_query.all():
        tree = KdTree.of(ids[~is_query], matrix[~is_query])
        queries = tile.drop_columns("vector").filter(is_query).to_pylist()
        for vector, query in zip(matrix[is_query], queries):
            kth_match = query.get("kth")
            threshold = (
                (kth_match["score"], -kth_match["vec_id"])
                if kth_match
                else (-math.inf, 0)
            )
            excluded_id = query["vec_id"] if skip_own_id else None
            for score, negated_id in tree.search(vector, k, excluded_id, threshold):
                query_ids.append(query["vec_id"])
                vec_ids.append(-negated_id)
                scores.append(score)
    return query_ids, vec_ids, scores
