"""An exact Jaccard similarity self-join on word shingles, returning pairs or groups.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compute the signatures of each set's token-combination prefix; see `prefix_signatures`.
3. Count signature frequencies. Similar sets share at least k signatures, so each set can prune its
   unique signatures and its k - 1 most frequent ones, such as those from boilerplate.
4. Treat sets that retain the same signature as candidates. The blocking key is the signature's
   smallest document key, so a near-duplicate cluster needs few blocks, not one per signature.
5. Verify each block on the full sets, in bounded-size tiles. For groups, a tile emits just enough
   edges to connect its similar sets, and the groups are the resulting connected components.

A block too large for one tile is hash-partitioned into chunks. For groups, adjacent chunks are
verified first, which connects a cluster of any size in linear time. Only the sets still outside
the block's largest component are then compared against all chunks.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.arrays import lengths_to_offsets, run_offsets, to_list_array
from ledgermill.llm.batches import Columns, map_groups, map_text_batches
from ledgermill.llm.prefix_signatures import PrefixScheme
from ledgermill.llm.rows import MAX_ID, document_key, pack_rows, settle, unpack_rows
from ledgermill.llm.shingles import compute_frequency_levels, iter_shingle_sets
from ledgermill.operators.graphs import connected_components
from ledgermill.operators.joins import lookup_join, prefilter_by_keys

# A tile holds two chunks. A set's weight is its size plus a fixed overhead, to cap sets per chunk.
CHUNK_WEIGHT = 1_000_000
_SET_WEIGHT = 500
_NODE_TYPE = "struct<id: bigint, doc: bigint>"

# The indices of two sets in a tile, and their similarity if they are directly linked.
Edge = tuple[int, int, float | None]


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest connected ID.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `threshold`. Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are
    compared by 64-bit hash. A text shorter than a shingle forms one shingle, and texts are never
    truncated. Null and blank texts match nothing.

    A null `doc_id` sorts last, so `component_id` is null only if every ID in the group is null.
    Different texts with the same ID are separate documents, and duplicate rows get the same result.
    Other columns are ignored. Empty input produces empty output.
    """
    return _with_component_roots(documents, shingle_words, threshold).select(
        "doc_id", "n_shingles", _id("leader", "component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ID in each group from `find_near_duplicate_groups`.

    All columns are preserved. ID ties are broken by hash, and duplicate rows are kept only once.
    """
    roots = (
        _with_component_roots(documents, shingle_words, threshold)
        .select("leader.doc")
        .distinct()
    )
    return unpack_rows(
        pack_rows(documents).dropDuplicates(["doc"]).join(roots, "doc", "left_semi")
    )


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all edges underlying `find_near_duplicate_groups` as (representative pairs, members).

    Members map each row's `doc_id` to its `representative_id`, the smallest ID among rows with the
    same shingle set. Pairs have the columns `doc_id`, `other_id` and `similarity`. A cluster of n
    near-duplicates produces about n^2 / 2 pairs, so use this only when the pairs are needed.
    """
    join = _PrefixJoin(documents, shingle_words, threshold)
    edges = join.verify(_assign_all_pair_tiles(join.members), _all_edges).distinct()
    pairs = edges.select(
        _id("first", "doc_id"), _id("second", "other_id"), "similarity"
    )
    representatives = join.signed.groupBy("set_hash").agg(
        F.min(_node_struct()).alias("first")
    )
    members = lookup_join(
        join.signed.select("doc_id", "set_hash"), representatives, ["set_hash"]
    )
    return pairs, members.select("doc_id", _id("first", "representative_id"))


class _PrefixJoin:
    """Prefix-filter join state: document signatures (`signed`) and candidate block `members`."""

    def __init__(self, documents: DataFrame, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.texts = documents.select(document_key(), "doc_id", "text")
        self.signed = settle(
            _compute_signatures(self.texts, shingle_words, PrefixScheme(self.threshold))
        )
        self.members = settle(
            _with_chunks(settle(_build_candidate_blocks(self.signed)))
        )

    def verify(
        self, assignments: DataFrame, links_of: Callable[["_Tile"], Iterator[Edge]]
    ) -> DataFrame:
        """Verify the tiles in `assignments` and return edges from a `first` to a `second` node."""
        tiles = settle(
            assignments.groupBy("doc").agg(F.collect_set("tile").alias("tiles"))
        )
        texts = prefilter_by_keys(self.texts, tiles, ["doc"]).dropDuplicates(["doc"])
        tiled_texts = texts.join(tiles, "doc")
        return map_groups(
            tiled_texts.select(
                F.explode("tiles").alias("tile"), _node_struct().alias("node"), "text"
            ),
            "tile",
            partial(_verify_tiles, self.shingle_words, self.threshold, links_of),
            f"first {_NODE_TYPE}, second {_NODE_TYPE}, similarity double",
        )


def _with_component_roots(
    documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and component root (`leader`: `id`, `doc`)."""
    join = _PrefixJoin(documents, shingle_words, threshold)
    doc_signatures = join.signed

    def find_edges(assignments: DataFrame) -> DataFrame:
        return join.verify(assignments, _spanning_edges).drop("similarity")

    roots = connected_components(find_edges(_assign_ring_tiles(join.members)))
    if not (large_block_members := join.members.where("chunks > 3")).isEmpty():
        residual_edges = settle(
            find_edges(_assign_residual_tiles(large_block_members, roots))
        )
        if not residual_edges.isEmpty():
            roots = connected_components(roots.union(residual_edges))

    linked_docs = doc_signatures.join(
        roots.select("node.doc", F.col("root").alias("leader")), "doc"
    )
    set_roots = (
        doc_signatures.select("set_hash", _node_struct().alias("leader"))
        .union(linked_docs.select("set_hash", "leader"))
        .groupBy("set_hash")
        .agg(F.min("leader").alias("leader"))
    )
    return lookup_join(
        doc_signatures.select("doc_id", "n_shingles", "set_hash"),
        set_roots,
        ["set_hash"],
    )


def _node_struct() -> Column:
    return F.struct(F.coalesce("doc_id", F.lit(MAX_ID)).alias("id"), "doc")


def _id(node_col: str, output_col: str) -> Column:
    return F.nullif(F.col(node_col)["id"], F.lit(MAX_ID)).alias(output_col)


def _compute_signatures(
    texts: DataFrame, shingle_words: int, scheme: PrefixScheme
) -> DataFrame:
    levels = texts.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(texts, shingle_words)
    )

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        sets = list(iter_shingle_sets(batch["text"], shingle_words))
        sizes = [len(shingles) for shingles in sets]
        set_hashes = np.array([shingles.sum() for shingles in sets]).view(np.int64)
        signatures = [scheme.signatures(shingles, levels.value) for shingles in sets]
        offsets = lengths_to_offsets(
            [len(set_signatures) for set_signatures in signatures]
        )
        return (
            batch["doc"],
            batch["doc_id"],
            np.where(sizes, set_hashes, batch["doc"].to_numpy()),
            sizes,
            [scheme.least_shared(size) for size in sizes],
            to_list_array(np.concatenate(signatures).view(np.int64), offsets),
        )

    return map_text_batches(
        texts,
        compute_batch_signatures,
        "doc bigint, doc_id bigint, set_hash bigint, n_shingles bigint, least_shared int, "
        "signatures array<bigint>",
    )


def _build_candidate_blocks(doc_signatures: DataFrame) -> DataFrame:
    """Assign each distinct set to blocks so that any two similar sets share at least one block."""
    sets = doc_signatures.groupBy("set_hash", "n_shingles", "least_shared").agg(
        F.min(_node_struct())["doc"].alias("doc"),
        F.first("signatures").alias("signatures"),
    )
    postings = sets.select("doc", F.explode("signatures").alias("signature"))
    shared_signatures = settle(
        postings.groupBy("signature")
        .agg(F.count("*").alias("holders"), F.min("doc").alias("block"))
        .where("holders > 1")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("holders", "signature", "block"))
    )
    prefix_length = F.greatest(F.size("shared") - F.col("least_shared") + 1, F.lit(0))
    return (
        postings.join(shared_signatures, "signature")
        .groupBy("doc")
        .agg(rarest_first.alias("shared"))
        .join(sets.drop("signatures"), "doc")
        .select(
            "doc",
            (F.col("n_shingles") + _SET_WEIGHT).alias("weight"),
            F.explode(
                F.array_distinct(F.slice("shared.block", 1, prefix_length))
            ).alias("block"),
        )
    )


def _with_chunks(members: DataFrame) -> DataFrame:
    """Drop singleton blocks and add each member's `chunk` and its block's number of `chunks`."""
    blocks = (
        members.groupBy("block")
        .agg(
            F.count("*").alias("size"),
            F.ceil(F.sum("weight") / CHUNK_WEIGHT).alias("chunks"),
        )
        .where("size > 1")
    )
    return lookup_join(members, blocks, ["block"], "inner").select(
        "doc",
        "block",
        "chunks",
        F.pmod(F.xxhash64("doc", "block"), "chunks").alias("chunk"),
    )


def _assign_all_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each chunk with every chunk in its block."""
    paired = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    tile = F.xxhash64("block", F.least("chunk", "other"), F.greatest("chunk", "other"))
    return paired.select("doc", tile.alias("tile"))


def _assign_ring_tiles(members: DataFrame) -> DataFrame:
    """Assign each chunk to one tile with the previous chunk and one with the next."""
    n_tiles = F.when(F.col("chunks") > 2, F.col("chunks")).otherwise(1)
    tiles = [
        F.xxhash64("block", F.pmod(F.col("chunk") + step, n_tiles)) for step in (0, 1)
    ]
    return members.select("doc", F.explode(F.array(*tiles)).alias("tile"))


def _assign_residual_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign tiles that pair members outside a block's largest component with all its chunks."""
    grouped = members.join(roots.select("node.doc", "root"), "doc", "left").withColumn(
        "group", F.coalesce("root.doc", "doc")
    )
    residual_fraction = 1 - F.max("count") / F.sum("count")
    blocks = (
        grouped.groupBy("block", "chunks", "group")
        .count()
        .groupBy("block")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.ceil(F.max("chunks") * residual_fraction).alias("stray_chunks"),
        )
        .where("stray_chunks > 0")
    )
    grouped = settle(lookup_join(grouped, blocks, ["block"], "inner"))

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    replicated_members = grouped.withColumn(
        "stray_chunk", explode_range("stray_chunks")
    )
    residual_members = grouped.where("group <> largest").withColumns(
        {"stray_chunk": F.pmod("doc", "stray_chunks"), "chunk": explode_range("chunks")}
    )
    tile = F.xxhash64("block", "chunk", "stray_chunk")
    return replicated_members.unionByName(residual_members).select(
        "doc", tile.alias("tile")
    )


class _Tile:
    """The shingle sets of one tile, encoded as bitsets for exact comparison."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.threshold = threshold
        self.bits = _shared_token_bitsets(np.concatenate(sets), self.sizes)

    def compare(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare `candidates` with `probe`, returning a threshold mask and the similarities."""
        intersection = np.bitwise_count(self.bits[candidates] & self.bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        union = self.sizes[candidates] + self.sizes[probe] - intersection
        is_similar = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return is_similar, intersection / union


def _verify_tiles(
    shingle_words: int,
    threshold: Fraction,
    links_of: Callable[[_Tile], Iterator[Edge]],
    batch: pa.RecordBatch,
) -> Columns:
    batch = batch.take(np.lexsort([*batch["node"].flatten()[::-1], batch["tile"]]))
    sets = iter_shingle_sets(batch["text"], shingle_words)
    endpoints, similarities = [], []
    for start, stop in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
        tile = _Tile(list(islice(sets, stop - start)), threshold)
        for first, second, similarity in links_of(tile):
            endpoints.append((start + first, start + second))
            similarities.append(similarity)
    return (
        *map(batch["node"].take, np.array(endpoints, np.int64).reshape(-1, 2).T),
        similarities,
    )


def _all_edges(tile: _Tile) -> Iterator[Edge]:
    for probe in range(len(tile.sizes) - 1):
        candidates = np.arange(probe + 1, len(tile.sizes))
        is_similar, similarity = tile.compare(probe, candidates)
        yield from zip(
            repeat(probe),
            candidates[is_similar].tolist(),
            similarity[is_similar].tolist(),
        )


def _spanning_edges(tile: _Tile) -> Iterator[Edge]:
    """Yield an edge from the first set of each connected component to each of its other sets."""
    unvisited = np.arange(len(tile.sizes))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_similar, _ = tile.compare(frontier.pop(), unvisited)
            neighbours, unvisited = (
                unvisited[is_similar].tolist(),
                unvisited[~is_similar],
            )
            frontier += neighbours
            yield from ((root, member, None) for member in neighbours)


def _shared_token_bitsets(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitset per set, with a bit for each token that occurs in at least two sets."""
    order = np.argsort(tokens)
    doc_freqs = np.diff(run_offsets(tokens[order]))
    row = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bit = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    width = len(doc_freqs) // 64 + 1
    bits = np.zeros(len(sizes) * width, np.uint64)
    np.add.at(bits, row * width + bit // 64, np.uint64(1) << (bit % 64).view(np.uint64))
    return bits.reshape(-1, width)
