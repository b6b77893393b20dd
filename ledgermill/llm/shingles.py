"""Build word shingle sets and estimate each shingle's document frequency in a corpus."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.arrays import distinct
from ledgermill.llm.batches import iter_text_slices
from ledgermill.llm.words import Words, ngram_hashes
from ledgermill.operators.partitioning import get_parallelism

# Shingles are counted in a fixed-size table, indexed by the low bits of their hashes.
SLOT_BITS = 22
SLOT_MASK = (1 << SLOT_BITS) - 1
MAX_LEVEL = 15

_NUM_STRIPES = 64
_COUNTS_SCHEMA = "stripe int, counts binary"


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than `shingle_words` words forms a single shingle, or none if it has no words.
    """
    for chunk in iter_text_slices(texts):
        words = Words.of(pc.ascii_lower(texts[chunk]))
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, shingle_words)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < shingle_words:
                yield ngram_hashes(hashes[start:stop], stop - start)
            else:
                yield distinct(shingles[start : stop - shingle_words + 1])


def compute_frequency_levels(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """Return each hash slot's document frequency as a log2 level above a median-based baseline.

    All documents are counted. Hash collisions can only overestimate a count, so level 0 contains
    only rare shingles. The result takes 4 MB regardless of corpus size.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            for shingles in iter_shingle_sets(batch["text"], shingle_words):
                counts[shingles.view(np.int64) & SLOT_MASK] += 1
        yield from _serialize_stripes(dict(enumerate(counts.reshape(_NUM_STRIPES, -1))))

    partial_counts = documents.select("text").mapInArrow(count_shingles, _COUNTS_SCHEMA)
    # Each task emits a row per stripe, too many for one reducer in a large job, so pre-aggregate.
    if (num_salts := get_parallelism(documents.sparkSession) // _NUM_STRIPES) > 1:
        salt = F.pmod(F.hash("counts"), F.lit(num_salts))
        partial_counts = partial_counts.repartition("stripe", salt).mapInArrow(
            _sum_stripe_counts, _COUNTS_SCHEMA
        )
    counts = np.zeros((_NUM_STRIPES, (1 << SLOT_BITS) // _NUM_STRIPES), np.float32)
    for row in (
        partial_counts.repartition("stripe")
        .mapInArrow(_sum_stripe_counts, _COUNTS_SCHEMA)
        .collect()
    ):
        counts[row.stripe] = _deserialize_stripe(row.counts)
    baseline = 2 * np.median(counts) + 16
    levels = np.ceil(np.log2(np.maximum(counts.ravel() / baseline, 1)))
    return np.minimum(levels, MAX_LEVEL).astype(np.uint8)


def _sum_stripe_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            totals[stripe] = totals.get(stripe, 0) + _deserialize_stripe(counts.as_py())
    yield from _serialize_stripes(totals)


def _serialize_stripes(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Serialize each non-zero stripe using the smallest integer type that fits its counts."""
    for stripe, counts in stripes.items():
        if max_count := counts.max():
            payload = counts.astype(np.min_scalar_type(max_count)).tobytes()
            yield pa.record_batch(
                {"stripe": pa.array([stripe], pa.int32()), "counts": [payload]}
            )


def _deserialize_stripe(payload: bytes) -> np.ndarray:
    return np.frombuffer(
        payload, f"u{len(payload) * _NUM_STRIPES >> SLOT_BITS}"
    ).astype(np.uint64)
