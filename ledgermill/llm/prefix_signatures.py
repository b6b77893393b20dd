"""Prefix filtering with token combinations: similar sets are guaranteed to share signatures.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by
ascending frequency and grouped into classes. A rare token is a signature on its own. Frequent
tokens would produce false-positive pairs, so they are only used in combinations of two or three.
Each frequent class is hashed into buckets of a few prefix tokens, and combinations are generated
within a bucket.

A bucket with n tokens of class k has no shared signature only when at least n - k + 1 of them are
missing from the other set. The sum of this over all buckets is the prefix's *coverage*. A prefix is
extended until its coverage equals the number of tokens a similar set can be missing, plus a
surplus. Given two similar sets, the common tokens of the prefix that ends first in sort order all
appear in the other prefix and still cover the surplus, so the sets share at least that many
signatures.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from ledgermill.llm.arrays import distinct
from ledgermill.llm.shingles import MAX_LEVEL, SLOT_BITS, SLOT_MASK

# Number of tokens per signature, indexed by frequency level.
COMBINATION_SIZES = (1, *[2] * 4, *[3] * (MAX_LEVEL - 4))
# Tokens per bucket index that add no coverage: one in the pair class, two in the triple class.
_IDLE_PER_CELL = 3
_COVERAGE_PER_CELL = 2
_LEVEL_SHIFT = 60


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a minimum Jaccard similarity of `threshold`."""

    threshold: Fraction

    def signatures(self, shingles: np.ndarray, slot_levels: np.ndarray) -> np.ndarray:
        """Return the distinct signatures of a set, given the frequency level of each slot."""
        size = len(shingles)
        levels = slot_levels[shingles.view(np.int64) & SLOT_MASK].astype(np.uint64)
        tokens = np.sort(levels << _LEVEL_SHIFT | shingles >> (64 - _LEVEL_SHIFT))
        min_match_size = math.ceil(self.threshold * size)
        coverage = size - min_match_size + self._surplus(size)
        rare = tokens[: min(coverage, size - np.count_nonzero(levels))]
        if len(rare) in (coverage, size):
            return rare
        # Both sets in a pair must use the same bucket count, determined by the smaller set.
        min_bits = self._cell_bits(min_match_size)
        max_bits = self._cell_bits(size)
        frequent = tokens[len(rare) :].tolist()
        remaining_coverage = coverage - len(rare)
        combined = [
            signature
            for bits in range(min_bits, max_bits + 1)
            for signature in _combination_signatures(frequent, remaining_coverage, bits)
        ]
        return distinct(np.concatenate([rare, np.array(combined, np.uint64)]))

    def least_shared(self, size: int) -> int:
        """Return the minimum number of signatures a set of this size shares with a similar set."""
        return self._surplus(math.ceil(self.threshold * size))

    @property
    def _surplus_rate(self) -> Fraction:
        return min(self.threshold, 1 - self.threshold) / 2

    def _surplus(self, size: int) -> int:
        return 1 + math.floor(size * self._surplus_rate)

    def _cell_bits(self, size: int) -> int:
        """Return log2 of the bucket count per class, or -1 if there are too few spare tokens.

        The result is non-decreasing in `size` and leaves enough tokens to reach the coverage.
        """
        spare_rate = self.threshold - self._surplus_rate
        if spare_rate < Fraction(1, 2):
            return -1
        target_buckets = max(1, size * (1 - spare_rate) // _COVERAGE_PER_CELL)
        max_buckets = max(0, (size * spare_rate - 1) // _IDLE_PER_CELL)
        return min(target_buckets, max_buckets).bit_length() - 1


def _combination_signatures(
    tokens: list[int], coverage: int, bucket_bits: int
) -> Iterator[int]:
    """Yield signatures for the shortest prefix of the frequent `tokens` that reaches `coverage`."""
    if bucket_bits < 0:
        yield from tokens[:coverage]
        return
    buckets = defaultdict(list)
    for token in tokens:
        combination_size = COMBINATION_SIZES[token >> _LEVEL_SHIFT]
        bucket = buckets[combination_size, (token >> SLOT_BITS) % (1 << bucket_bits)]
        if len(bucket) >= combination_size - 1:
            for others in combinations(bucket, combination_size - 1):
                yield (token + sum(others)) % (1 << 64)
            coverage -= 1
            if not coverage:
                return
        bucket.append(token)
