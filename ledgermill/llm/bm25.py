"""A BM25 inverted index that uses block-max WAND to find all documents meeting a score threshold.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks are
aligned to the same document ID ranges in all posting lists, as in Dimopoulos et al. (2013). This
makes the ranges independent, so the search can be vectorized across queries and ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ledgermill.llm.arrays import (
    lengths_to_offsets,
    distinct,
    search_sorted_hashes,
    offsets_to_row_indices,
    chunk_by_weight,
    ranges,
    row_sums,
    run_offsets,
)

K1, B = 1.2, 0.75
# Each block's postings are stored as a one-byte bitmask.
BLOCK_SIZE = 8

_LOWEST_BIT = np.array([(byte & -byte).bit_length() - 1 for byte in range(256)])
_CURSORS_AT_ONCE = 500_000


@dataclass(frozen=True)
class CollectionStats:
    """Document count, mean length and document frequencies (`holders`) of the sorted `terms`."""

    count: int
    mean_length: float
    terms: np.ndarray
    holders: np.ndarray

    def weights(
        self, hashes: np.ndarray, repeats: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute BM25 term weights from term frequencies (`repeats`) and document lengths."""
        doc_freqs = self.holders[np.searchsorted(self.terms, hashes)]
        idf = np.log1p((self.count - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * doc_lengths / self.mean_length)
        return idf * repeats * (K1 + 1) / (repeats + length_norm)


@dataclass(frozen=True)
class Bm25Index:
    """A block-max inverted index in which term i has blocks `term_bounds[i]:term_bounds[i + 1]`.

    An impact is a term's BM25 weight in a document, normalized by the document's score against its
    own text. Scores therefore range from 0 to 1, and one threshold works for any document length.
    """

    terms: np.ndarray
    term_bounds: np.ndarray
    term_max: np.ndarray
    block_range: np.ndarray
    block_max: np.ndarray
    block_postings: np.ndarray
    block_impacts: np.ndarray
    range_count: int

    @classmethod
    def of(
        cls, docs: Sequence[np.ndarray], min_matches: Sequence[int] | None = None
    ) -> "Bm25Index":
        """Build an index from one or more documents, each a non-empty array of term hashes.

        If `min_matches` is given, document i is instead normalized by the total weight of its
        `min_matches[i]` lowest-weighted tokens. Any query matching that many of its tokens then
        scores at least 1.
        """
        n_docs = len(docs)
        lengths = np.array([len(doc) for doc in docs])
        terms, term_ids = np.unique(np.concatenate(docs), return_inverse=True)
        token_doc_ids = offsets_to_row_indices(lengths_to_offsets(lengths))
        postings, posting_ids, term_freqs = np.unique(
            term_ids * n_docs + token_doc_ids, return_inverse=True, return_counts=True
        )
        term_ids, doc_ids = np.divmod(postings, n_docs)
        stats = CollectionStats(n_docs, lengths.mean(), terms, np.bincount(term_ids))
        weights = stats.weights(terms[term_ids], term_freqs, lengths[doc_ids])

        token_weights = (weights / term_freqs)[posting_ids]
        sorted_weights = token_weights[np.lexsort((token_weights, token_doc_ids))]
        in_norm = (
            ranges(0, lengths)
            < np.array(lengths if min_matches is None else min_matches)[token_doc_ids]
        )
        doc_norms = np.bincount(token_doc_ids, sorted_weights * in_norm)

        range_count = -(-n_docs // BLOCK_SIZE)
        block_offsets = run_offsets(term_ids * range_count + doc_ids // BLOCK_SIZE)
        impacts = np.zeros((len(block_offsets) - 1, BLOCK_SIZE), np.float32)
        impacts[offsets_to_row_indices(block_offsets), doc_ids % BLOCK_SIZE] = (
            weights / doc_norms[doc_ids]
        )
        term_offsets = run_offsets(term_ids[block_offsets[:-1]])
        block_max = impacts.max(axis=1).astype(float)
        return cls(
            terms,
            term_offsets,
            np.maximum.reduceat(block_max, term_offsets[:-1]),
            doc_ids[block_offsets[:-1]] // BLOCK_SIZE,
            block_max,
            np.packbits(impacts > 0, axis=1, bitorder="little").ravel(),
            impacts,
            range_count,
        )

    def terms_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the index, and their term IDs."""
        return search_sorted_hashes(hashes, self.terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[np.ndarray]:
        """Return the query ID, document ID and score of each hit for (query ID, term ID) pairs."""
        query_ids, term_ids = np.divmod(
            distinct(query_ids * len(self.terms) + term_ids), len(self.terms)
        )
        has_pivot = (np.bincount(query_ids, self.term_max[term_ids]) >= threshold)[
            query_ids
        ]
        query_ids = query_ids[has_pivot]
        term_ids = term_ids[has_pivot]
        offsets = run_offsets(query_ids)
        cursor_counts = row_sums(
            self.term_bounds[term_ids + 1] - self.term_bounds[term_ids], offsets
        )
        hits = [(query_ids[:0], query_ids[:0], np.zeros(0))]
        for start, stop in chunk_by_weight(
            cursor_counts + self.range_count, _CURSORS_AT_ONCE
        ):
            chunk_terms = term_ids[offsets[start] : offsets[stop]]
            local_query_ids, doc_ids, scores = self._wand(
                offsets_to_row_indices(offsets[start : stop + 1]),
                chunk_terms,
                threshold,
            )
            hits.append((query_ids[offsets[start + local_query_ids]], doc_ids, scores))
        return [np.concatenate(column) for column in zip(*hits)]

    def _wand(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[np.ndarray]:
        """Run block-max WAND. A *lane* is a (query, range) pair with one cursor per term."""
        block_counts = self.term_bounds[term_ids + 1] - self.term_bounds[term_ids]
        block_ids = ranges(self.term_bounds[term_ids], block_counts)
        lane_ids = (
            np.repeat(query_ids * self.range_count, block_counts)
            + self.block_range[block_ids]
        )

        # Shallow move: skip decoding ranges whose block maxima sum to less than the threshold.
        is_candidate = np.bincount(lane_ids, self.block_max[block_ids]) >= threshold
        lane_keys = np.flatnonzero(is_candidate)
        active = np.flatnonzero(is_candidate[lane_ids])
        lane_ids = (np.cumsum(is_candidate) - 1)[lane_ids[active]]
        block_ids = block_ids[active]
        unread_bits = self.block_postings[block_ids]

        hits = [(lane_keys[:0], lane_keys[:0], np.zeros(0))]
        while len(lane_ids):
            # The pivot is the first document whose cumulative upper bound reaches the threshold.
            positions = lane_ids * BLOCK_SIZE + _LOWEST_BIT[unread_bits]
            upper_bounds = np.bincount(
                positions, self.block_max[block_ids], len(lane_keys) * BLOCK_SIZE
            ).reshape(-1, BLOCK_SIZE)
            lane_pivots = np.count_nonzero(
                upper_bounds.cumsum(axis=1) < threshold, axis=1
            )

            # Deep move: advance the cursors to the pivot and score the postings that match it.
            cursor_pivots = lane_pivots[lane_ids]
            bits_from_pivot = unread_bits >> cursor_pivots
            matched = np.flatnonzero(bits_from_pivot & 1)
            scores = np.bincount(
                lane_ids[matched],
                self.block_impacts[block_ids[matched], cursor_pivots[matched]],
                len(lane_keys),
            )
            hit_lanes = np.flatnonzero(scores >= threshold)
            hit_query_ids, range_ids = np.divmod(lane_keys[hit_lanes], self.range_count)
            hits.append(
                (
                    hit_query_ids,
                    range_ids * BLOCK_SIZE + lane_pivots[hit_lanes],
                    scores[hit_lanes],
                )
            )

            active = np.flatnonzero(bits_from_pivot > 1)
            unread_bits = (bits_from_pivot[active] & ~1) << cursor_pivots[active]
            lane_ids = lane_ids[active]
            block_ids = block_ids[active]
        return [np.concatenate(column) for column in zip(*hits)]
