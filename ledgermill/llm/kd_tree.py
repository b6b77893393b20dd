"""A KD-tree for exact maximum inner product search over one shard of vectors."""

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 128
# Upper bounds are padded by this fraction of their terms to absorb floating-point error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KdTree:
    """An array-backed KD-tree in which node i has children 2i + 1 and 2i + 2.

    Leaf j holds rows `cuts[j]:cuts[j + 1]`. Each node stores the tight bounding box, maximum
    squared norm and minimum ID of its vectors.
    """

    ids: np.ndarray
    vectors: np.ndarray
    cuts: list[int]
    lows: np.ndarray
    highs: np.ndarray
    norms: np.ndarray
    least_ids: list[int]

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "KdTree":
        """Build a tree from one or more vectors, using median splits on the widest dimension."""
        points, nodes = vectors.astype(np.float64), [np.arange(len(ids))]
        n_internal = (1 << ((len(ids) - 1) // LEAF_SIZE).bit_length()) - 1
        for parent in range(n_internal):
            rows = nodes[parent]
            values = points[rows, np.ptp(points[rows], axis=0).argmax()]
            nodes += np.array_split(rows[np.lexsort([ids[rows], values])], 2)
        order = np.concatenate(nodes[n_internal:])
        squared_norms = np.square(points).sum(axis=1)
        return cls(
            ids[order],
            vectors[order],
            [0, *np.cumsum([len(rows) for rows in nodes[n_internal:]]).tolist()],
            np.array([points[rows].min(axis=0) for rows in nodes]),
            np.array([points[rows].max(axis=0) for rows in nodes]),
            np.array([squared_norms[rows].max() for rows in nodes]),
            [int(ids[rows].min()) for rows in nodes],
        )

    def search(
        self,
        query: np.ndarray,
        k: int,
        exclude_id: int | None,
        cutoff: tuple[float, int],
    ) -> list[tuple[float, int]]:
        """Return the top k matches above `cutoff`, skipping `exclude_id`.

        A match is a (score, -id) tuple, so larger tuples rank higher. Nodes are visited best-first
        by upper bound, stopping when the next node cannot improve on the kth match.
        """
        bounds = self._bounds(query.astype(np.float64))
        first_leaf = len(self.cuts) - 2
        top_k = []
        heap = [(-bounds[0], self.least_ids[0], 0)]
        while heap:
            _, min_id, node = heapq.heappop(heap)
            if (bounds[node], -min_id) <= cutoff:
                break
            if node < first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(heap, (-bounds[child], self.least_ids[child], child))
                continue
            rows = slice(*self.cuts[node - first_leaf : node - first_leaf + 2])
            scores = self.vectors[rows] @ query
            if not len(candidates := (scores >= cutoff[0]).nonzero()[0]):
                continue
            ids = self.ids[rows][candidates]
            for score, vec_id in zip(scores[candidates].tolist(), ids.tolist()):
                if vec_id != exclude_id and (score, -vec_id) > cutoff:
                    top_k.append((score, -vec_id))
            if len(top_k) >= k:
                top_k = sorted(top_k)[-k:]
                cutoff = top_k[0]
        return top_k

    def _bounds(self, query: np.ndarray) -> list[float]:
        """Return an upper bound on the scores of each node's vectors.

        Uses the tighter of two bounds: the highest-scoring corner of the bounding box, and a bound
        from the box's distance d to the query, since 2 q.x = |q|^2 + |x|^2 - |q - x|^2 and
        |q - x| >= d.
        """
        corner_bounds = self.highs @ np.maximum(query, 0) + self.lows @ np.minimum(
            query, 0
        )
        deltas = query - np.clip(query, self.lows, self.highs)
        squared_norm_sums = query @ query + self.norms
        distance_bounds = (
            squared_norm_sums - np.einsum("ij,ij->i", deltas, deltas)
        ) / 2
        bounds = (
            np.minimum(corner_bounds, distance_bounds)
            + _ROUNDING_TOLERANCE * squared_norm_sums
        )
        return (np.floor(bounds) if self.vectors.dtype.kind == "i" else bounds).tolist()
