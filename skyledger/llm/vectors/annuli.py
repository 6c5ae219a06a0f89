"""Task-local top-k search over vectors sorted by distance from a pivot."""

import numpy as np

from skyledger.llm.support.arrays import is_run_start
from skyledger.llm.vectors.matrices import squared_distances, squared_norms

NO_SCORE = -np.iinfo(np.int64).max
RING_VECTORS = 256

_ROUNDING = 1e-6


def compute_annulus_bounds(
    queries: np.ndarray, scores: np.ndarray, pivots: np.ndarray, max_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each query and pivot, return bounds on the pivot distance of any better-scoring vector.

    A vector x with norm at most M and q.x >= s is within sqrt(q.q + M*M - 2s) of q, so by the
    triangle inequality its distance from the pivot p differs from q's by no more than that. It is
    also at least (s - q.p) / |q| from p. Both bounds are widened to allow for rounding error.
    """
    norms = np.sqrt(squared_norms(queries))[:, None]
    scores = scores[:, None].astype(float)
    tolerance = _ROUNDING * (1 + norms + max_norms + np.sqrt(squared_norms(pivots)))
    radius = np.sqrt(np.maximum(norms**2 + max_norms**2 - 2 * scores, 0))
    query_dist = np.sqrt(squared_distances(queries, pivots))
    min_dist = (scores - queries @ pivots.T) / np.maximum(norms, 1)
    return (
        np.maximum(query_dist - radius, min_dist) - tolerance,
        query_dist + radius + tolerance,
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the faster floating-point path when it is lossless."""
    if squared_norms(left).max() * squared_norms(right).max() < 2.0**104:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


class TopKAccumulator:
    """Track the top `k` vectors per query, ordered by descending score and then ascending id.

    Every slot is initialized to `bar`, the (score, id) threshold that a vector must beat.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, bar: np.ndarray):
        self._query_ids = ids
        self._queries = vectors
        self._bar = bar
        self.scores, self.ids = np.repeat(bar[:, :, None], k, axis=2)

    @property
    def bar(self) -> np.ndarray:
        """The current threshold for each query: its k-th best score and id."""
        return np.stack([self.scores[:, -1], self.ids[:, -1]])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each result that beat the initial threshold."""
        is_hit = (self.scores != self._bar[0, :, None]) | (
            self.ids != self._bar[1, :, None]
        )
        return is_hit.nonzero()[0], self.ids[is_hit], self.scores[is_hit]

    def search(
        self,
        pivot: np.ndarray,
        ids: np.ndarray,
        radii: np.ndarray,
        vectors: np.ndarray,
        among: np.ndarray | None = None,
    ) -> int:
        """Scan rings of vectors in order of proximity to the queries' median pivot distance.

        `among` selects queries by index and defaults to all. Each query skips rings outside its
        annulus, which narrows as its top-k results improve. The search stops when no remaining
        ring overlaps any annulus. Returns the number of pairs scored.
        """
        among = np.arange(len(self._queries)) if among is None else among
        queries = self._queries[among]
        pivots = pivot[None]
        max_norm = np.sqrt(squared_norms(vectors).max(keepdims=True))
        starts = np.arange(0, len(ids), RING_VECTORS)
        inner = radii[starts]
        outer = np.maximum.reduceat(radii, starts)
        median_radius = np.median(np.sqrt(squared_distances(queries, pivots)))
        rings = np.argsort(np.abs((inner + outer) / 2 - median_radius))
        num_scored = 0
        while True:
            low, high = compute_annulus_bounds(
                queries, self.scores[among, -1], pivots, max_norm
            )
            overlaps = np.maximum(low, inner[rings]) <= np.minimum(high, outer[rings])
            candidates = np.flatnonzero(overlaps.any(axis=0))
            if not len(candidates):
                return num_scored
            query_idx = among[overlaps[:, candidates[0]]]
            ring_start = starts[rings[candidates[0]]]
            ring = slice(ring_start, ring_start + RING_VECTORS)
            self._offer(query_idx, ids[ring], vectors[ring])
            rings = rings[candidates[1:]]
            num_scored = num_scored + len(query_idx) * len(ids[ring])

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        scores = _inner_products(self._queries[query_idx], vectors)
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        row, column = (is_better & (ids != self._query_ids[query_idx, None])).nonzero()

        query_keys = np.concatenate([np.repeat(query_idx, k), query_idx[row]])
        scores = np.concatenate([self.scores[query_idx].ravel(), scores[row, column]])
        ids = np.concatenate([self.ids[query_idx].ravel(), ids[column]])
        order = np.lexsort([ids, -scores, query_keys])
        top_k = order[
            np.flatnonzero(is_run_start(query_keys[order]))[:, None] + np.arange(k)
        ]
        self.scores[query_idx], self.ids[query_idx] = scores[top_k], ids[top_k]
