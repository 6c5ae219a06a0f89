"""Task-local geometry for the pigeonhole similarity join.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. The
rotated coordinates are split into blocks, and each block gets a proportional share of that bound.
By the pigeonhole principle, a matching pair is within the bound in at least one block. Coordinates
are quantised to integers so that all tasks agree on the first such block, and only that block
emits the pair.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from skyledger.llm.support.words import extend_ngram_hashes
from skyledger.llm.vectors.matrices import squared_distances, squared_norms

_SCALE = 2.0**20
_CELL_RADII = 4
_STRIP_ROWS = 128


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale exactly by a power of two to avoid over/underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class Subspaces:
    """A random rotation and its coordinate blocks for vectors of a given dimensionality."""

    def __init__(self, dimensions: int, block_dimensions: int, threshold: float):
        self._threshold = threshold
        # Rotation spreads the variance evenly, so that no block matches every pair.
        gaussian = np.random.default_rng(dimensions).standard_normal(
            (dimensions, dimensions)
        )
        self._rotation = np.rint(np.linalg.qr(gaussian)[0] * _SCALE)
        num_blocks = math.ceil(dimensions / block_dimensions)
        boundaries = [dimensions * i // num_blocks for i in range(num_blocks + 1)]
        self.blocks = list(map(slice, boundaries, boundaries[1:]))
        # The second term is an upper bound on the total rounding error in a distance.
        max_distance = math.sqrt(2 - 2 * threshold) * _SCALE + 4 * dimensions
        self._budgets = max_distance**2 * np.diff(boundaries) / dimensions

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and rotate the vectors, returning quantised integer coordinates."""
        vectors = _rescale_vectors(vectors)
        normalized = np.rint(
            vectors / np.sqrt(squared_norms(vectors))[:, None] * _SCALE
        )
        return np.rint(normalized @ self._rotation / _SCALE)

    def cells(
        self, rotated: np.ndarray, block: int, axes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Assign rows to grid cells within half a radius, over a block's first `axes` coordinates.

        Returns row indices, cell ids and spill masks. A mask has a bit set for each axis on which
        the row spills into a second cell. Two rows within the radius share exactly one cell in
        which their masks are disjoint.
        """
        points = rotated[:, self.blocks[block]]
        radius = math.ceil(self._budgets[block] ** 0.5)
        rows, masks = np.arange(len(points)), np.zeros(len(points), np.int64)
        cell_ids = np.full(len(points), block, np.uint64)
        for axis in range(min(axes.max(), points.shape[1])):
            low, high = (
                ((points[rows, axis] + shift) // (_CELL_RADII * radius)).astype(
                    np.int64
                )
                * (axis < axes[rows])
                for shift in (-radius / 2, radius / 2)
            )
            spilled = np.flatnonzero(high > low)
            bins = np.concatenate([low, high[spilled]]).view(np.uint64)
            cell_ids = extend_ngram_hashes(
                np.concatenate([cell_ids, cell_ids[spilled]]), bins
            )
            rows = np.concatenate([rows, rows[spilled]])
            masks = np.concatenate([masks, masks[spilled] | 1 << axis])
        return rows, cell_ids.view(np.int64), masks

    def candidates(
        self,
        points: np.ndarray,
        masks: np.ndarray,
        block: int,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Range-join two sets of rows in a cell, using only their `points` in one block.

        Both sides are sorted on one coordinate, so each batch of left rows is compared only with
        the right rows in range. Each batch yields left indices, right indices and a boolean matrix
        of the pairs that are within the block's distance bound and not emitted by another cell.
        """
        bound = self._budgets[block]
        sort_key = points[:, -1]
        left = left[np.argsort(sort_key[left])]
        right = right[np.argsort(sort_key[right])]
        for start in range(0, len(left), _STRIP_ROWS):
            lhs = left[start : start + _STRIP_ROWS]
            window = (
                sort_key[lhs[0]] - math.sqrt(bound),
                sort_key[lhs[-1]] + math.sqrt(bound) + 1,
            )
            rhs = right[slice(*sort_key[right].searchsorted(window))]
            pairs = squared_distances(points[lhs], points[rhs]) <= bound
            pairs &= lhs[:, None] != rhs
            keep_lhs = pairs.any(axis=1)
            keep_rhs = pairs.any(axis=0)
            if keep_lhs.any():
                lhs = lhs[keep_lhs]
                rhs = rhs[keep_rhs]
                pairs = pairs[np.ix_(keep_lhs, keep_rhs)]
                yield lhs, rhs, pairs & (masks[lhs, None] & masks[rhs] == 0)

    def links(
        self,
        vectors: np.ndarray,
        masks: np.ndarray,
        block: int,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs that pass the exact cosine check and match in no earlier block."""
        rotated = self.rotate(vectors)
        vectors = _rescale_vectors(vectors)
        norms = np.sqrt(squared_norms(vectors))
        points = rotated[:, self.blocks[block]]
        for lhs, rhs, pairs in self.candidates(points, masks, block, left, right):
            for prev_block, bound in zip(self.blocks[:block], self._budgets):
                sq_distances = squared_distances(
                    rotated[lhs, prev_block], rotated[rhs, prev_block]
                )
                pairs &= sq_distances > bound
            cosines = vectors[lhs] @ vectors[rhs].T / (norms[lhs, None] * norms[rhs])
            row, column = (pairs & (cosines >= self._threshold)).nonzero()
            yield lhs[row], rhs[column]


@lru_cache(maxsize=8)
def subspaces(dimensions: int, block_dimensions: int, threshold: float) -> Subspaces:
    """Return the `Subspaces` for these settings, cached per worker."""
    return Subspaces(dimensions, block_dimensions, threshold)
