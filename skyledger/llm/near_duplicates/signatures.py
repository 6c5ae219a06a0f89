"""Shingle sets, SuperMinHash signatures (Ertl, 2017) and similarity comparisons for both."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from skyledger.llm.near_duplicates.linking import Comparison
from skyledger.llm.support.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_runs,
    is_run_start,
)
from skyledger.llm.support.counting import CountLookup
from skyledger.llm.support.words import extend_ngram_hashes, hash_words

_EMPTY_SLOT = np.iinfo(np.uint64).max
_RANK_SHIFT = 56
_SKETCH_BITS = 4
_DENSE_COLUMNS = 4096


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's `width`-word shingles, and the set offsets.

    A text shorter than `width` words becomes a single shingle. A text with no words has none.
    """
    word_hashes, word_offsets = hash_words(texts)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = concat_ranges(word_offsets[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    shingles = word_hashes[shingle_starts]
    for step in range(1, width):
        complete_idx = offsets[:-1][(word_counts > 0) & (word_counts <= step)]
        extended = extend_ngram_hashes(
            shingles, word_hashes.take(shingle_starts + step, mode="clip")
        )
        extended[complete_idx] = shingles[complete_idx]
        shingles = extended
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_idx = np.flatnonzero(is_run_start(shingles, parent_indices(offsets)))
    return shingles[distinct_idx], distinct_idx.searchsorted(offsets)


def superminhash(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature with `size` slots (at most 256) for each set.

    Each element permutes the slots and gives the slot at rank j a candidate value of j plus a
    random fraction; each slot keeps its minimum. One element thus rarely determines many slots,
    which lowers the variance. A set stops early once all its slots are filled, because later
    ranks cannot produce a smaller value.
    """
    signatures = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    set_ids = parent_indices(offsets)
    permutations = None
    row_offsets = None
    for rank in range(size):
        hashes = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
        slots = swap_idx = rank + ((hashes & 2**32 - 1) * (size - rank) >> 32).view(
            np.int64
        )
        if rank:
            slots = permutations[row_offsets + swap_idx]
            permutations[row_offsets + swap_idx] = permutations[row_offsets + rank]
        candidates = hashes >> 64 - _RANK_SHIFT | rank << _RANK_SHIFT
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, candidates)

        active_idx = np.flatnonzero((signatures == _EMPTY_SLOT).any(axis=1)[set_ids])
        if not len(active_idx):
            break
        elements = elements[active_idx]
        set_ids = set_ids[active_idx]
        if rank:
            row_offsets = row_offsets[active_idx]
        else:
            # Large sets finish at rank 0, so permutations are only stored for small sets.
            permutations = np.tile(np.arange(size, dtype=np.uint8), len(active_idx))
            row_offsets = np.arange(len(active_idx)) * size
            permutations[row_offsets + swap_idx[active_idx]] = 0
    return signatures


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    `miss_rate` bounds the false negative rate of banding for a pair exactly at the threshold.
    The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    signature_size: int = 160
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        if not 0 < self.signature_size <= 256 or not self.band_slots:
            raise ValueError(
                "the signature needs enough slots for the miss rate, and at most 256"
            )

    @property
    def _least(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def band_slots(self) -> int:
        """The largest band width that satisfies `miss_rate`, which minimises false positives."""
        size = self.signature_size
        threshold = self.threshold
        miss_rates = {
            width: (1 - threshold**width) ** (size // width)
            for width in range(1, size + 1)
        }
        return max(
            (width for width in miss_rates if miss_rates[width] <= self.miss_rate),
            default=0,
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band for each signature."""
        width = self.band_slots
        num_bands = self.signature_size // width
        keys = np.arange(num_bands, dtype=np.uint64)
        for slot in range(width):
            keys = extend_ngram_hashes(
                keys, signatures[:, slot : num_bands * width : width]
            )
        return keys.view(np.int64)

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build b-bit sketches by packing the low bits of every slot into bit planes."""
        low_bytes = np.pad(
            signatures.astype(np.uint8), [(0, 0), (0, -self.signature_size % 64)]
        )
        return np.hstack(
            [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(_SKETCH_BITS)]
        )

    def compare_sketches(self, sketches: pa.Array) -> Comparison:
        """Return a comparison that matches sketches by their number of differing slots.

        The limit is five standard deviations above the number expected at the threshold.
        """
        words = (
            byte_view(sketches)[0]
            .view(np.uint64)
            .reshape(len(sketches), _SKETCH_BITS, -1)
        )
        bit_planes = words.transpose(1, 2, 0).copy()
        expected_mismatches = (1 - self.threshold) * self.signature_size
        max_mismatches = expected_mismatches + 5 * math.sqrt(
            expected_mismatches * self.threshold
        )

        def compare(left: slice, right: slice) -> np.ndarray:
            mismatch_bits = np.bitwise_or.reduce(
                bit_planes[:, :, left, None] ^ bit_planes[:, :, None, right]
            )
            return (
                np.bitwise_count(mismatch_bits).sum(axis=0, dtype=np.uint16)
                <= max_mismatches
            )

        return compare

    def shingles(self, texts: pa.Array) -> np.ndarray:
        """Return the shingle hashes of all texts, deduplicated within each text."""
        return compute_shingle_sets(texts, self.shingle_words)[0]

    def rare_shingles(self, texts: pa.Array, lookup_counts: CountLookup) -> pa.Array:
        """Return each text's rarest shingles for prefix filtering.

        A near duplicate lacks at most a fraction 1 - threshold of a text's shingles. The prefix
        holds that many shingles plus one, rarest first, so the prefixes of two near duplicates
        always overlap. Shingles that occur in only one text are omitted.
        """
        shingles, offsets = compute_shingle_sets(texts, self.shingle_words)
        counts = lookup_counts(shingles)
        sizes = np.diff(offsets)
        prefix_lengths = sizes * (1 - self._least).numerator // (
            1 - self._least
        ).denominator + (sizes > 0)
        # The sort is stable, so shingles with equal frequency stay in hash order.
        prefix_idx = np.lexsort([counts, parent_indices(offsets)])[
            concat_ranges(offsets[:-1], prefix_lengths)
        ]
        shared_idx = np.sort(prefix_idx[counts[prefix_idx] > 1])
        list_offsets = pa.array(shared_idx.searchsorted(offsets), pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, shingles[shared_idx].view(np.int64)
        )

    def compare_texts(self, texts: pa.Array) -> Comparison:
        """Return a comparison that checks the Jaccard threshold exactly, in integer arithmetic."""
        shingles, offsets = compute_shingle_sets(texts, self.shingle_words)
        sizes = np.diff(offsets)
        text_idx = parent_indices(offsets)
        threshold = self._least

        def get_shingle_slice(rows: slice) -> slice:
            return slice(offsets[rows.start], offsets[rows.stop])

        def iter_incidence_blocks(
            rows: slice, vocabulary: np.ndarray
        ) -> Iterator[np.ndarray]:
            """Yield a text-by-shingle incidence matrix for each block of `vocabulary`."""
            row_shingles = shingles[get_shingle_slice(rows)]
            col_idx = vocabulary.searchsorted(row_shingles)
            matched_idx = np.flatnonzero(
                vocabulary.take(col_idx, mode="clip") == row_shingles
            )
            matched_idx = matched_idx[np.argsort(col_idx[matched_idx])]
            row_idx = text_idx[get_shingle_slice(rows)][matched_idx] - rows.start
            col_idx = col_idx[matched_idx]
            for block in iter_runs(col_idx // _DENSE_COLUMNS):
                block_cols = col_idx[block] % _DENSE_COLUMNS
                matrix = np.zeros(
                    (rows.stop - rows.start, block_cols[-1] + 1), np.float32
                )
                matrix[row_idx[block], block_cols] = 1
                yield matrix

        def compare(left: slice, right: slice) -> np.ndarray:
            if left == right:
                vocabulary, doc_counts = np.unique(
                    shingles[get_shingle_slice(left)], return_counts=True
                )
                vocabulary = vocabulary[doc_counts > 1]
            else:
                vocabulary = np.intersect1d(
                    shingles[get_shingle_slice(left)],
                    shingles[get_shingle_slice(right)],
                )
            intersection = np.zeros((len(sizes[left]), len(sizes[right])), np.int64)
            if len(vocabulary):
                for left_block, right_block in zip(
                    iter_incidence_blocks(left, vocabulary),
                    iter_incidence_blocks(right, vocabulary),
                ):
                    intersection += (left_block @ right_block.T).astype(np.int64)
            union = sizes[left, None] + sizes[None, right] - intersection
            return (
                intersection * threshold.denominator >= union * threshold.numerator
            ) & (intersection > 0)

        return compare
