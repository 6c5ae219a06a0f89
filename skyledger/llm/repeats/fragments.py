"""Split texts into fragments so that equal windows fall in fragments with equal anchors.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer: the minimum
hash of its n-grams of about half that length, which depends only on the window. Adjacent windows
usually share an anchor, and a run of them is a *fragment*. Each window is in exactly one fragment.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skyledger.llm.support.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    sliding_uint64,
    mix64,
    concat_ranges,
    is_run_start,
)

# A position packs the byte offset into its low half and 31 bits of the text's CRC-32 into its
# high half. The checksum distinguishes different texts that share a document ID.
OFFSET_BITS = 32
VARIANT_MASK = 2**31 - 1

FRAGMENT_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("position", np.int64),
        ("content", np.uint64),
        ("anchor", np.uint32),
        ("length", np.uint16),
        ("repeated", np.bool_),
    ]
)

_CHUNK_SIZE = 2**16


class Fragmenter:
    """Splits texts into fragments for one window length. To reduce skew, each window whose anchor
    is in `hot_anchors` becomes its own fragment and uses its content hash as the anchor.
    """

    def __init__(self, window: int, hot_anchors: np.ndarray | None = None):
        if not 0 < window <= 2**15:
            raise ValueError("the match length must be from 1 to 32768 bytes")
        self.window = window
        # Shorter n-grams produce fewer fragments, but more of them share an anchor by chance.
        self._gram = window * 11 // 20 + 1
        self._choices = window - self._gram + 1
        self._crowded = np.sort(
            np.zeros(0, np.uint64) if hot_anchors is None else hot_anchors
        )

    def expected_fragments(self, text_bytes: int) -> int:
        """Estimate the number of fragments for `text_bytes` bytes of text."""
        return 2 * text_bytes // (self._choices + 1)

    def cut(
        self, doc_ids: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fragments and their 64-bit anchors. Fragments store only the top 32 bits."""
        data, offsets = byte_view(texts)
        variants = np.array(
            [zlib.crc32(text.as_buffer()) & VARIANT_MASK for text in texts]
        )
        parts = [(np.zeros(0, FRAGMENT_DTYPE), np.zeros(0, np.uint64))]
        for doc_idx, starts, lengths, content_hashes, anchors in self._stretches(
            data, offsets
        ):
            fragments = np.zeros(len(doc_idx), FRAGMENT_DTYPE)
            fragments["doc_id"] = doc_ids[doc_idx]
            fragments["position"] = (
                (variants[doc_idx] << OFFSET_BITS) + starts - offsets[doc_idx]
            )
            fragments["content"], fragments["length"] = content_hashes, lengths
            fragments["anchor"] = anchors >> 32
            parts.append((fragments, anchors))
        return tuple(map(np.concatenate, zip(*parts)))

    def _stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield fragment columns for each CPU-cache-sized chunk, regardless of text lengths."""
        last_starts = offsets[1:] - self.window
        boundaries = np.sort(np.concatenate([offsets, last_starts + 1]))
        for base in range(0, len(data) - self.window + 1, _CHUNK_SIZE):
            gram_hashes = self._gram_hashes(
                data[base : base + _CHUNK_SIZE + self.window - 1]
            )
            minimizers = _sliding_minimum(gram_hashes, self._choices)
            is_start = is_run_start(minimizers)
            low, high = boundaries.searchsorted([base, base + len(minimizers)])
            is_start[boundaries[low:high] - base] = True
            starts = np.flatnonzero(is_start)
            num_windows = np.diff(starts, append=len(minimizers))
            doc_idx = np.searchsorted(offsets, base + starts, "right") - 1
            in_doc = base + starts <= last_starts[doc_idx]
            doc_idx = doc_idx[in_doc]
            starts = starts[in_doc]
            num_windows = num_windows[in_doc]

            anchors = mix64(minimizers[starts])
            is_hot = self._is_crowded(anchors)
            # Periodic text can keep the same anchor indefinitely, so split long runs.
            max_windows = np.where(is_hot, 1, self._choices)
            splits = -(-num_windows // max_windows)
            run = np.repeat(np.arange(len(splits)), splits)
            shifts = concat_ranges(0, splits)
            shifts *= max_windows[run]
            starts = starts[run] + shifts
            lengths = (
                np.minimum(num_windows[run] - shifts, max_windows[run])
                + self.window
                - 1
            )
            content_hashes = self._contents(gram_hashes, starts, lengths)
            anchors = np.where(is_hot[run], content_hashes, anchors[run])
            yield doc_idx[run], base + starts, lengths, content_hashes, anchors

    def _is_crowded(self, anchors: np.ndarray) -> np.ndarray:
        return self._crowded.searchsorted(anchors) < self._crowded.searchsorted(
            anchors, "right"
        )

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        width = min(self._gram, 8)
        lanes = mix64(sliding_uint64(data) & np.uint64(2 ** (8 * width) - 1))
        count = len(data) - self._gram + 1
        hashes = lanes[:count].copy()
        for offset in range(8, self._gram, 8):
            hashes *= GOLDEN_GAMMA
            hashes += lanes[min(offset, self._gram - 8) :][:count]
        return hashes

    def _contents(
        self, gram_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        hashes = lengths.astype(np.uint64)
        for offset in range(0, self.window + self._choices - 1, self._gram):
            hashes = mix64(
                hashes + gram_hashes[starts + np.minimum(offset, lengths - self._gram)]
            )
        return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def group_min_max(
    values: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group minimum and maximum. `is_start` marks each group's first row."""
    starts = np.flatnonzero(is_start)
    group = np.cumsum(is_start) - 1
    return (
        np.minimum.reduceat(values, starts)[group],
        np.maximum.reduceat(values, starts)[group],
    )


def mark_duplicates(fragments: np.ndarray) -> None:
    """Set `repeated` on fragments that also occur in a document with a smaller ID.

    Fragments are treated as equal when 96 hash bits (content and anchor) match.
    """
    order = np.argsort(fragments["content"])
    is_start = is_run_start(fragments["content"][order], fragments["anchor"][order])
    doc_ids = fragments["doc_id"][order]
    fragments["repeated"][order[doc_ids > group_min_max(doc_ids, is_start)[0]]] = True


def filter_shared_anchors(fragments: np.ndarray) -> np.ndarray:
    """Return the fragments whose anchor occurs in more than one document."""
    order = np.argsort(fragments["anchor"])
    is_start = is_run_start(fragments["anchor"][order])
    min_doc_ids, max_doc_ids = group_min_max(fragments["doc_id"][order], is_start)
    return fragments.take(order[min_doc_ids < max_doc_ids])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]
