"""Vectorized 64-bit word hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from skyledger.llm.support.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each word in the binary `texts`, and each text's offset into the hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    data, offsets = byte_view(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts

    lanes = sliding_uint64(data)
    hashes = mix64(
        lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    if len(long_words := np.flatnonzero(lengths > 8)):
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            lanes[starts[word_idx] + tail_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
        )
        tails = mix64(mix64(tails) + tail_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += np.add.reduceat(
            tails, lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes, starts.searchsorted(offsets)


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return mix64(ngram_hashes * GOLDEN_GAMMA + word_hashes)
