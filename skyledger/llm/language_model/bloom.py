"""A log-frequency Bloom filter that stores approximate counts in a few bits per key."""

import math
from dataclasses import dataclass

import numpy as np

from skyledger.llm.support.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from skyledger.llm.support.counting import CountStorage

_BITS_PER_PROBE = 4
_LARGEST_COUNT = 2**62

# A segment holds a few hundred thousand keys, so using only the upper 32 bits of each key
# barely increases the false positive rate.
_KEY_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class LogFrequencyFilter(CountStorage):
    """A Bloom filter of quantised counts (based on Talbot and Osborne, 2007).

    A count c is encoded as 1 + floor(log(c, base)), and its n-gram is inserted once for each
    level from 1 to that code. A lookup probes levels 1, 2, ... until the first miss. A code is
    therefore never underestimated, and is overestimated by d with probability p ** d, where p is
    the false positive rate (about 2% at 10 bits per entry). All bits of a probe fall in a single
    64-bit word, so each probe costs at most one cache miss.
    """

    base: float = 2.0
    bits_per_entry: int = 10

    key_mask = _KEY_MASK

    def __post_init__(self):
        if self.base <= 1 or self.bits_per_entry < _BITS_PER_PROBE:
            raise ValueError(
                f"the base must exceed 1, and an entry needs {_BITS_PER_PROBE} bits"
            )

    @property
    def _least_counts(self) -> np.ndarray:
        """The minimum count for each code, starting at code 1."""
        powers = self.base ** np.arange(math.log(_LARGEST_COUNT, self.base) + 1)
        return np.unique(np.ceil(powers))

    def write(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter segment sized for the given keys and counts."""
        codes = self._least_counts.searchsorted(counts, "right")
        bitset = np.zeros(1 + codes.sum() * self.bits_per_entry // 64, np.uint64)
        levels = concat_ranges(1, codes).view(np.uint64)
        np.bitwise_or.at(
            bitset, *_compute_probes(np.repeat(keys, codes), levels, len(bitset))
        )
        return bitset

    def codes(
        self,
        bitset: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's code by counting consecutive successful probes."""
        codes = np.zeros(len(keys), np.uint64)
        active = np.flatnonzero(sizes)
        for level in range(1, len(self._least_counts)):
            word_indices, masks = _compute_probes(
                keys[active], np.full(1, level, np.uint64), sizes[active]
            )
            active = active[bitset[offsets[active] + word_indices] & masks == masks]
            if not len(active):
                break
            codes[active] = level
        return codes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Decode each code to the geometric mean of its count bounds, to the nearest 0.5."""
        min_counts = self._least_counts
        return np.append(
            0, np.round(2 * np.sqrt(min_counts[:-1] * (min_counts[1:] - 1))) / 2
        )[codes]


def _compute_probes(
    keys: np.ndarray, levels: np.ndarray, n_words: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Hash each (key, level) pair to a word index in `[0, n_words)` and a bitmask for that word."""
    hashes = mix64((keys & _KEY_MASK) + levels * GOLDEN_GAMMA)
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _BITS_PER_PROBE, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return (hashes >> 33).view(np.int64) * n_words >> 31, masks
