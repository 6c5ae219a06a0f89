"""Plan sequence packing from a histogram of piece lengths.

Each length in turn starts a sequence, and the remaining capacity (the gap) is matched against
sums of the available lengths: first single lengths, then pairs, then triples. An exact fit is
repeated as often as the counts allow. Leftover pieces are packed with best-fit decreasing. The
cost depends on the capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_FILL_PIECES = 3


class Layout(NamedTuple):
    """A packing pattern: the ordered piece `lengths` shared by `copies` sequences."""

    lengths: tuple[int, ...]
    copies: int


class _PieceInventory:
    """Counts of unassigned pieces by length, with an index of the reachable sums.

    `_sums[k][total]` is true if `k` available lengths add up to `total`. The index ignores how
    many pieces of each length remain, so combinations are checked against the counts before use.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._index()

    def _index(self) -> None:
        size = len(self.counts)
        fft_size = 1 << (2 * size).bit_length()
        self._sums = {1: self.counts > 0}
        lengths_fft = np.fft.rfft(self._sums[1], fft_size)
        for num_pieces in range(2, MAX_FILL_PIECES + 1):
            convolution = np.fft.irfft(
                np.fft.rfft(self._sums[num_pieces - 1], fft_size) * lengths_fft
            )
            self._sums[num_pieces] = convolution[:size] > 0.5

    def left(self) -> dict[int, int]:
        """Return the remaining piece counts by length, shortest first."""
        return {
            length: count for length, count in enumerate(self.counts.tolist()) if count
        }

    def copies(self, lengths: tuple[int, ...]) -> int:
        """Return how many copies of this combination the remaining pieces can form."""
        return min(
            int(self.counts[length]) // n for length, n in Counter(lengths).items()
        )

    def take(self, lengths: tuple[int, ...]) -> Layout:
        """Remove as many copies of this combination as possible and return their layout."""
        layout = Layout(lengths, self.copies(lengths))
        np.subtract.at(self.counts, list(lengths), layout.copies)
        self._index()
        return layout

    def complements(
        self, selected: tuple[int, ...], gap: int, num_pieces: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield extensions of `selected` by `num_pieces` lengths that add up to `gap`.

        Even splits are tried first, to save short pieces for gaps that nothing else can fill.
        """
        if not self._sums[num_pieces][gap] or not self.copies(selected):
            return
        if num_pieces == 1:
            if self.copies((*selected, gap)):
                yield (*selected, gap)
            return
        candidates = np.arange(gap // num_pieces, 0, -1)
        is_feasible = (
            self._sums[1][candidates] & self._sums[num_pieces - 1][gap - candidates]
        )
        for length in candidates[is_feasible].tolist():
            yield from self.complements(
                (*selected, length), gap - length, num_pieces - 1
            )


def _best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack with best-fit decreasing, updating sequences that share a layout in bulk."""
    layouts_by_gap: dict[int, list[Layout]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = min(
                (
                    gap
                    for gap, layouts in layouts_by_gap.items()
                    if layouts and gap >= length
                ),
                default=None,
            )
            packed_lengths, copies = (
                Layout((), remaining) if gap is None else layouts_by_gap[gap].pop()
            )
            free_space = capacity - sum(packed_lengths)
            per_sequence = min(free_space // length, remaining)
            used_copies = min(copies, remaining // per_sequence)
            layouts_by_gap[free_space - per_sequence * length].append(
                Layout(packed_lengths + (length,) * per_sequence, used_copies)
            )
            if packed_lengths and used_copies < copies:
                layouts_by_gap[free_space].append(
                    Layout(packed_lengths, copies - used_copies)
                )
            remaining -= per_sequence * used_copies
    return [layout for layouts in layouts_by_gap.values() for layout in layouts]


def _generate_candidate_plans(
    counts: Mapping[int, int], capacity: int, longest_first: bool
) -> Iterator[list[Layout]]:
    """Yield the plans that fill gaps exactly with up to one, two and three pieces."""
    inventory = _PieceInventory(counts, capacity)
    exact_layouts = []
    for num_pieces in range(1, MAX_FILL_PIECES + 1):
        for first_length in sorted(inventory.left(), reverse=longest_first):
            while lengths := next(
                inventory.complements(
                    (first_length,), capacity - first_length, num_pieces
                ),
                None,
            ):
                exact_layouts.append(inventory.take(lengths))
        yield exact_layouts + _best_fit_decreasing(inventory.left(), capacity)


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts with exactly one slot per piece, given `counts` by length up to `capacity`.

    An exact fit with several short pieces can displace a longer piece that would have nearly
    filled the gap. Each limit on the number of fill pieces is therefore tried, and the plan with
    the fewest sequences is returned.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    plans = (
        plan
        for longest_first in (True, False)
        for plan in _generate_candidate_plans(counts, capacity, longest_first)
    )
    return min(plans, key=lambda plan: sum(layout.copies for layout in plan))
