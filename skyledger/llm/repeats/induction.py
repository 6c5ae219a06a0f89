"""A single sweep of induced sorting, which derives the order of sorted suffixes' predecessors.

Each suffix is a tuple, stored as a row of an Arrow batch:

- `owner`, `position`: the caller's identifier for it; its predecessor is at `position - 1`
- `symbol`, `run`: its first symbol and the length of that symbol's leading run
- `before`, `left`: the preceding symbols and the number not yet consumed
- `common`: the length of the longest common prefix (LCP) with the previous row
- `induced`: whether it was induced by this sweep rather than supplied as a seed

Tuples store their preceding symbols, so a sweep never reads the text. While a tuple is queued,
`common` holds the LCP of its successor and the previous tuple's successor.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from skyledger.llm.repeats.queues import SpillManager
from skyledger.llm.support.arrays import byte_view, is_run_start

_UNBOUNDED = np.iinfo(np.int32).max


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return NumPy views of the named numeric columns."""
    return [batch[name].to_numpy() for name in names]


def replace(batch: pa.RecordBatch, **values) -> pa.RecordBatch:
    """Return a batch with the given columns replaced or added."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | values)


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels.astype(np.int64) * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends + 1 - (1 << levels))
    )


def _select_sorted_rows(batch: pa.RecordBatch, indices: np.ndarray) -> pa.RecordBatch:
    """Select rows of a sorted batch and recompute the LCP between consecutive selected rows."""
    starts = np.append(0, indices + 1)[:-1]
    return replace(
        batch.take(indices),
        common=range_minima(*columns(batch, "common"), starts, indices),
    )


def _induce_predecessors(
    batch: pa.RecordBatch, preceding: np.ndarray
) -> pa.RecordBatch:
    position, symbol, run, remaining = columns(
        batch, "position", "symbol", "run", "left"
    )
    return replace(
        batch,
        position=position - 1,
        symbol=preceding,
        run=run * (preceding == symbol) + 1,
        left=remaining - 1,
        induced=np.ones(len(batch), np.uint8),
    )


class InductionSweep:
    """An induced sorting pass over the suffixes in ascending or descending order.

    Queue priorities are bands: symbol ranges starting at `bounds`. A band holds either one frequent
    symbol, whose suffixes are streamed, or several symbols whose suffixes fit in memory together.
    """

    def __init__(
        self, bounds: np.ndarray, ascending: bool, spill_manager: SpillManager
    ):
        self._bounds = bounds
        self._ascending = ascending
        self._block_rows = spill_manager.block_rows
        self._given = spill_manager.queue()
        self._waiting = spill_manager.queue()
        # Minimum LCP seen since the last push to each band.
        self._since_push = np.zeros(len(bounds), np.int32)

    def run(self, seeds: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the sorted `seeds` merged with all suffixes they induce in this direction."""
        for batch in seeds:
            batch = replace(batch, induced=np.zeros(len(batch), np.uint8))
            self._given.push(self._band_of(*columns(batch, "symbol")), batch)
        is_single = np.append(np.diff(self._bounds) == 1, False)
        for band, single_symbol in enumerate(
            is_single if self._ascending else is_single[::-1]
        ):
            for batch in self._stream(band) if single_symbol else self._settle(band):
                self._push_predecessors(
                    batch, from_band=band if single_symbol else band + 1
                )
                yield batch

    def _band_of(self, symbols: np.ndarray) -> np.ndarray:
        count = np.searchsorted(self._bounds, symbols, "right")
        bands = count - 1 if self._ascending else len(self._bounds) - count
        return bands.astype(np.min_scalar_type(len(self._bounds)))

    def _inducing(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and preceding symbols of rows whose predecessor is later in this sweep."""
        symbol, remaining, induced = columns(batch, "symbol", "left", "induced")
        data, offsets = byte_view(batch["before"])
        preceding = data.view(np.uint32)[offsets[:-1] // 4 + remaining - 1]
        is_later_symbol = preceding > symbol if self._ascending else preceding < symbol
        is_later = is_later_symbol | (preceding == symbol) & (induced > 0)
        indices = np.flatnonzero(is_later & (remaining > 0) & (preceding > 0))
        return indices, preceding[indices]

    def _push_predecessors(self, batch: pa.RecordBatch, from_band: int) -> None:
        indices, preceding = self._inducing(batch)
        bands = self._band_of(preceding)
        order = np.argsort(bands, kind="stable")[np.count_nonzero(bands < from_band) :]
        indices = indices[order]
        preceding = preceding[order]
        bands = bands[order]

        (lcp,) = columns(batch, "common")
        is_first = is_run_start(bands)
        band_lcp = range_minima(
            lcp, np.where(is_first, 0, np.roll(indices, 1) + 1), indices
        )
        band_lcp[is_first] = np.minimum(
            band_lcp[is_first], self._since_push[bands[is_first]]
        )
        tail_minima = np.append(
            np.minimum.accumulate(lcp[::-1])[::-1], np.int32(_UNBOUNDED)
        )
        is_last = np.roll(is_first, -1)
        np.minimum(self._since_push, tail_minima[0], out=self._since_push)
        self._since_push[bands[is_last]] = tail_minima[indices[is_last] + 1]
        self._waiting.push(
            bands,
            _induce_predecessors(
                replace(batch.take(indices), common=band_lcp), preceding
            ),
        )

    def _stream(self, band: int) -> Iterator[pa.RecordBatch]:
        """Stream a single-symbol band: induced suffixes in FIFO order, then the seeds."""
        previous = None
        target_rows = self._block_rows
        while batch := self._waiting.pop(band, target_rows) or self._given.pop(
            band, target_rows
        ):
            lcp, run, induced = columns(batch, "common", "run", "induced")
            lcp = lcp + induced
            if previous is None:
                lcp[0] = 0
            elif previous["induced"] != induced[0]:
                lcp[0] = min(previous["run"], run[0])
            previous = {"induced": induced[-1], "run": run[-1]}
            yield replace(batch, common=lcp)

    def _settle(self, band: int) -> Iterator[pa.RecordBatch]:
        """Sort a multi-symbol band in memory, inducing suffixes within it to a fixed point."""
        batches = list(filter(None, [self._waiting.pop(band), self._given.pop(band)]))
        if not batches:
            return
        sources = [
            _select_sorted_rows(batch, self._inducing_within(batch, band)[0])
            for batch in batches
        ]
        induced = batches[0][:0]
        while any(sources):
            merged = self._merge([*sources, induced])
            indices, preceding = self._inducing_within(merged, band)
            if len(indices) == len(induced):
                break
            induced = _induce_predecessors(
                _select_sorted_rows(merged, indices), preceding
            )
        yield self._merge([*batches, induced])

    def _inducing_within(
        self, batch: pa.RecordBatch, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices, preceding = self._inducing(batch)
        in_band = self._band_of(preceding) == band
        return indices[in_band], preceding[in_band]

    def _merge(self, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Merge batches with a stable sort by symbol, placing induced suffixes before seeds."""
        merged = pa.concat_batches(batches)
        symbol, induced, queued_lcp = columns(merged, "symbol", "induced", "common")
        rank = (
            (symbol if self._ascending else ~symbol).astype(np.uint64) * 2 + 1 - induced
        )
        row_indices = np.arange(len(merged), dtype=np.uint64)
        order = (np.sort(rank << 31 | row_indices) & 2**31 - 1).astype(np.int64)
        merged = merged.take(order)

        symbol, induced, run = columns(merged, "symbol", "induced", "run")
        lcp = np.minimum(run, np.roll(run, 1)) * ~is_run_start(symbol)
        ties = np.flatnonzero(~is_run_start(symbol, induced))
        min_lcp = range_minima(queued_lcp, order[ties - 1] + 1, order[ties])
        lcp[ties] = min_lcp + induced[ties]
        return replace(merged, common=lcp)
