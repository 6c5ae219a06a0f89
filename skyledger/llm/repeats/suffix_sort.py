"""External-memory suffix and LCP array construction (based on Bingmann, Fischer and Osipov, 2013).

An *LMS* (leftmost S-type) position starts a run of symbols smaller than those on either side. The
substrings between LMS positions are sorted and ranked, giving a reduced text of at most half the
length. Recursively sorting its suffixes gives the order and longest common prefixes (LCPs) of the
LMS suffixes. One ascending and one descending sweep then induce those of all other suffixes.

The text is read once, block by block. Intermediate data is held in queues that spill to files, so
memory usage does not depend on the size of the text.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.repeats.induction import InductionSweep, columns, replace
from skyledger.llm.repeats.queues import PriorityQueue, SpillManager
from skyledger.llm.support.arrays import (
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)

_TUPLE_COLUMNS = ["owner", "position", "symbol", "run", "before", "left", "common"]
_KEY_SENTINEL = 0xFFFFFFFF
_SAMPLES_PER_BLOCK = 16


class Block(NamedTuple):
    """Complete zero-terminated strings of positive `symbols`, with an identifier for each symbol.

    Within a string, `owner` is constant and `position` increments by one.
    """

    symbols: np.ndarray
    owner: np.ndarray
    position: np.ndarray


def sort_suffixes(
    blocks: Iterable[Block], spill_manager: SpillManager
) -> Iterator[pa.RecordBatch]:
    """Yield all suffixes of all strings in ascending order, with ties in arbitrary order.

    Each row has its `owner`, `position`, and LCP lengths with the previous suffix (`common`) and
    the next suffix (`common_next`). A suffix never extends past the end of its string.
    """
    ends = spill_manager.queue()
    lms_queue = spill_manager.queue()
    ranker = _KeyRanker(spill_manager)
    samples = []
    for block_id, block in enumerate(blocks):
        tuples = _split_at_lms_positions(block)
        is_end = tuples["symbol"].to_numpy() == 0
        ends.push(block_id, tuples.select(_TUPLE_COLUMNS).filter(is_end))
        samples.append(
            np.sort(block.symbols)[
                :: spill_manager.block_rows // _SAMPLES_PER_BLOCK
            ].copy()
        )
        # Omit strings with no LMS position before their terminator from the reduced text.
        if lms_tuples := tuples.filter(~(is_end & np.roll(is_end, 1))):
            lms_queue.push(block_id, lms_tuples)
            ranker.add(block_id, lms_tuples)
    if not samples:
        return

    bounds = _compute_band_bounds(np.concatenate(samples))
    ranked = _rank_lms_suffixes(
        sort_suffixes(ranker.shorter_text(), spill_manager), lms_queue, spill_manager
    )
    ascending = InductionSweep(bounds, True, spill_manager).run(
        chain((batch for _, batch in ends.drain()), ranked)
    )
    l_type = (batch.filter(batch["induced"].to_numpy() > 0) for batch in ascending)
    descending = InductionSweep(bounds, False, spill_manager).run(
        b.select(_TUPLE_COLUMNS) for b in _reverse_sorted_stream(l_type, spill_manager)
    )
    yield from _reverse_sorted_stream(
        (batch.select(["owner", "position", "common"]) for batch in descending),
        spill_manager,
    )


def _split_at_lms_positions(block: Block) -> pa.RecordBatch:
    """Build a suffix tuple and sort `key` for each LMS position and string terminator.

    A key extends through the run at the next LMS position and ends with a maximal sentinel, since
    the next symbol is larger. Unequal keys therefore determine their suffixes' order and LCP.
    """
    symbols = block.symbols.astype(np.uint32, copy=False)
    run_starts = np.flatnonzero(is_run_start(symbols))
    is_l_type = symbols[run_starts[1:]] < symbols[run_starts[:-1]]
    is_lms = np.append(False, is_l_type) & ~np.append(is_l_type, False)
    lms_starts = run_starts[is_lms]
    is_end = symbols[lms_starts] == 0
    run_lengths = np.where(is_end, 1, np.diff(run_starts, append=len(symbols))[is_lms])

    key_lengths = (
        np.where(is_end, 0, np.roll(lms_starts + run_lengths, -1) - lms_starts) + 1
    )
    key_offsets = lengths_to_offsets(key_lengths)
    keys = symbols.take(concat_ranges(lms_starts, key_lengths), mode="clip").astype(
        ">u4"
    )
    keys[key_offsets[1:] - 1] = _KEY_SENTINEL
    return pa.record_batch(
        {
            "owner": block.owner[lms_starts],
            "position": block.position[lms_starts],
            "symbol": symbols[lms_starts],
            "run": run_lengths.astype(np.int32),
            "before": to_binary_array(symbols, np.append(0, lms_starts)),
            "left": np.diff(lms_starts, prepend=0).astype(np.int32),
            "common": np.zeros(len(lms_starts), np.int32),
            "key": to_binary_array(keys, key_offsets),
        }
    )


class _KeyRanker:
    """Assigns dense ranks to the keys of all blocks using an external sample sort."""

    def __init__(self, spill_manager: SpillManager):
        self._area = spill_manager
        self._codes = spill_manager.queue()
        self._distinct = spill_manager.queue()
        self._samples: list[bytes] = []

    def add(self, block_id: int, tuples: pa.RecordBatch) -> None:
        encoded = tuples["key"].dictionary_encode()
        codes = np.where(
            tuples["symbol"].to_numpy() == 0, -1, encoded.indices.to_numpy()
        )
        self._codes.push(block_id, pa.record_batch({"code": codes}))
        order = pc.sort_indices(encoded.dictionary)
        keys = encoded.dictionary.take(order)
        self._samples += keys[
            :: self._area.block_rows // _SAMPLES_PER_BLOCK
        ].to_pylist()
        self._distinct.push(block_id, pa.record_batch({"key": keys, "code": order}))

    def shorter_text(self) -> Iterator[Block]:
        """Yield the reduced text: blocks with keys replaced by ranks and the block ID as owner."""
        by_key = self._area.queue()
        by_block = self._area.queue()
        max_rank = 0
        splitters = sorted(self._samples)[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
        for block_id, batch in self._distinct.drain():
            bounds = [
                bisect_left(batch["key"], s, key=pa.BinaryScalar.as_py)
                for s in splitters
            ]
            partition_ids = np.searchsorted(bounds, np.arange(len(batch)), "right")
            by_key.push(
                partition_ids, replace(batch, block=np.full(len(batch), block_id))
            )
        for _, batch in by_key.drain():
            ranks = pc.rank(batch["key"], tiebreaker="dense").to_numpy() + max_rank
            if (max_rank := int(ranks.max())) >= _KEY_SENTINEL:
                raise OverflowError(
                    "a shard has too many distinct substrings for 32-bit names"
                )
            ranked = pa.record_batch(
                {"code": batch["code"], "name": ranks.astype(np.uint32)}
            )
            by_block.push(batch["block"].to_numpy(), ranked)
        for block_id, batch in by_block.drain():
            rank_by_code = np.zeros(len(batch) + 1, np.uint32)
            rank_by_code[batch["code"].to_numpy()] = batch["name"].to_numpy()
            symbols = rank_by_code[self._codes.pop(block_id)["code"].to_numpy()]
            yield Block(
                symbols, np.full(len(symbols), block_id), np.arange(len(symbols))
            )


def _rank_lms_suffixes(
    reduced_suffixes: Iterable[pa.RecordBatch],
    lms_queue: PriorityQueue,
    spill_manager: SpillManager,
) -> Iterator[pa.RecordBatch]:
    """Yield the LMS tuples in the order of the reduced text's suffixes.

    The LCP of two LMS suffixes is the length covered by their matching keys plus the LCP of their
    first differing keys. Each row stores those keys for comparison with its two neighbours.
    """
    by_block = spill_manager.queue()
    by_rank = spill_manager.queue()
    offset = 0
    for batch in reduced_suffixes:
        by_block.push(
            batch["owner"].to_numpy(),
            replace(batch, rank=offset + np.arange(len(batch))),
        )
        offset += len(batch)
    for block_id, batch in by_block.drain():
        indices, lcp, lcp_next, rank = columns(
            batch, "position", "common", "common_next", "rank"
        )
        tuples = lms_queue.pop(block_id)
        position = tuples["position"].to_numpy()
        ranked = replace(
            tuples.select(_TUPLE_COLUMNS).take(indices),
            common=(position[indices + lcp] - position[indices]).astype(np.int32),
            key=tuples["key"].take(indices + lcp),
            key_next=tuples["key"].take(indices + lcp_next),
            rank=rank,
        )
        by_rank.push(rank // spill_manager.block_rows, ranked)

    last_key = pa.array([_KEY_SENTINEL.to_bytes(4)])
    for _, batch in by_rank.drain():
        batch = batch.take(np.argsort(batch["rank"].to_numpy(), kind="stable"))
        key_lcp = _common_prefix_lengths(
            pa.concat_arrays([last_key, batch["key_next"][:-1]]), batch["key"]
        )
        last_key = batch["key_next"][-1:]
        yield replace(
            batch.select(_TUPLE_COLUMNS), common=batch["common"].to_numpy() + key_lcp
        )


def _common_prefix_lengths(*keys: pa.Array) -> np.ndarray:
    (left, left_starts), (right, right_starts) = (
        (data.view(np.uint32), offsets[:-1] // 4)
        for data, offsets in map(byte_view, keys)
    )
    lcp = np.zeros(len(left_starts), np.int32)
    active = np.arange(len(left_starts))
    depth = 0
    while len(active):
        symbols = left[left_starts[active] + depth]
        active = active[
            (symbols == right[right_starts[active] + depth])
            & (symbols != _KEY_SENTINEL)
        ]
        depth += 1
        lcp[active] = depth
    return lcp


def _compute_band_bounds(samples: np.ndarray) -> np.ndarray:
    """Return bounds for bands of about one block of suffixes, isolating frequent symbols."""
    symbols, counts = np.unique(samples, return_counts=True)
    frequent = symbols[counts >= _SAMPLES_PER_BLOCK // 8].astype(np.uint32)
    quantiles = np.sort(samples)[::_SAMPLES_PER_BLOCK]
    return np.unique(
        np.concatenate([[0, 1], quantiles, frequent, frequent + 1])
    ).astype(np.uint32)


def _reverse_sorted_stream(
    batches: Iterable[pa.RecordBatch], spill_manager: SpillManager
) -> Iterator[pa.RecordBatch]:
    """Reverse a sorted stream, shifting `common` one row and keeping the original as `common_next`."""
    stack, carry = spill_manager.queue(), np.int32(0)
    for batch_id, batch in enumerate(batches):
        stack.push(-batch_id, batch)
    for _, batch in stack.drain():
        batch = batch.take(np.arange(len(batch) - 1, -1, -1))
        lcp_next = batch["common"].to_numpy()
        yield replace(
            batch, common=np.append(carry, lcp_next[:-1]), common_next=lcp_next
        )
        carry = lcp_next[-1]
