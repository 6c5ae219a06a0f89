"""Priority queues of Arrow rows that spill to compressed files, each deleted once fully read."""

import math
import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from skyledger.llm.support.arrays import iter_runs
from skyledger.llm.support.files import create_file, resolve_filesystem, open_file

_CODEC = pa.Codec("zstd", 1)


class _SpilledBatch(NamedTuple):
    path: str
    offset: int
    length: int
    inflated: int


class SpillManager:
    """Manages a memory budget and a spill directory shared by several queues.

    `block_rows` is the batch size for code that uses the queues. The directory is created under
    `parent_dir` on the first spill and deleted when the `with` block exits.
    """

    def __init__(self, parent_dir: str, memory_bytes: int):
        self.block_rows = max(16, memory_bytes // 1024)
        self.spilled_bytes = 0
        self._folder = f"{parent_dir}/{uuid.uuid4().hex}"
        self._memory_bytes = memory_bytes
        self._queues: list[PriorityQueue] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self._queues.clear()
        if self.spilled_bytes:
            filesystem, path = resolve_filesystem(self._folder)
            filesystem.delete_dir(path)

    def queue(self) -> "PriorityQueue":
        """Create an empty queue that shares this memory budget."""
        self._queues.append(PriorityQueue(self))
        return self._queues[-1]

    def keep_budget(self) -> None:
        """Spill the largest queues until memory usage is within budget."""
        while sum(queue.held_bytes for queue in self._queues) > self._memory_bytes:
            largest = max(self._queues, key=lambda queue: queue.held_bytes)
            self.spilled_bytes += largest.spill(f"{self._folder}/{self.spilled_bytes}")


class PriorityQueue:
    """A bucket queue of rows, ordered by integer priority and FIFO within each priority."""

    def __init__(self, spill_manager: SpillManager):
        # A slice keeps its whole batch alive, so this only decreases once all slices are removed.
        self.held_bytes = 0
        self._area = spill_manager
        self._schema: pa.Schema | None = None
        self._on_disk: dict[int, deque[_SpilledBatch]] = defaultdict(deque)
        self._in_memory: dict[int, deque[pa.RecordBatch]] = defaultdict(deque)
        self._unread: Counter[str] = Counter()

    def push(self, priorities: np.ndarray | int, batch: pa.RecordBatch) -> None:
        """Enqueue a batch with either a single priority or one priority per row."""
        if not len(batch):
            return
        priorities = np.broadcast_to(priorities, len(batch))
        if (priorities[1:] < priorities[:-1]).any():
            order = np.argsort(priorities, kind="stable")
            priorities = priorities[order]
            batch = batch.take(order)
        for run in iter_runs(priorities):
            self._in_memory[int(priorities[run.start])].append(batch[run])
        self._schema = batch.schema
        self.held_bytes += batch.nbytes
        self._area.keep_budget()

    def pop(
        self, priority: int, target_rows: float = math.inf
    ) -> pa.RecordBatch | None:
        """Dequeue a priority's oldest batches until `target_rows` is reached or none remain."""
        batches, num_rows = [], 0
        for tier in (self._on_disk, self._in_memory):
            while priority in tier and num_rows < target_rows:
                entry = tier[priority].popleft()
                batches.append(
                    self._read(entry) if isinstance(entry, _SpilledBatch) else entry
                )
                num_rows += len(batches[-1])
                if not tier[priority]:
                    del tier[priority]
        if not self._in_memory:
            self.held_bytes = 0
        return (
            pa.concat_batches(batches)
            if len(batches) > 1
            else next(iter(batches), None)
        )

    def drain(self) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Dequeue all rows, yielding `(priority, batch)` in ascending priority order."""
        for priority in sorted({*self._on_disk, *self._in_memory}):
            yield priority, self.pop(priority)

    def spill(self, path: str) -> int:
        """Spill the in-memory rows to a new file and return their uncompressed size in bytes."""
        block_rows = self._area.block_rows
        spilled_bytes = 0
        with create_file(path) as file:
            while self._in_memory:
                priority, batches = self._in_memory.popitem()
                batch = pa.concat_batches(batches)
                for start in range(0, len(batch), block_rows):
                    message = batch[start : start + block_rows].serialize()
                    compressed = _CODEC.compress(message)
                    entry = _SpilledBatch(
                        path, file.tell(), len(compressed), len(message)
                    )
                    self._on_disk[priority].append(entry)
                    self._unread[path] += 1
                    file.write(compressed)
                    spilled_bytes += len(message)
        self.held_bytes = 0
        return spilled_bytes

    def _read(self, entry: _SpilledBatch) -> pa.RecordBatch:
        with open_file(entry.path) as file:
            compressed = file.read_at(entry.length, entry.offset)
        self._unread[entry.path] -= 1
        if not self._unread[entry.path]:
            filesystem, path = resolve_filesystem(entry.path)
            filesystem.delete_file(path)
        return pa.ipc.read_record_batch(
            _CODEC.decompress(compressed, entry.inflated), self._schema
        )
