"""Shuffle large numbers of small fixed-width records as packed binary blocks.

One row per n-gram or fingerprint would cost several times the corpus size in shuffle space and
per-row overhead. Instead, each task packs its records into one row per destination, and Spark
shuffles and sorts those rows. The bucket count scales with the data so that a bucket fits in
memory. Above `FAN_OUT` buckets, the shuffle runs in multiple stages to keep blocks large.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from skyledger.llm.support.arrays import GOLDEN_GAMMA, to_binary_array, iter_runs
from skyledger.llm.support.runtime import required_partitions, get_shuffle_partitions

BLOCK_SCHEMA = "bucket long, block binary"
BUCKET_RECORDS = 2**18
FAN_OUT = 1024

Batches = Iterator[pa.RecordBatch]


def bucket_count(spark: SparkSession, amount: int, per_bucket: int) -> int:
    """Return the bucket count for `amount`, rounded up to a multiple of the shuffle partitions."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * required_partitions(amount, num_partitions * per_bucket)


def map_buckets(
    rows: DataFrame,
    func: Callable[[int, Batches], Batches],
    schema: str,
    *order: Column | str,
) -> DataFrame:
    """Apply `func` to each `bucket`, streaming its rows because they may not fit in memory."""

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        for bucket, group in _group_batches_by("bucket", batches):
            yield from func(bucket, group)
        _release_memory()

    return _repartition_by_bucket(rows, *order).mapInArrow(process_partition, schema)


def map_small_buckets(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    *order: Column | str,
) -> DataFrame:
    """Apply `func` to sorted batches, never splitting a `bucket` across batches."""

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in filter(None, batches):
            buckets = batch["bucket"].to_numpy()
            if last_bucket_start := buckets.searchsorted(buckets[-1]):
                yield func(pa.concat_batches([*pending, batch[:last_bucket_start]]))
                pending = []
            elif pending and pending[0]["bucket"][0].as_py() != buckets[0]:
                yield func(pa.concat_batches(pending))
                pending = []
            pending.append(batch[last_bucket_start:])
        if pending:
            yield func(pa.concat_batches(pending))

    return _repartition_by_bucket(rows, *order).mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused memory so reused workers don't retain peak Arrow and numpy allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _repartition_by_bucket(rows: DataFrame, *order: Column | str) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionById(
        num_partitions, pmod("bucket", lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("bucket", *order)


def _group_batches_by(column: str, batches: Batches) -> Iterator[tuple[int, Batches]]:
    parts = (
        batch[run] for batch in batches for run in iter_runs(batch[column].to_numpy())
    )
    return itertools.groupby(parts, lambda part: part[column][0].as_py())


def coalesce_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of at least `size` elements; the last may be smaller."""
    pending, count = [], 0
    for array in arrays:
        pending.append(array)
        count += len(array)
        if count >= size:
            chunk = np.concatenate(pending)
            pending = []
            count = 0
            yield chunk
    if count:
        yield np.concatenate(pending)


@dataclass(frozen=True)
class Exchange:
    """A shuffle that hash-partitions numpy records of `dtype` into `buckets` buckets."""

    dtype: np.dtype
    buckets: int
    fan_out: int = FAN_OUT

    @classmethod
    def sized(cls, spark: SparkSession, dtype: np.dtype, records: int) -> "Exchange":
        """Create an exchange sized for an estimated number of records."""
        return cls(dtype, bucket_count(spark, records, BUCKET_RECORDS), FAN_OUT)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the destination bucket for each unsigned 64-bit hash."""
        return (hashes % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )

    def send(self, records: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """Pack records into `BLOCK_SCHEMA` rows, bucketed by hash. Must run inside a task."""
        sender_id = TaskContext.get().partitionId()
        return self._pack(records, self.bucket_of(hashes), self._spans()[0], sender_id)

    def route(self, blocks: DataFrame) -> DataFrame:
        """Run all shuffle stages except the last, leaving each block with its final `bucket`."""

        def repack(span: int, intermediate_bucket: int, batches: Batches) -> Batches:
            for chunk in self._unpack(batches):
                yield self._pack(
                    chunk["record"], chunk["bucket"], span, intermediate_bucket
                )

        for span in self._spans()[1:]:
            blocks = map_buckets(blocks, partial(repack, span), BLOCK_SCHEMA)
        return blocks

    def records(self, blocks: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Unpack blocks into record arrays of bounded size. Runs inside a task."""
        return (chunk["record"] for chunk in self._unpack(blocks))

    def receive(
        self,
        blocks: DataFrame,
        func: Callable[[int, Iterator[np.ndarray]], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and apply `func` to each bucket's records."""

        def process_bucket(bucket: int, batches: Batches) -> Batches:
            return func(bucket, self.records(batches))

        return map_buckets(self.route(blocks), process_bucket, schema)

    @property
    def _addressed(self) -> np.dtype:
        return np.dtype([("bucket", np.uint32), ("record", self.dtype)])

    def _spans(self) -> list[int]:
        """Return the number of adjacent buckets grouped together at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _pack(
        self, records: np.ndarray, buckets: np.ndarray, span: int, sender_id: int
    ) -> pa.RecordBatch:
        """Pack one block per span of buckets; a fixed per-sender salt picks a bucket in each."""
        addressed = np.empty(len(records), self._addressed)
        addressed["bucket"], addressed["record"] = buckets, records
        targets = addressed["bucket"] // span
        # A sender's targets are contiguous, so they reduce to 16-bit keys, which get a radix sort.
        order = np.argsort((targets % self.fan_out).astype(np.uint16), kind="stable")
        row_bytes = addressed.view(np.uint8).reshape(-1, addressed.itemsize)
        block_starts = []
        packed = np.empty_like(row_bytes)
        for block in iter_runs(targets[order]):
            # Transpose the bytes so that equal high bytes are adjacent and compress well.
            packed[block].reshape(addressed.itemsize, -1)[:] = row_bytes.take(
                order[block], axis=0
            ).T
            block_starts.append(block.start)
        salt = (sender_id * int(GOLDEN_GAMMA) >> 32) % span
        offsets = np.array([*block_starts, len(row_bytes)]) * addressed.itemsize
        return pa.record_batch(
            {
                "bucket": targets[order[block_starts]].astype(np.int64) * span + salt,
                "block": to_binary_array(packed.ravel(), offsets),
            }
        )

    def _unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        dtype = self._addressed
        byte_matrices = (
            np.frombuffer(block.as_buffer(), np.uint8)
            .reshape(dtype.itemsize, -1)
            .T.copy()
            for batch in batches
            for block in batch["block"]
        )
        return (
            chunk.view(dtype).ravel()
            for chunk in coalesce_arrays(byte_matrices, BUCKET_RECORDS)
        )
