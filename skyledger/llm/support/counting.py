"""Count hashed keys, such as n-grams, over a corpus and look up the counts each text needs.

Counts are hash-partitioned into as many segments as the corpus needs, without pruning. Each batch
is pre-aggregated before the shuffle and requests a key only once, so frequent keys cause no skew.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from skyledger.llm.support.arrays import slice_by_bytes, is_run_start
from skyledger.llm.support.exchange import (
    BLOCK_SCHEMA,
    Batches,
    Exchange,
    bucket_count,
    map_buckets,
)
from skyledger.llm.support.runtime import (
    ARROW_BATCH_BYTES,
    prepare_workers,
    get_shuffle_partitions,
    store_small,
    to_utf8_bytes,
)
from skyledger.schemas import record

_BYTES_PER_RECORD = 8
_COUNT_DTYPE = np.dtype([("key", np.uint64), ("count", np.int64)])
_REQUEST_DTYPE = np.dtype(
    [("key", np.uint64), ("bundle", np.uint32), ("number", np.uint32)]
)
_RESPONSE_DTYPE = np.dtype([("number", np.uint32), ("code", np.uint64)])
_SEGMENT_SCHEMA = f"{BLOCK_SCHEMA}, total long, keys long, size long"

# Callbacks that extract uint64 keys from a batch of binary texts and look up counts by key.
KeyExtractor = Callable[[pa.Array], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


class CountStorage(Protocol):
    """A storage format that encodes counts as small integer codes in a segment of 64-bit words.

    Lookups within a segment use only the key bits in `key_mask`, so only those bits are sent.
    """

    key_mask: np.uint64

    def write(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Encode sorted, distinct keys and their counts as a segment."""

    def codes(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Return each key's code, or 0. `offsets` and `sizes` locate its segment in `words`."""

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Convert codes to counts."""

    def read(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Return each key's count, or 0 if it is not found."""
        return self.decode(self.codes(words, offsets, sizes, keys))


class ExactCounts(CountStorage):
    """Stores exact counts as (key, count) pairs sorted by key."""

    key_mask = np.uint64(2**64 - 1)

    def write(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Interleave keys and counts into a segment of two words per key."""
        return np.column_stack([keys, counts.astype(np.uint64)]).ravel()

    def codes(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Look up all keys with a vectorized binary search."""
        stored_keys, counts = np.append(words, np.zeros(2, np.uint64)).reshape(-1, 2).T
        low, span = offsets // 2, sizes // 2
        while (half := span // 2).any():
            low = low + half * (stored_keys[low + half] <= keys)
            span = span - half
        return np.where((span > 0) & (stored_keys[low] == keys), counts[low], 0)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Cast the codes to floats, since they are already the exact counts."""
        return codes.astype(float)


@dataclass(frozen=True)
class KeyCounts:
    """Stored key counts, with their `total`, number of `distinct` keys and size in bytes."""

    storage: CountStorage
    segments: DataFrame
    segment_count: int
    total: int
    distinct: int
    size_bytes: int


class TextMetric(NamedTuple):
    """A per-text metric: `needs` extracts keys; `value` maps their counts to a result of `type`."""

    needs: KeyExtractor
    value: Callable[[pa.Array, CountLookup], pa.Array]
    type: DataType


def _total_text_bytes(texts_df: DataFrame) -> int:
    return texts_df.agg(F.sum(length("text") + 1)).first()[0] or 0


def _count_batch_keys(keys_of: KeyExtractor, texts: pa.Array) -> np.ndarray:
    keys = np.concatenate([keys_of(texts[chunk]) for chunk in slice_by_bytes(texts)])
    keys.sort()
    starts = np.flatnonzero(is_run_start(keys))
    return np.rec.fromarrays(
        [keys[starts], np.diff(starts, append=len(keys))], _COUNT_DTYPE
    )


def _emit_partial_counts(
    keys_of: KeyExtractor, exchange: Exchange, batches: Batches
) -> Batches:
    for batch in batches:
        partial_counts = _count_batch_keys(keys_of, batch["text"])
        yield exchange.send(partial_counts, partial_counts["key"])


def _write_segment(
    storage: CountStorage, bucket: int, parts: Iterator[np.ndarray]
) -> Batches:
    totals = np.zeros(0, _COUNT_DTYPE)
    for part in parts:
        merged = np.concatenate([totals, part])
        merged = merged.take(np.argsort(merged["key"]))
        starts = np.flatnonzero(is_run_start(merged["key"]))
        totals = merged.take(starts)
        totals["count"] = np.add.reduceat(merged["count"], starts)
    block = storage.write(totals["key"], totals["count"]).tobytes()
    stats = {"total": totals["count"].sum(), "keys": len(totals), "size": len(block)}
    yield pa.RecordBatch.from_pylist([{"bucket": bucket, "block": block, **stats}])


def count_keys(
    docs_df: DataFrame, text_col: str, keys_of: KeyExtractor, storage: CountStorage
) -> KeyCounts:
    """Count the occurrences of each key across all texts."""
    prepare_workers(docs_df.sparkSession)
    texts_df = docs_df.select(to_utf8_bytes(text_col).alias("text"))
    exchange = Exchange.sized(
        docs_df.sparkSession,
        _COUNT_DTYPE,
        _total_text_bytes(texts_df) // _BYTES_PER_RECORD,
    )
    partial_counts_df = texts_df.mapInArrow(
        partial(_emit_partial_counts, keys_of, exchange), BLOCK_SCHEMA
    )
    segments_df = store_small(
        exchange.receive(
            partial_counts_df, partial(_write_segment, storage), _SEGMENT_SCHEMA
        )
    )
    sums = segments_df.agg(F.sum("total"), F.sum("keys"), F.sum("size")).first()
    return KeyCounts(
        storage, segments_df, exchange.buckets, *(value or 0 for value in sums)
    )


def _evaluate_metric(
    metric: TextMetric, lookup_counts: CountLookup, texts: pa.Array
) -> pa.Array:
    def lookup_deduplicated(keys: np.ndarray) -> np.ndarray:
        encoded = pa.array(keys).dictionary_encode()
        return lookup_counts(encoded.dictionary.to_numpy())[encoded.indices.to_numpy()]

    return pa.concat_arrays(
        [
            metric.value(texts[chunk], lookup_deduplicated)
            for chunk in slice_by_bytes(texts)
        ]
    )


def compute_metric_by_broadcast(
    docs_df: DataFrame,
    text_col: str,
    counts: KeyCounts,
    metric: TextMetric,
    output_col: str,
) -> DataFrame:
    """Add the metric as `output_col` by broadcasting all segments. Callers must check they fit."""
    sizes = np.zeros(counts.segment_count, np.int64)
    for bucket, size in counts.segments.select("bucket", "size").collect():
        sizes[bucket] = size // 8
    offsets = np.cumsum(sizes) - sizes
    words = np.empty(sizes.sum(), np.uint64)
    for bucket, block in counts.segments.select("bucket", "block").toLocalIterator():
        words[offsets[bucket] :][: sizes[bucket]] = np.frombuffer(block, np.uint64)
    broadcast_words = docs_df.sparkSession.sparkContext.broadcast(words)
    storage = counts.storage
    exchange = Exchange(_COUNT_DTYPE, counts.segment_count)

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        buckets = exchange.bucket_of(keys)
        return storage.read(
            broadcast_words.value, offsets[buckets], sizes[buckets], keys
        )

    def evaluate(texts: pa.Array) -> pa.Array:
        return _evaluate_metric(metric, lookup_counts, texts)

    return docs_df.withColumn(
        output_col, arrow_udf(evaluate, metric.type)(to_utf8_bytes(text_col))
    )


def _group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by `bucket`, distributing the buckets evenly across partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    assigned_df = df.withColumn("task", pmod("bucket", lit(num_partitions)).cast("int"))
    return assigned_df.repartitionById(num_partitions, "task").groupBy("task", "bucket")


def _build_lookup_requests(
    metric: TextMetric, to_segments: Exchange, bundle: pa.Table
) -> np.ndarray:
    """Build a request per distinct key in a bundle, sorted by key and numbered in segment order.

    Responses then need only the request number, and sequential numbers compress well.
    """
    keys = _count_batch_keys(metric.needs, bundle["text"].combine_chunks())["key"]
    requests = np.empty(len(keys), _REQUEST_DTYPE)
    requests["key"], requests["bundle"] = keys, bundle["bucket"][0].as_py()
    segment_order = np.argsort(to_segments.bucket_of(keys), kind="stable")
    requests["number"][segment_order] = np.arange(len(keys))
    return requests


def _send_lookup_requests(
    metric: TextMetric, storage: CountStorage, to_segments: Exchange, bundle: pa.Table
) -> pa.Table:
    requests = _build_lookup_requests(metric, to_segments, bundle)
    keys = requests["key"].copy()
    requests["key"] &= storage.key_mask
    return pa.table(to_segments.send(requests, keys))


def _serve_lookup_requests(
    storage: CountStorage,
    to_segments: Exchange,
    to_bundles: Exchange,
    _: int,
    batches: Batches,
) -> Batches:
    """Serve one bucket's requests. Its first row is the segment, if any key was counted there."""
    first_batch = next(batches)
    if not first_batch["is_segment"][0].as_py():
        return
    words = np.frombuffer(first_batch["block"][0].as_py(), np.uint64)
    for requests in to_segments.records(itertools.chain([first_batch[1:]], batches)):
        offsets = np.zeros(len(requests), np.int64)
        sizes = np.full(len(requests), len(words))
        codes = storage.codes(words, offsets, sizes, requests["key"])
        responses = np.rec.fromarrays([requests["number"], codes], _RESPONSE_DTYPE)
        yield to_bundles.send(responses, requests["bundle"].astype(np.uint64))


def _apply_lookup_responses(
    metric: TextMetric,
    storage: CountStorage,
    requests: np.ndarray,
    responses: Iterator[np.ndarray],
    bundle: pa.Table,
) -> pa.Table:
    requested_keys = requests["key"].copy()
    counts = np.zeros(len(requests))
    for part in responses:
        counts[part["number"]] = storage.decode(part["code"])

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        return counts[requests["number"][requested_keys.searchsorted(keys)]]

    values = _evaluate_metric(metric, lookup_counts, bundle["text"].combine_chunks())
    return bundle.select(["row", "text"]).append_column("value", values)


def compute_metric_by_shuffle(
    docs_df: DataFrame,
    text_col: str,
    counts: KeyCounts,
    metric: TextMetric,
    output_col: str,
) -> DataFrame:
    """Add the metric as `output_col` using distributed lookups, which scale to counts of any size.

    Documents are partitioned into bundles. Each bundle's lookup requests are shuffled to the
    segments that hold the keys, and the responses are shuffled back to the bundle.
    """
    # Shuffle the text only once, as bytes. Its field in the row struct becomes a null flag.
    row_struct = struct("*").withField(text_col, col(text_col).isNull())
    packed_df = docs_df.select(
        row_struct.alias("row"), to_utf8_bytes(text_col).alias("text")
    )
    bundle_count = bucket_count(
        docs_df.sparkSession, _total_text_bytes(packed_df), ARROW_BATCH_BYTES
    )
    # Bucket by row position to spread out duplicates. Sort first so retries are deterministic.
    sorted_df = packed_df.sortWithinPartitions(xxhash64("text", to_json("row")))
    bucket = pmod(xxhash64(monotonically_increasing_id()), bundle_count)
    bundles = _group_by_bucket(sorted_df.withColumn("bucket", bucket))
    to_segments = Exchange(_REQUEST_DTYPE, counts.segment_count)
    to_bundles = Exchange(_RESPONSE_DTYPE, bundle_count)

    storage = counts.storage
    requests_df = bundles.applyInArrow(
        lambda bundle: _send_lookup_requests(metric, storage, to_segments, bundle),
        BLOCK_SCHEMA,
    )
    routed_requests_df = to_segments.route(requests_df).select("*", lit(False))
    segments_df = counts.segments.select(
        "bucket", "block", lit(True).alias("is_segment")
    )
    serve_requests = partial(_serve_lookup_requests, storage, to_segments, to_bundles)
    responses_df = map_buckets(
        segments_df.union(routed_requests_df),
        serve_requests,
        BLOCK_SCHEMA,
        desc("is_segment"),
    )

    def evaluate(bundle: pa.Table, blocks: pa.Table) -> pa.Table:
        responses = to_bundles.records(blocks.to_batches())
        requests = _build_lookup_requests(metric, to_segments, bundle)
        return _apply_lookup_responses(metric, storage, requests, responses, bundle)

    cogrouped = bundles.cogroup(_group_by_bucket(to_bundles.route(responses_df)))
    metrics_df = cogrouped.applyInArrow(
        evaluate, record(packed_df.schema, value=metric.type)
    )
    original_text = when(
        ~col("row")[text_col], col("text").cast(docs_df.schema[text_col].dataType)
    )
    restored_row = (
        col("row")
        .withField(text_col, original_text)
        .withField(output_col, col("value"))
    )
    return metrics_df.select(restored_row.alias("row")).select("row.*")
