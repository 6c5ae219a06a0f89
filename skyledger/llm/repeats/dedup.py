"""Remove substrings that also occur in a document with a lower id.

A corpus-wide suffix array would be built in a single task, so the corpus is sharded by content:

1. Split texts into fragments so that identical windows fall in fragments with the same anchor.
2. Shuffle fragment hashes by anchor. Deduplicate identical fragments, keeping the earliest, and
   drop those whose anchor occurs in no other document, since they cannot match.
3. Shuffle the remaining fragments' bytes into shards by anchor. Build a suffix array and longest
   common prefix (LCP) values per shard by external induced sorting. Suffixes starting with the
   same window are adjacent, and all but those from the earliest document mark a duplicate.
4. Merge the duplicates into spans for each document and remove them from its text.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    desc,
    length,
    listagg,
    struct,
    xxhash64,
)

from skyledger.llm.repeats.fragments import (
    FRAGMENT_DTYPE,
    OFFSET_BITS,
    VARIANT_MASK,
    Fragmenter,
    filter_shared_anchors,
    group_min_max,
    mark_duplicates,
    merge_spans,
)
from skyledger.llm.repeats.induction import columns
from skyledger.llm.repeats.queues import SpillManager
from skyledger.llm.repeats.suffix_sort import Block, sort_suffixes
from skyledger.llm.support.arrays import (
    to_binary_array,
    byte_view,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    slice_by_bytes,
    concat_ranges,
    is_run_start,
)
from skyledger.llm.support.exchange import (
    BLOCK_SCHEMA,
    BUCKET_RECORDS,
    Batches,
    Exchange,
    bucket_count,
    coalesce_arrays,
    map_buckets,
)
from skyledger.llm.support.runtime import prepare_workers, store_small, to_utf8_bytes
from skyledger.workspace import make_unique_path

# At about 50 bytes per suffix tuple, a typical shard barely spills; larger ones spill the excess.
SHARD_BYTES = 2**20
SORT_MEMORY_BYTES = 48 * 2**20

# Anchors with at least this many distinct fragments in a document sample are split to reduce skew.
CROWDED_FRAGMENTS = 16
SAMPLE_ONE_IN = 64
MAX_HOT_ANCHORS = 100_000

_TEXT_KEY = ["doc_id", "variant"]
_ANNOTATION_SCHEMA = "doc_id long, variant long, spans binary, fragments binary"
_FRAGMENT_SCHEMA = "bucket long, doc_id long, position long, bytes binary"
_OFFSET_MASK = 2**OFFSET_BITS - 1
_SPAN_DTYPE = np.dtype([("start", np.uint32), ("end", np.uint32)])
_LOCATION_DTYPE = np.dtype(
    [("start", np.uint32), ("anchor", np.uint32), ("length", np.uint16)]
)


def _variant_hash(text: Column) -> Column:
    return crc32(text).bitwiseAND(VARIANT_MASK).alias("variant")


def _find_hot_anchors(texts: DataFrame, cutter: Fragmenter) -> np.ndarray:
    """Find anchors that would cause shard skew. They affect only partitioning, not the result."""

    def hash_fragments(batches: Batches) -> Batches:
        for batch in batches:
            fragments, anchors = cutter.cut(batch["doc_id"].to_numpy(), batch["text"])
            content_hashes = fragments["content"].astype(np.int64)
            yield pa.record_batch(
                {"anchor": anchors.view(np.int64), "content": content_hashes}
            )

    sample = texts.filter(xxhash64("doc_id") % SAMPLE_ONE_IN == 0)
    distinct_hashes = sample.mapInArrow(
        hash_fragments, "anchor long, content long"
    ).distinct()
    counts = distinct_hashes.groupBy("anchor").count()
    hot_anchors = counts.filter(col("count") >= CROWDED_FRAGMENTS).orderBy(
        desc("count"), "anchor"
    )
    return (
        hot_anchors.limit(MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )


def _emit_fragments(
    cutter: Fragmenter, by_anchor: Exchange, batches: Batches
) -> Batches:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        texts = batch["text"]
        is_first = is_run_start(doc_ids, texts.to_numpy(zero_copy_only=False))
        fragments, anchors = cutter.cut(doc_ids[is_first], texts.filter(is_first))
        mark_duplicates(fragments)
        # Salt known duplicates: they need not be co-located and would skew their anchor's bucket.
        salt = (fragments["doc_id"] * fragments["repeated"]).view(np.uint64)
        yield by_anchor.send(fragments, anchors + salt)


def _route_to_documents(by_document: Exchange, fragments: np.ndarray) -> pa.RecordBatch:
    """Partition fragments by document, zeroing the hashes that are no longer needed."""
    fragments["content"] = 0
    fragments["anchor"] *= ~fragments["repeated"]
    variants = (fragments["position"] >> OFFSET_BITS).view(np.uint64)
    return by_document.send(
        fragments, mix64(fragments["doc_id"].astype(np.uint64)) + variants
    )


def _deduplicate_fragments(
    by_document: Exchange, _: int, parts: Iterator[np.ndarray]
) -> Batches:
    earliest = np.zeros(0, FRAGMENT_DTYPE)
    for part in parts:
        fragments = np.concatenate([earliest, part])
        mark_duplicates(fragments)
        earliest = fragments.compress(~fragments["repeated"])
        yield _route_to_documents(
            by_document, fragments.compress(fragments["repeated"])
        )
    yield _route_to_documents(by_document, filter_shared_anchors(earliest))


def _build_text_annotations(_: int, parts: Iterator[np.ndarray]) -> Batches:
    """Yield each text's known duplicate `spans` and the candidate `fragments` to suffix-sort."""
    records = np.concatenate(list(parts))
    records = records.take(np.lexsort([records["position"], records["doc_id"]]))
    is_first = is_run_start(records["doc_id"], records["position"] >> OFFSET_BITS)
    keys = {
        "doc_id": records["doc_id"][is_first],
        "variant": records["position"][is_first] >> OFFSET_BITS,
    }
    # Give each text a disjoint offset range so that all spans can be merged in one pass.
    starts = ((np.cumsum(is_first) - 1) << OFFSET_BITS) + (
        records["position"] & _OFFSET_MASK
    )
    boundaries = np.arange(is_first.sum() + 1) << OFFSET_BITS

    is_dup = records["repeated"]
    span_starts, span_ends = merge_spans(
        starts[is_dup], starts[is_dup] + records["length"][is_dup]
    )
    spans = np.rec.fromarrays(
        [span_starts & _OFFSET_MASK, span_ends & _OFFSET_MASK], _SPAN_DTYPE
    )
    locations = np.rec.fromarrays(
        [starts & _OFFSET_MASK, records["anchor"], records["length"]], _LOCATION_DTYPE
    )
    # Duplicate input rows emit the same fragments, so keep only one copy.
    is_candidate = ~is_dup & is_run_start(starts, records["length"])
    annotations = {
        "spans": to_binary_array(spans, span_starts.searchsorted(boundaries)),
        "fragments": to_binary_array(
            locations[is_candidate], starts[is_candidate].searchsorted(boundaries)
        ),
    }
    yield pa.record_batch(keys | annotations)


def _extract_fragments(shards: int, batches: Batches) -> Batches:
    for batch in batches:
        (data, offsets), (location_data, location_offsets) = map(
            byte_view, [batch["text"], batch["fragments"]]
        )
        locations = location_data.view(_LOCATION_DTYPE)
        rows = parent_indices(location_offsets // _LOCATION_DTYPE.itemsize)
        content = data[
            concat_ranges(offsets[rows] + locations["start"], locations["length"])
        ]
        yield pa.record_batch(
            {
                "bucket": locations["anchor"].astype(np.int64) % shards,
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "position": batch["variant"].to_numpy()[rows] << OFFSET_BITS
                | locations["start"],
                "bytes": to_binary_array(
                    content, lengths_to_offsets(locations["length"])
                ),
            }
        )


def _iter_blocks(batches: Batches, block_bytes: int) -> Iterator[Block]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["bytes"], block_bytes):
            data, offsets = byte_view(batch["bytes"][row_slice])
            doc_ids, positions = columns(batch[row_slice], "doc_id", "position")
            sizes = np.diff(offsets) + 1
            symbols = np.insert(data + np.uint32(1), offsets[1:], 0)
            yield Block(
                symbols, np.repeat(doc_ids, sizes), concat_ranges(positions, sizes)
            )


def _find_duplicate_windows(
    suffixes: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[np.ndarray]:
    """Group sorted suffixes by leading window; yield occurrences outside the earliest document."""
    pending = np.zeros(0, FRAGMENT_DTYPE)
    for batch in suffixes:
        lcp, next_lcp = columns(batch, "common", "common_next")
        is_match = (lcp >= window_size) | (next_lcp >= window_size)
        if not is_match.any():
            continue
        windows = np.zeros(is_match.sum(), FRAGMENT_DTYPE)
        windows["doc_id"], windows["position"] = columns(
            batch.filter(is_match), "owner", "position"
        )
        is_first = np.append(np.arange(len(pending)) == 0, lcp[is_match] < window_size)
        windows = np.concatenate([pending, windows])
        windows["length"] = window_size
        windows["repeated"] = (
            windows["doc_id"] > group_min_max(windows["doc_id"], is_first)[0]
        )
        yield windows[windows["repeated"]]
        # Carry over the last run: it may continue in the next batch with a lower document id.
        last_run = windows[np.flatnonzero(is_first)[-1] :]
        pending = last_run[~last_run["repeated"]]


def _merge_adjacent_windows(windows: np.ndarray) -> np.ndarray:
    """Merge adjacent windows into fragments, splitting runs so that `length` does not overflow."""
    windows = windows.take(np.lexsort([windows["position"], windows["doc_id"]]))
    position = windows["position"]
    is_first = is_run_start(
        windows["doc_id"], position - np.arange(len(windows)), position // 2**15
    )
    starts = np.flatnonzero(is_first)
    merged = windows.take(starts)
    merged["length"] = merged["length"] + np.diff(starts, append=len(windows)) - 1
    return merged


def _find_repeats(
    texts: DataFrame, min_bytes: int, shard_bytes: int, memory_bytes: int
) -> DataFrame:
    """Return `doc_id`, `variant` and `spans` for each binary `text` with duplicate substrings."""
    spark = texts.sparkSession
    cutter = Fragmenter(min_bytes, _find_hot_anchors(texts, Fragmenter(min_bytes)))
    expected_count = cutter.expected_fragments(
        texts.agg(F.sum(length("text"))).first()[0] or 0
    )
    by_anchor = by_document = Exchange.sized(spark, FRAGMENT_DTYPE, expected_count)

    # Sort so that a retried task sees the same batches and partitions fragments deterministically.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    emitted = sorted_texts.mapInArrow(
        partial(_emit_fragments, cutter, by_anchor), BLOCK_SCHEMA
    )
    deduped = by_anchor.receive(
        emitted, partial(_deduplicate_fragments, by_document), BLOCK_SCHEMA
    )
    annotations = store_small(
        by_document.receive(deduped, _build_text_annotations, _ANNOTATION_SCHEMA)
    )

    candidates = annotations.filter(length("fragments") > 0).drop("spans")
    n_fragments = (
        candidates.agg(F.sum(length("fragments"))).first()[0] or 0
    ) // _LOCATION_DTYPE.itemsize
    n_shards = bucket_count(spark, n_fragments * min_bytes, shard_bytes)
    distinct_texts = texts.select("*", _variant_hash(col("text"))).dropDuplicates(
        _TEXT_KEY
    )
    candidate_texts = distinct_texts.join(candidates, _TEXT_KEY)
    fragments = candidate_texts.mapInArrow(
        partial(_extract_fragments, n_shards), _FRAGMENT_SCHEMA
    )
    spill_dir = make_unique_path(spark, "spill")

    def find_shard_duplicates(_: int, batches: Batches) -> Batches:
        with SpillManager(spill_dir, memory_bytes) as spill_manager:
            suffixes = sort_suffixes(
                _iter_blocks(batches, 3 * spill_manager.block_rows), spill_manager
            )
            for windows in coalesce_arrays(
                _find_duplicate_windows(suffixes, min_bytes), BUCKET_RECORDS
            ):
                yield _route_to_documents(by_document, _merge_adjacent_windows(windows))

    matches = map_buckets(fragments, find_shard_duplicates, BLOCK_SCHEMA)
    match_annotations = by_document.receive(
        matches, _build_text_annotations, _ANNOTATION_SCHEMA
    )
    all_spans = annotations.union(match_annotations).filter(length("spans") > 0)
    return store_small(
        all_spans.groupBy(_TEXT_KEY).agg(listagg("spans").alias("spans"))
    )


def _remove_spans(texts: pa.Array, noted: pa.Array) -> pa.Array:
    kept_bytes = []
    decoded_texts = []
    all_starts = []
    all_ends = []
    for text, span_data in zip(texts.to_pylist(), noted.to_pylist()):
        spans = np.frombuffer(span_data or b"", _SPAN_DTYPE)
        starts, ends = (
            merge_spans(spans["start"], spans["end"]) if span_data else ([], [])
        )
        parts = [
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ]
        kept_bytes.append(b"".join(parts))
        decoded_texts.append("".join(part.decode(errors="ignore") for part in parts))
        all_starts.append(starts)
        all_ends.append(ends)
    spans = [to_list_array(bounds, np.int64) for bounds in (all_starts, all_ends)]
    text_arrays = [
        pa.array(kept_bytes, pa.binary()),
        pa.array(decoded_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(
        [*spans, *text_arrays], ["starts", "ends", "kept", "text"]
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    text: str = "text",
    output: str = "deduplicated",
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = SORT_MEMORY_BYTES,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a row with a lower `doc_id`.

    Adds the struct column `output` with `starts` and `ends` (UTF-8 byte offsets of the merged spans
    removed), `kept` (the remaining bytes) and `text` (those bytes decoded, dropping characters
    split by a span boundary). Matches are found in the original input and never cross document
    boundaries. Each shard holds about `shard_bytes`; its sort buffers `memory_bytes` in queues
    and spills the rest to the shared directory.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and duplicate rows are preserved. Rows with a null id are left intact and excluded from
    matching. An existing `output` column is replaced.
    """
    prepare_workers(docs.sparkSession)
    doc_id = col("doc_id").cast("long")
    texts = docs.select(doc_id, to_utf8_bytes(text).alias("text")).dropna(
        subset="doc_id"
    )
    duplicate_spans = _find_repeats(texts, min_bytes, shard_bytes, memory_bytes)

    result_schema = (
        "struct<starts: array<long>, ends: array<long>, kept: binary, text: string>"
    )
    remove_spans_udf = arrow_udf(_remove_spans, result_schema).asNondeterministic()
    wrapped = docs.select(
        doc_id, _variant_hash(to_utf8_bytes(text)), struct("*").alias("row")
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(output).columns
    ]
    output_col = remove_spans_udf(to_utf8_bytes(col("row")[text]), "spans").alias(
        output
    )
    return wrapped.join(duplicate_spans, _TEXT_KEY, "left").select(
        *passthrough_cols, output_col
    )
