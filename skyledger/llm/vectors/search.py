"""Exact top-k search by integer inner product, using a pivot-distance index.

Vectors are sorted by (nearest pivot, distance to that pivot) and split into shards, each covering
an annulus around one pivot. Queries are split into blocks in the same way. Each block first
searches the shard nearest its own key, which gives each query a score threshold. The triangle
inequality turns that threshold into an annulus around every pivot, and the block then searches
only the overlapping shards. The choice of pivots affects pruning, but never the results.

Searches are batched: a task holds a group of query blocks and streams a group of shards. A query is
therefore shuffled once per shard group rather than per shard, and its annuli narrow as it proceeds.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    expr,
    floor,
    forall,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.support.arrays import lengths_to_offsets, concat_ranges, iter_runs
from skyledger.llm.support.exchange import Batches, bucket_count, map_buckets
from skyledger.llm.support.runtime import (
    required_partitions,
    prepare_workers,
    sample_by_hash,
    store,
    store_small,
)
from skyledger.llm.vectors.annuli import (
    NO_SCORE,
    TopKAccumulator,
    compute_annulus_bounds,
)
from skyledger.llm.vectors.matrices import (
    as_matrix,
    is_finite_vector,
    squared_distances,
    squared_norms,
)

DEFAULT_SAMPLE_ROWS = 20_000
MAX_PIVOTS = 1024
DEFAULT_VECTORS_PER_SHARD = 4096
DEFAULT_QUERIES_PER_BLOCK = 1024
STACK_SHARDS = 128
PARTY_BYTES = 64 * 2**20

_KMEANS_ITERATIONS = 8
_KEYED_VECTOR_SCHEMA = "vec_id long, vector array<long>, pivot long, radius double"
_PACKED_SHARD_SCHEMA = """
    pivot long, low double, high double, top_norm double, ids binary, radii binary, vectors binary
"""
_SEARCH_RESULT_SCHEMA = """
    block long, bar binary,
    slot array<long>, query_id array<long>, vec_id array<long>, score array<long>
"""


@dataclass(frozen=True)
class PivotIndex:
    """A search index: the pivots, the maximum vector norm per pivot, and the stored shards."""

    pivots: np.ndarray
    top_norms: np.ndarray
    shards: DataFrame
    shard_count: int


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each element to `floor(scale * x)`, or return null if any is null or non-finite.

    Also returns null if the norm is large enough that scores could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: scale * x.cast("double"))
    fits_int64 = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    return when(
        is_finite_vector(scaled) & fits_int64, transform(scaled, lambda x: floor(x))
    )


def _select_valid_vectors(rows: DataFrame, vector: Column | str) -> DataFrame:
    projected = rows.select(col("vec_id").cast("long"), vector).toDF("vec_id", "vector")
    return projected.withColumn("vector", col("vector").cast("array<long>")).filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, 1 + len(vectors) // 1024)
    return np.concatenate(
        [squared_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    )


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations, seeded from the first rows of a shuffled sample."""
    if not sample.size:
        return np.zeros((1, 0))
    pivots = np.unique(sample[:count], axis=0).astype(float)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _find_nearest_pivots(sample, pivots)
        for pivot_idx in set(nearest.tolist()):
            pivots[pivot_idx] = sample[nearest == pivot_idx].mean(axis=0)
    return pivots


def _key(pivots: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        vectors = as_matrix(batch["vector"])
        nearest = _find_nearest_pivots(vectors, pivots)
        radii = np.sqrt(squared_norms(vectors - pivots[nearest]))
        yield batch.append_column("pivot", nearest).append_column("radius", radii)


def _pack(size: int, batches: Batches) -> Batches:
    for batch in batches:
        for run in iter_runs(batch["pivot"].to_numpy()):
            for start in range(run.start, run.stop, size):
                rows = batch[start : min(start + size, run.stop)]
                radii = rows["radius"].to_numpy()
                vectors = as_matrix(rows["vector"])
                shard = {
                    "pivot": rows["pivot"][0].as_py(),
                    "low": radii[0],
                    "high": radii[-1],
                    "top_norm": math.sqrt(squared_norms(vectors).max()),
                    "ids": rows["vec_id"].to_numpy().tobytes(),
                    "radii": radii.tobytes(),
                    "vectors": _downcast_vectors(vectors).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([shard])


def _downcast_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1))


def _unpack(packed: dict, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(packed["ids"], np.int64)
    itemsize = len(packed["vectors"]) // (len(ids) * dimensions) if dimensions else 1
    vectors = np.frombuffer(packed["vectors"], f"i{itemsize}").reshape(
        len(ids), dimensions
    )
    return ids, np.frombuffer(packed["radii"]), vectors.astype(np.int64)


def _chunk_by_key(
    rows: DataFrame, pivots: np.ndarray, size: int, name: str
) -> DataFrame:
    """Sort vectors by key, then id, and pack them into chunks of up to `size`, with ids in `name`."""
    valid_rows = rows.filter(F.size("vector") == pivots.shape[1])
    keyed = store(valid_rows.mapInArrow(partial(_key, pivots), _KEYED_VECTOR_SCHEMA))
    sort_keys = ["pivot", "radius", "vec_id"]
    ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    packed = ordered.mapInArrow(partial(_pack, size), _PACKED_SHARD_SCHEMA)
    content = struct("ids", "radii", "vectors").alias(f"{name}_content")
    chunk_id = monotonically_increasing_id().alias(name)
    return store(packed.select(chunk_id, "pivot", "low", "high", "top_norm", content))


def build_index(
    rows: DataFrame,
    vector: Column | str = "vector",
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
    shard_vectors: int = DEFAULT_VECTORS_PER_SHARD,
) -> PivotIndex:
    """Index each integer `vector` by its `vec_id`, fitting pivots on at most `sample_rows` rows.

    Rows are skipped if the id, the vector or any element is null, or if the vector's dimension is
    not the most common one. Duplicate rows are indexed separately, and other columns are ignored.
    """
    prepare_workers(rows.sparkSession)
    rows = _select_valid_vectors(rows, vector)
    size_counts = rows.groupBy(F.size("vector").alias("size")).count()
    dimensions, count = size_counts.orderBy(desc("count"), desc("size")).first() or (
        0,
        0,
    )
    valid_rows = rows.filter(F.size("vector") == dimensions)
    sample = sample_by_hash(valid_rows, "vec_id", sample_rows, count).toArrow()[
        "vector"
    ]
    num_pivots = min(MAX_PIVOTS, 1 + 2 * count // shard_vectors)
    pivots = _fit_pivots(as_matrix(sample.combine_chunks()), num_pivots)

    shards = _chunk_by_key(rows, pivots, shard_vectors, "shard")
    top_norms, shard_count = np.zeros(len(pivots)), 0
    for pivot, norm, num_shards in (
        shards.groupBy("pivot").agg(F.max("top_norm"), F.count("*")).collect()
    ):
        top_norms[pivot], shard_count = norm, shard_count + num_shards
    return PivotIndex(pivots, top_norms, shards, shard_count)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _bar(block: dict, queries: int) -> np.ndarray:
    if "bar" in block:
        return np.frombuffer(block["bar"], np.int64).reshape(2, queries)
    return np.full((2, queries), NO_SCORE)


def _search_shard_group(
    pivots: np.ndarray, k: int, _: int, batches: Batches
) -> Batches:
    """Search one shard group. Expects the query blocks first, sorted by id, then the shards."""
    row_groups = itertools.groupby(
        _iter_rows(batches), lambda row: row["block"] is None
    )
    blocks = list(next(row_groups)[1])
    dimensions = pivots.shape[1]
    query_ids, _, queries = zip(
        *(_unpack(block["block_content"], dimensions) for block in blocks)
    )
    block_ids = np.array([block["block"] for block in blocks])
    sizes = np.array([len(ids) for ids in query_ids])
    offsets = lengths_to_offsets(sizes)
    thresholds = np.hstack(list(map(_bar, blocks, sizes)))
    query_ids, queries = np.concatenate(query_ids), np.concatenate(queries)

    top_k = TopKAccumulator(query_ids, queries, k, thresholds)
    for shard in (row for _, rows in row_groups for row in rows):
        block_idx = np.sort(block_ids.searchsorted(shard["visitors"]))
        query_idx = concat_ranges(offsets[block_idx], sizes[block_idx])
        content = _unpack(shard["shard_content"], dimensions)
        for chunk in np.array_split(
            query_idx, required_partitions(len(query_idx), DEFAULT_QUERIES_PER_BLOCK)
        ):
            top_k.search(pivots[shard["pivot"]], *content, among=chunk)

    query_idx, ids, scores = top_k.found()
    slots = concat_ranges(0, sizes)[query_idx]
    bounds = pa.array(query_idx.searchsorted(offsets), pa.int32())
    hits = {
        "slot": slots,
        "query_id": query_ids[query_idx],
        "vec_id": ids,
        "score": scores,
    }
    hit_lists = {
        name: pa.ListArray.from_arrays(bounds, values) for name, values in hits.items()
    }
    packed_thresholds = [part.tobytes() for part in np.hsplit(top_k.bar, offsets[1:-1])]
    yield pa.record_batch({"block": block_ids, "bar": packed_thresholds, **hit_lists})


def _search_shards(
    index: PivotIndex, k: int, parties: int, blocks: DataFrame, visits: DataFrame
) -> DataFrame:
    """Search each (`block`, `shard`) pair in `visits`, treating a null shard as empty."""
    num_shard_groups = bucket_count(
        visits.sparkSession, index.shard_count, STACK_SHARDS
    )
    block_group = pmod(xxhash64("block"), parties)
    shard_group = pmod(xxhash64("shard"), num_shard_groups)
    visits = visits.withColumn("bucket", block_group * num_shard_groups + shard_group)

    block_rows = visits.select("bucket", "block").distinct().join(blocks, "block")
    shard_rows = visits.groupBy("bucket", "shard").agg(
        collect_list("block").alias("visitors")
    )
    shard_rows = shard_rows.join(
        index.shards.select("shard", "pivot", "shard_content"), "shard"
    )
    rows = block_rows.unionByName(shard_rows, allowMissingColumns=True)
    search = partial(_search_shard_group, index.pivots, k)
    return map_buckets(
        rows, search, _SEARCH_RESULT_SCHEMA, asc_nulls_last("block"), "shard"
    )


def _route_query_blocks(
    pivots: np.ndarray, top_norms: np.ndarray, batches: Batches
) -> Batches:
    """For each block and pivot, yield the distance range its queries still need to search."""
    for block in _iter_rows(batches):
        _, _, queries = _unpack(block["block_content"], pivots.shape[1])
        low, high = compute_annulus_bounds(
            queries, _bar(block, len(queries))[0], pivots, top_norms
        )
        is_nonempty = low <= high
        routes = {
            "block": np.full(len(pivots), block["block"]),
            "pivot": np.arange(len(pivots)),
            "inner": low.min(axis=0, where=is_nonempty, initial=np.inf),
            "outer": high.max(axis=0, where=is_nonempty, initial=-np.inf),
        }
        yield pa.record_batch(routes).filter(is_nonempty.any(axis=0))


def search_index(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    vector: Column | str = "vector",
    block_queries: int = DEFAULT_QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Ties are broken by smaller id, and rows with the query's own `vec_id` are excluded. A query
    returns fewer than `k` rows if the index is too small, and none if it is not valid for indexing.
    Duplicate query rows each get their own copy of the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    blocks = _chunk_by_key(
        _select_valid_vectors(queries, vector), index.pivots, block_queries, "block"
    )
    query_blocks = blocks.select("block", "block_content")
    shard_ranges = index.shards.select("shard", "pivot", "low", "high")
    # In task memory, each query element and each top-k id and score takes as many bytes as an id.
    (id_bytes,) = blocks.agg(zeroifnull(F.sum(length("block_content.ids")))).first()
    num_block_groups = required_partitions(
        id_bytes * (index.pivots.shape[1] + 2 * k), PARTY_BYTES
    )
    search = partial(_search_shards, index, k, num_block_groups)

    midpoints = blocks.selectExpr("block", "pivot", "(low + high) / 2 AS middle")
    nearest = expr(
        "min_by(shard, (abs((low + high) / 2 - middle), xxhash64(block, shard)))"
    )
    same_pivot_shards = midpoints.join(shard_ranges, "pivot", "left")
    initial_shards = store(
        same_pivot_shards.groupBy("block").agg(nearest.alias("shard"))
    )
    initial_results = store(search(query_blocks, initial_shards))

    query_blocks = query_blocks.join(initial_results.select("block", "bar"), "block")
    route = partial(_route_query_blocks, index.pivots, index.top_norms)
    routes = query_blocks.mapInArrow(
        route, "block long, pivot long, inner double, outer double"
    )
    overlapping = routes.join(shard_ranges, "pivot").filter(
        "`inner` <= high AND low <= `outer`"
    )
    remaining_shards = overlapping.select("block", "shard").join(
        initial_shards, ["block", "shard"], "left_anti"
    )
    remaining_results = search(query_blocks, store_small(remaining_shards))

    hits = inline(arrays_zip("slot", "query_id", "vec_id", "score"))
    rank_window = Window.partitionBy("block", "slot").orderBy(desc("score"), "vec_id")
    candidates = initial_results.union(remaining_results).select("block", hits)
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
