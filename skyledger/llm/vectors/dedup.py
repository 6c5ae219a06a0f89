"""Near-duplicate embedding detection using a subspace pigeonhole join, with no false negatives.

Identical vectors are deduplicated first. In each low-dimensional block, a grid groups vectors that
may be within the block's distance budget; oversized cells are split into tiles. Tiles are
range-joined on the block's coordinates only. A full vector is shuffled to a tile for exact
verification only if it has a candidate there. Tasks return a link count and a root per vector, so
the pairs themselves are never shuffled.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from skyledger.llm.support.arrays import to_binary_array, byte_view, iter_runs
from skyledger.llm.support.exchange import Batches, map_small_buckets
from skyledger.llm.support.grouping import find_roots, find_connected_components
from skyledger.llm.support.runtime import prepare_workers, store, store_small
from skyledger.llm.vectors.matrices import as_matrix, is_finite_vector
from skyledger.llm.vectors.subspaces import Subspaces, subspaces
from skyledger.operators.joins import join_lookup

DEFAULT_VECTORS_PER_TILE = 4096

# Each additional grid axis shrinks the largest cells by roughly this factor.
_THINNING = 1.6

_CELL_ASSIGNMENT_SCHEMA = (
    "node long, block long, cell long, spill long, dimensions long, point binary"
)
_CANDIDATE_SCHEMA = (
    "bucket long, node long, block long, spill long, chunk long, against long"
)
_LINK_SCHEMA = "node long, root long, links long"

SubspacesFactory = Callable[[int], Subspaces]


def _place(geometry: SubspacesFactory, batches: Batches) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in set(lengths.tolist()):
            rows = batch.filter(lengths == length)
            space = geometry(length)
            rotated = space.rotate(as_matrix(rows["vector"]))
            for block in range(len(space.blocks)):
                row_idx, cells, spill = space.cells(
                    rotated, block, rows["axes"].to_numpy()
                )
                points = rotated[row_idx, space.blocks[block]].astype(np.int32)
                offsets = np.arange(len(points) + 1) * points.shape[1]
                yield pa.record_batch(
                    {
                        "node": rows["node"].take(row_idx),
                        "block": np.full(len(row_idx), block),
                        "cell": cells ^ rows["family"].to_numpy()[row_idx],
                        "spill": spill,
                        "dimensions": np.full(len(row_idx), length),
                        "point": to_binary_array(points.ravel(), offsets),
                    }
                )


def _unpack_tile(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Return a tile's `spill`, its `block`, and the row indices of the left and right join sides."""
    chunk, other_chunk, spill = (
        tile[name].to_numpy() for name in ("chunk", "against", "spill")
    )
    left = np.flatnonzero(chunk <= other_chunk)
    right = np.flatnonzero(chunk >= other_chunk)
    return spill, tile["block"][0].as_py(), left, right


def _screen_tiles(geometry: SubspacesFactory, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the rows that have at least one candidate match in their tile."""
    has_candidate = np.zeros(len(rows), bool)
    for run in iter_runs(rows["bucket"].to_numpy()):
        tile = rows[run]
        points = (
            byte_view(tile["point"])[0]
            .view(np.int32)
            .reshape(len(tile), -1)
            .astype(float)
        )
        space = geometry(tile["dimensions"][0].as_py())
        for left, right, pair_mask in space.candidates(points, *_unpack_tile(tile)):
            has_candidate[run][left[pair_mask.any(axis=1)]] = True
            has_candidate[run][right[pair_mask.any(axis=0)]] = True
    return rows.select(["bucket", "node", "block", "spill", "chunk", "against"]).filter(
        has_candidate
    )


def _verify_tiles(geometry: SubspacesFactory, rows: pa.RecordBatch) -> pa.RecordBatch:
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for run in iter_runs(rows["bucket"].to_numpy()):
        tile = rows[run]
        vectors = as_matrix(tile["vector"])
        copies = tile["copies"].to_numpy()
        space = geometry(vectors.shape[1])
        tile_roots = np.arange(len(tile))
        for left, right in space.links(vectors, *_unpack_tile(tile)):
            np.add.at(link_counts[run], left, copies[right])
            # A chunk's self-join already yields each pair in both directions.
            if tile["chunk"][0] != tile["against"][0]:
                np.add.at(link_counts[run], right, copies[left])
            tile_roots = find_roots(len(tile), tile_roots[left], tile_roots[right])[
                tile_roots
            ]
        roots[run] = run.start + tile_roots
    nodes = rows["node"].to_numpy()
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_links(
    deduplicated: DataFrame, geometry: SubspacesFactory, tile_vectors: int
) -> DataFrame:
    """Return the link count (`links`) and `root` of each `node` in every tile where it has links."""
    num_axes = ceil(log(_THINNING, count("*") / tile_vectors)).alias("axes")
    grids = store(deduplicated.groupBy("family").agg(num_axes))
    vectors = deduplicated.select("node", "family", "vector")
    with_axes = join_lookup(vectors, "family", grids, "family", axes="axes")
    assignments = store(
        with_axes.mapInArrow(partial(_place, geometry), _CELL_ASSIGNMENT_SCHEMA)
    )

    sizes = assignments.groupBy("cell").agg(
        ceil(count("*") / tile_vectors).alias("chunks")
    )
    num_chunks = coalesce("chunks", lit(1))
    tiled = (
        join_lookup(
            assignments,
            "cell",
            store(sizes.filter("chunks > 1")),
            "cell",
            chunks="chunks",
        )
        .withColumn("chunk", pmod(xxhash64("node"), num_chunks))
        .withColumn("against", explode(sequence(lit(0), num_chunks - 1)))
    )
    tile_id = xxhash64("cell", least("chunk", "against"), greatest("chunk", "against"))
    tiled = tiled.withColumn("bucket", tile_id).drop("cell", "chunks")
    candidates = store_small(
        map_small_buckets(tiled, partial(_screen_tiles, geometry), _CANDIDATE_SCHEMA)
    )
    with_vectors = candidates.join(
        deduplicated.select("node", "copies", "vector"), "node"
    )
    return store(
        map_small_buckets(with_vectors, partial(_verify_tiles, geometry), _LINK_SCHEMA)
    )


def group_similar_vectors(
    rows: DataFrame,
    threshold: float = 0.98,
    vector: str = "embedding",
    label: str | None = "label",
    block_dimensions: int = 8,
    tile_vectors: int = DEFAULT_VECTORS_PER_TILE,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if their labels are equal and their double-precision cosine similarity is
    at least `threshold`. If `label` is None, all rows are compared. `n_links` counts the other
    directly linked rows. A component is identified by its smallest id, and that row is kept.

    A row has no links if its id, label, vector or any vector element is null, or if its vector is
    zero or non-finite. Vectors of different dimensions are never linked. Rows with duplicate ids
    are counted separately. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1 or not 0 < block_dimensions < 64:
        raise ValueError(
            "the threshold must be a cosine, and a block needs 1 to 63 dimensions"
        )
    prepare_workers(rows.sparkSession)
    vec_id = col("vec_id").cast("long")
    blocking_key = when(vec_id.isNotNull(), col(label) if label else lit(0))
    rows = rows.select(vec_id, blocking_key, vector).toDF("vec_id", "label", "vector")
    is_finite_nonzero = is_finite_vector(col("vector")) & exists(
        "vector", lambda x: x != 0
    )
    is_valid = col("label").isNotNull() & is_finite_nonzero

    grouped = rows.filter(is_valid).groupBy("label", "vector")
    grouped = grouped.agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    group_key = xxhash64("label", size("vector")).alias("family")
    deduplicated = store(
        grouped.select("*", group_key, monotonically_increasing_id().alias("node"))
    )
    geometry = partial(
        subspaces, block_dimensions=block_dimensions, threshold=threshold
    )
    links = _find_links(deduplicated, geometry, tile_vectors)

    components = find_connected_components(
        links.filter("node != root"), deduplicated.select("node", "first")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(components, "node")
    # Join results back to the rows on a 128-bit hash to avoid shuffling the vectors again.
    digest = array(*(xxhash64(lit(seed), "label", "vector") for seed in range(2)))
    results = deduplicated.withColumn("digest", digest).join(
        linked_nodes, "node", "left"
    )
    results = results.select(
        "digest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component", "first").alias("name"),
    )
    component_id = coalesce("name", "vec_id")
    hashed = rows.select("vec_id", when(is_valid, digest).alias("digest"))
    return hashed.join(store(results), "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
