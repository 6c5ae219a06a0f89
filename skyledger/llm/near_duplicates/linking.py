"""Find the connected members of each group without materialising all pairs.

Each task compares the members of one chunk of a group and returns only a spanning forest. For a
group with several chunks, a few members (the pivots) are replicated to every chunk. Members
connected to the same pivot share a `side` and need no further comparison, so a large group of near
duplicates takes roughly linear time. The rest are compared in tiles (pairs of chunks) so that no
match is missed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from skyledger.llm.support.arrays import iter_runs
from skyledger.llm.support.exchange import map_small_buckets
from skyledger.llm.support.grouping import find_roots
from skyledger.llm.support.runtime import store_small

PIVOTS = 4

# Takes two row slices and returns a boolean matrix of their pairwise matches.
Comparison = Callable[[slice, slice], np.ndarray]
Comparer = Callable[[pa.Array], Comparison]

_CHUNK_SCHEMA = "group long, node long, weight long, chunks long, root long, side long"


def _link_chunks(comparer: Comparer, rows: pa.RecordBatch) -> pa.RecordBatch:
    compare = comparer(rows["payload"])
    roots = np.arange(len(rows))
    for chunk in iter_runs(rows["bucket"].to_numpy()):
        adjacency = compare(chunk, chunk)
        is_star = adjacency[0, 1:].all()
        roots[chunk] = chunk.start + (
            0 if is_star else find_roots(len(adjacency), *adjacency.nonzero())
        )
    # Pivots have zero weight and sort first, so a component that contains a pivot is rooted at one.
    root_nodes = rows["node"].to_numpy()[roots]
    side = pa.array(root_nodes, mask=rows["weight"].to_numpy()[roots] > 0)
    result = rows.select(["group", "node", "weight", "chunks"])
    result = result.append_column("root", pa.array(root_nodes)).append_column(
        "side", side
    )
    return result.filter(
        (root_nodes != rows["node"].to_numpy()) | (rows["chunks"].to_numpy() > 1)
    )


def _link_tiles(comparer: Comparer, rows: pa.RecordBatch) -> pa.RecordBatch:
    compare = comparer(rows["payload"])
    roots = np.arange(len(rows))
    half = rows["half"].to_numpy()
    for tile in iter_runs(rows["bucket"].to_numpy()):
        split = tile.start + half[tile].searchsorted(1)
        left, right = compare(
            slice(tile.start, split), slice(split, tile.stop)
        ).nonzero()
        size = tile.stop - tile.start
        roots[tile] = tile.start + find_roots(size, left, right + split - tile.start)
    nodes = rows["node"].to_numpy()
    return pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _explode_chunk_indices(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _assign_tiles(members: DataFrame, chunk_count: Column) -> DataFrame | None:
    """Assign each `node` to one `half` of every tile (`bucket`) it must still be compared in."""
    keyed_members = members.select("*", xxhash64("group", "side").alias("name")).drop(
        "chunks"
    )
    sides = store_small(keyed_members.groupBy("group", "side", "name").agg(chunk_count))
    other_sides = sides.select(
        "group", col("name").alias("other"), col("chunks").alias("others")
    )
    # A group has at most one side per pivot, plus a null side for members not connected to any.
    side_pairs = sides.join(other_sides, "group").filter(
        "name < other OR name = other AND side IS NULL"
    )
    if side_pairs.isEmpty():
        return None
    tiles = (
        side_pairs.withColumn("chunk", _explode_chunk_indices("chunks"))
        .repartition("name", "chunk")
        .withColumn("against", _explode_chunk_indices("others"))
        .filter("name < other OR chunk <= against")
    )
    bucket = xxhash64("name", "chunk", "other", "against").alias("bucket")
    halves = expr("stack(2, 0, name, chunk, 1, other, against) AS (half, name, chunk)")
    chunk = pmod(xxhash64("node"), "chunks").alias("chunk")
    node_chunks = keyed_members.join(sides.select("name", "chunks"), "name").select(
        "node", "name", chunk
    )
    return (
        tiles.select(bucket, halves)
        .join(node_chunks, ["name", "chunk"])
        .drop("name", "chunk")
    )


def link_group_members(
    members: DataFrame, payloads: DataFrame, comparer: Comparer, chunk_weight: int
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connectivity as each group's matching pairs.

    `members` has `group`, `node` and a positive `weight`; the weights in a chunk sum to about
    `chunk_weight`. `payloads` maps each `node` to the binary `payload` passed to `comparer`.
    """
    chunk_count = ceil(F.sum("weight") / chunk_weight).alias("chunks")
    group_sizes = members.groupBy("group").agg(chunk_count, count("*").alias("size"))
    with_chunk_counts = store_small(
        members.join(store_small(group_sizes.filter("size > 1").drop("size")), "group")
    )

    pivot_samples = [
        min_by("node", xxhash64(lit(seed), "node")) for seed in range(PIVOTS)
    ]
    pivots = (
        with_chunk_counts.filter("chunks > 1")
        .groupBy("group", "chunks")
        .agg(explode(array_distinct(array(*pivot_samples))).alias("node"))
        .select(
            "*", lit(0).alias("weight"), _explode_chunk_indices("chunks").alias("chunk")
        )
    )
    chunked = with_chunk_counts.withColumn(
        "chunk", pmod(xxhash64("node"), "chunks")
    ).unionByName(pivots)
    with_payloads = chunked.withColumn("bucket", xxhash64("group", "chunk")).join(
        payloads, "node"
    )
    with_payloads = with_payloads.withColumn("weight", col("weight").cast("long"))
    link_chunks = partial(_link_chunks, comparer)
    forests = store_small(
        map_small_buckets(with_payloads, link_chunks, _CHUNK_SCHEMA, "weight", "node")
    )

    edges = forests.select("node", "root").filter("node != root")
    tiles = _assign_tiles(forests.filter("chunks > 1 AND weight > 0"), chunk_count)
    if tiles is None:
        return edges
    with_payloads = tiles.join(payloads, "node")
    link_tiles = partial(_link_tiles, comparer)
    return edges.union(
        map_small_buckets(with_payloads, link_tiles, "node long, root long", "half")
    )
