"""Union-find, both in memory over arrays and distributed over an edge table."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, pmod, xxhash64

from skyledger.llm.support.arrays import mix64
from skyledger.llm.support.exchange import Batches, map_buckets
from skyledger.llm.support.runtime import (
    required_partitions,
    get_shuffle_partitions,
    store_small,
)
from skyledger.operators.graph.contraction import relabel_nodes

TASK_LINKS = 2**19

_TREE_SCHEMA = "node long, leader long, draw long"


def find_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each of `size` nodes to the smallest node in its connected component."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parent


def _union_links(level: int, _: int, batches: Batches) -> Batches:
    """Run union-find on one bucket, rooting each tree at its lowest random priority (`draw`)."""
    links = pa.concat_batches(list(batches))
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    priorities = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(level)).view(
        np.int64
    )
    priorities, first_idx, inverse = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    roots = find_roots(len(priorities), *inverse.reshape(2, -1))
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[roots], "draw": priorities[roots]}
    )


def _find_representatives_recursive(
    links: DataFrame, min_buckets: int, level: int = 0
) -> DataFrame:
    """Run union-find on bounded buckets of links, then recursively merge trees that share a node.

    Roots are chosen at random, so even a long chain shrinks by a constant fraction at each level.
    """
    links = store_small(links.distinct())
    num_buckets = max(min_buckets, required_partitions(links.count(), TASK_LINKS))
    bucketed = links.withColumn(
        "bucket", pmod(xxhash64(lit(level), "node"), num_buckets)
    )
    trees = store_small(
        map_buckets(bucketed, partial(_union_links, level), _TREE_SCHEMA)
    )
    if num_buckets == 1:
        return trees
    roots = store_small(
        trees.groupBy("node").agg(min_by("leader", "draw").alias("root"))
    )
    root_links = (
        trees.join(roots, "node")
        .filter("leader != root")
        .selectExpr("leader node", "root")
    )
    merged_roots = _find_representatives_recursive(root_links, 1, level + 1)
    return store_small(
        relabel_nodes(roots.toDF("node", "leader"), merged_roots, "leader")
    )


def find_representatives(links: DataFrame) -> DataFrame:
    """Map each link endpoint (`node`) to its connected component's representative (`leader`).

    Links go from `node` to `root`. A root's degree is unbounded, so links are partitioned by node.
    """
    num_partitions = get_shuffle_partitions(links.sparkSession)
    return _find_representatives_recursive(
        links.select("node", "root"), num_partitions
    ).select("node", "leader")


def find_connected_components(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Label each link endpoint (`node`) with its `component`, the smallest id reachable from it.

    `ids` must have two columns: the node and its id.
    """
    representatives = find_representatives(links)
    with_ids = representatives.join(ids.toDF("node", "id"), "node")
    component_ids = store_small(
        with_ids.groupBy("leader").agg(F.min("id").alias("component"))
    )
    return store_small(
        representatives.join(component_ids, "leader").select("node", "component")
    )
