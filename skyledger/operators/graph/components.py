"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020).

In each iteration every node points to its neighbour with the smallest hash. It is then replaced
by that neighbour or by the node that neighbour points to, whichever has the smaller hash. A star
collapses at once, and any other graph loses a constant fraction of its nodes, so even a long chain
takes a logarithmic number of iterations, each on a smaller graph than the one before.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from skyledger.operators.graph.contraction import relabel_nodes, assign_group_labels
from skyledger.workspace import ScratchSpace


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = least("source", "target"), greatest("source", "target")
    non_loop_edges = edges.filter(col("source") != col("target"))
    return non_loop_edges.select(*endpoints).toDF("source", "target").distinct()


def _choose_representatives(
    edges: DataFrame, iteration: int, scratch: ScratchSpace
) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col)

    symmetric_edges = edges.union(edges.select("target", "source")).toDF(
        "node", "neighbour"
    )
    min_hash_neighbour = min_by("neighbour", hash_node("neighbour")).alias("leader")
    pointers = scratch.store(symmetric_edges.groupBy("node").agg(min_hash_neighbour))
    two_hop = relabel_nodes(
        pointers.withColumn("next", col("leader")), pointers, "next"
    )
    representative = when(
        hash_node("next") < hash_node("leader"), col("next")
    ).otherwise(col("leader"))
    return scratch.store(two_hop.select("node", representative.alias("leader")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node`, component `group` and group `size` for each row of the single-column `nodes`.

    A group is labelled with its smallest node. Edges are undirected and may contain duplicates.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        mappings = []
        while True:
            edges, edge_count = scratch.store_and_measure(
                _deduplicate_edges(edges), count("*")
            )
            if not edge_count:
                return assign_group_labels(nodes.toDF("node"), mappings)
            mappings.append(_choose_representatives(edges, len(mappings), scratch))
            edges = relabel_nodes(edges, mappings[-1], "source", "target")
