"""Multi-source shortest paths by Bellman-Ford relaxation."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from skyledger.workspace import ScratchSpace, materialize


def propagate_min_labels(
    start_nodes: DataFrame,
    edges: DataFrame,
    label_updates: Mapping[str, Column],
    usable: Column | None = None,
) -> DataFrame:
    """Return each reachable `node` with the minimum of each label over all paths from a start node.

    `start_nodes` has `node` and the labels. `label_updates` computes each label after an edge from
    the edge's columns and its source's labels. `usable` filters which edges may be traversed.
    Labels are minimised independently and must not decrease along a path. Path length is unbounded:
    each iteration expands only the nodes that just improved, and the loop ends when none do.
    """
    labels = list(label_updates)
    was_known = col("known")
    min_labels = [F.min(label).alias(label) for label in labels]
    improved = reduce(
        or_,
        (
            ~F.min(label).eqNullSafe(F.min(when(was_known, col(label))))
            for label in labels
        ),
    )
    join_condition = col("node") == col("source")
    if usable is not None:
        join_condition &= usable
    candidates = start_nodes.select("node", *labels, lit(False).alias("known"))
    with ScratchSpace(edges.sparkSession) as scratch:
        while True:
            merged = candidates.groupBy("node").agg(
                *min_labels, improved.alias("improved")
            )
            best, improved_count = scratch.store_and_measure(
                merged, count_if("improved")
            )
            if not improved_count:
                return materialize(best.drop("improved"))
            frontier_edges = edges.join(best.filter("improved"), join_condition)
            candidates = best.select("node", *labels, lit(True).alias("known")).union(
                frontier_edges.select("target", *label_updates.values(), lit(False))
            )
