"""Community detection on a weighted graph by parallel greedy modularity merging (Newman, 2004).

Modularity compares the weight inside a community with the weight expected from its members'
volumes. Unlike label propagation, it therefore does not let a hub absorb the whole graph.

In each iteration every community proposes a merge into the neighbour with the highest modularity
gain, provided that neighbour is larger and is not proposing a merge itself. The target (`leader`)
accepts proposals in order of connection strength while the gain stays positive, accounting for
earlier merges. Modularity thus increases in every iteration, and many spokes can merge into a hub
at once. The graph is contracted until no merge improves modularity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from skyledger.operators.graph.contraction import relabel_nodes, assign_group_labels
from skyledger.operators.timeline import Timeline, running_sum, apply_over_timeline
from skyledger.workspace import ScratchSpace


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _compute_node_volumes(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("volume")
    )


def _propose_merges(
    edges: DataFrame, volumes: DataFrame, null_model_scale: float
) -> DataFrame:
    """Return each `node` whose best merge is into a larger `leader`, with that merge's metrics."""
    with_volumes = edges.join(volumes.toDF("source", "own"), "source").join(
        volumes.toDF("target", "other"), "target"
    )
    gain = col("weight") - null_model_scale * col("own") * col("other")
    merge = struct(
        gain.alias("gain"), "other", col("target").alias("leader"), "own", "weight"
    )
    best_merges = (
        with_volumes.filter((col("source") != col("target")) & (gain > 0))
        .groupBy(col("source").alias("node"))
        .agg(F.max(merge).alias("best"))
        .select("node", "best.*")
    )
    own, other = col("own"), col("other")
    return best_merges.filter(
        (other > own) | ((other == own) & (col("leader") > col("node")))
    )


def _accept_merges(
    proposals: DataFrame, null_model_scale: float, scratch: ScratchSpace
) -> DataFrame:
    """Return the proposals whose gain stays positive after more strongly connected nodes merge."""
    proposing_nodes = proposals.select(col("node").alias("leader"))

    def add_cumulative_volume(timeline: Timeline, df: DataFrame) -> DataFrame:
        eligible = df.join(proposing_nodes, "leader", "left_anti")
        return timeline.scan(eligible, ["node"], so_far=running_sum("own"))

    scored = proposals.withColumn("looseness", col("own") / col("weight"))
    leader_volume = col("other") + (col("so_far") - col("own"))
    cumulative = apply_over_timeline(
        scored, ["leader"], "looseness", add_cumulative_volume, scratch.store
    )
    return cumulative.filter(
        col("weight") > null_model_scale * col("own") * leader_volume
    ).select("node", "leader")


def modularity_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each `node` with its `volume` (weighted degree), community `group` and group `size`.

    Edge direction is ignored. A `resolution` above 1 gives smaller communities.
    """
    reversed_edges = edges.select("target", "source", "weight")
    with ScratchSpace(edges.sparkSession) as scratch:
        symmetric_edges = _sum_edge_weights(
            edges.select("source", "target", "weight").union(reversed_edges)
        )
        edges, total_weight = scratch.store_and_measure(
            symmetric_edges, F.sum("weight")
        )
        nodes = volumes = scratch.store(_compute_node_volumes(edges))
        null_model_scale = resolution / (total_weight or 1)
        mappings = []
        while True:
            proposals = _propose_merges(edges, volumes, null_model_scale)
            proposals, proposal_count = scratch.store_and_measure(proposals, count("*"))
            if not proposal_count:
                return assign_group_labels(nodes, mappings)
            identity_mapping = volumes.select("node", col("node").alias("leader"))
            accepted = _accept_merges(proposals, null_model_scale, scratch)
            mapping = scratch.store(relabel_nodes(identity_mapping, accepted, "leader"))
            mappings.append(mapping)
            edges = scratch.store(
                _sum_edge_weights(relabel_nodes(edges, mapping, "source", "target"))
            )
            volumes = scratch.store(_compute_node_volumes(edges))
