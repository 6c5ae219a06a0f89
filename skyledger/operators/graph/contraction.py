"""Helpers shared by graph contraction algorithms.

Each iteration produces a materialized mapping from every remaining `node` to its representative,
`leader`. The representatives are the nodes of the next iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from skyledger.workspace import materialize


def relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the node in each of `columns` with its representative, if it has one."""
    mapping = mapping.select("node", "leader").toDF("_node", "_leader")
    for column in columns:
        joined = df.join(mapping, col(column) == col("_node"), "left")
        df = joined.withColumn(column, coalesce("_leader", column)).drop(
            "_node", "_leader"
        )
    return df


def assign_group_labels(nodes: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Add each node's final `group`, labelled with its smallest node, and the group's `size`."""
    *earlier_mappings, labels = nodes.withColumn("leader", col("node")), *mappings
    # Later mappings are smaller, so compose them first.
    for mapping in reversed(earlier_mappings):
        labels = relabel_nodes(mapping, labels, "leader")
    labels = materialize(labels)
    groups = labels.groupBy("leader").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return labels.join(materialize(groups), "leader").drop("leader")
