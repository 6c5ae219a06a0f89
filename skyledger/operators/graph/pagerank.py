"""Weighted PageRank.

With uniform teleportation and uniform redistribution from dangling nodes, the scores solve
`y = 1 + damping * inflow(y)`, normalised to sum to 1. This avoids a global sum per iteration.

Plain iteration gains one digit of accuracy per fourteen iterations on a hub-and-spoke network,
where scores oscillate between hub and spokes. So every few iterations it restarts from the linear
combination of iterates with the smallest residual (reduced rank extrapolation; Sidi, 2008), which
takes only a few inner products.
"""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, struct, when

from skyledger.workspace import ScratchSpace, materialize

STEPS_PER_CYCLE = 8


def _build_transitions(
    edges: DataFrame, damping: float, scratch: ScratchSpace
) -> DataFrame:
    """Return each edge's damped transition probability `share`, plus a self-loop for each node.

    The added self-loops have a null `share` and transfer no score. They carry a node's earlier
    iterates forward, so each iteration references its input only once.
    """
    out_weights = scratch.store(
        edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    share = (damping * col("weight") / col("outgoing")).alias("share")
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    transitions = edges.join(out_weights, "source").select("source", "target", share)
    return scratch.store(transitions.union(nodes.select("node", "node", lit(None))))


def _build_iteration_aggregates(iterates: list[Column]) -> list[list[Column]]:
    """Build each iteration's aggregates, which keep the earlier iterates and compute the next."""
    share = col("share")
    is_self_loop = share.isNull()
    carried = [
        F.max(when(is_self_loop, y)).alias(f"y{step}")
        for step, y in enumerate(iterates)
    ]
    return [
        [
            *carried[:step],
            F.sum(when(is_self_loop, 1.0).otherwise(share * y)).alias(f"y{step}"),
        ]
        for step, y in enumerate(iterates[:-1], 1)
    ]


def _convergence_metrics(iterates: list[Column]) -> Column:
    """Aggregate the latest maximum relative change, total score and residual inner products."""
    residuals = [current - previous for previous, current in pairwise(iterates)]
    inner_products = [
        F.sum(a * b) for a, b in combinations_with_replacement(residuals, 2)
    ]
    return struct(
        F.max(F.abs(residuals[-1]) / greatest(iterates[-1], lit(1.0))).alias("change"),
        F.sum(iterates[-1]).alias("total"),
        array(*inner_products).alias("products"),
    )


def _solve_extrapolation_weights(inner_products: list[float]) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the norm of the combined residuals."""
    gram = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    gram[np.triu_indices(STEPS_PER_CYCLE)] = inner_products
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    scaled = gram / np.outer(norms, norms) + 1e-12 * np.eye(STEPS_PER_CYCLE)
    weights = np.linalg.solve(scaled, 1 / norms) / norms
    return weights / weights.sum()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_cycles: int = 200,
) -> DataFrame:
    """Compute the PageRank `score` of each `node`. Edges must have a positive `weight`.

    Stops once no score's relative change in an iteration exceeds `tolerance`.
    """
    iterates = [col(f"y{step}") for step in range(STEPS_PER_CYCLE + 1)]
    steps = _build_iteration_aggregates(iterates)
    metrics = _convergence_metrics(iterates)
    with ScratchSpace(edges.sparkSession) as scratch:
        transitions = _build_transitions(scratch.store(edges), damping, scratch)
        scores, initial_score = transitions.filter(col("share").isNull()), lit(
            1 / (1 - damping)
        )
        min_change = np.inf
        for _ in range(max_cycles):
            scores = scores.select("source", initial_score.alias("y0"))
            for step in steps:
                contributions = transitions.join(scores, "source").groupBy("target")
                scores = contributions.agg(*step).withColumnRenamed("target", "source")
            scores, (change, total, inner_products) = scratch.store_and_measure(
                scores, metrics
            )
            if change is None or change <= tolerance:
                normalised = scores.select("source", iterates[-1] / lit(total))
                return materialize(normalised.toDF("node", "score"))
            # Extrapolation can stall on unusual graphs, whereas plain iteration always converges.
            initial_score = iterates[-1]
            if change < min_change * damping**STEPS_PER_CYCLE:
                initial_score = sum(
                    float(w) * y
                    for w, y in zip(
                        _solve_extrapolation_weights(inner_products), iterates[1:]
                    )
                )
            min_change = min(min_change, change)
    raise RuntimeError(
        f"PageRank did not converge in {max_cycles * STEPS_PER_CYCLE} steps"
    )
