"""Iterative graph algorithms over DataFrames of edges from `source` to `target`.

Each iteration is a join and an aggregation. Results are materialized to shared storage after one
or a few iterations, which truncates the lineage and makes executor loss cheap. Neighbours are
aggregated map-side and never collected into a list, even for high-degree nodes.
"""
