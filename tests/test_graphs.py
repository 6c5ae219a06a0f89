"""Tests comparing graph algorithms and queries with Python reference implementations."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from skyledger.operators.graph.communities import modularity_communities
from skyledger.operators.graph.components import connected_components
from skyledger.operators.graph.pagerank import pagerank
from skyledger.plans import network, network_sql, passengers, passengers_sql
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows

MINUTE = timedelta(minutes=1)


def reference_connected_components(node_groups: Iterable[Iterable]) -> list[tuple]:
    """Merge overlapping groups and return each node with its component's minimum node and size."""
    component_by_node = {}
    for nodes in node_groups:
        components = sorted(
            (component_by_node.setdefault(node, {node}) for node in nodes), key=len
        )
        for component in components:
            if component is not components[-1]:
                components[-1] |= component
                component_by_node.update(dict.fromkeys(component, components[-1]))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def reference_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    index = {node: position for position, node in enumerate(nodes)}
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[index[target], index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes)))
    )


def dijkstra(start_nodes: Iterable, edges: Iterable[tuple]) -> dict:
    adjacency, distances = defaultdict(list), {}
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    queue = sorted((0, start) for start in start_nodes)
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for target, cost in adjacency[node]:
                heapq.heappush(queue, (distance + cost, target))
    return distances


def test_connected_components_handles_long_chain_star_pair_and_isolated_nodes(spark):
    ids = Random(1).sample(range(1000), 1000)
    edges = [*pairwise(ids[:500]), *((ids[500], leaf) for leaf in ids[501:990])]
    edges += [(ids[990], ids[991]), (ids[991], ids[990]), (ids[992], ids[992])]
    edges_df = spark.createDataFrame(edges, ["source", "target"])
    assert_rows_equal(
        connected_components(spark.range(1000), edges_df),
        reference_connected_components([*edges, *zip(ids)]),
    )


def test_companion_groups_match_reference_components(spark, data_dir):
    parties = [party for (party,) in fetch_sql_rows(passengers_sql.PARTIES, data_dir)]
    assert_rows_equal(
        passengers.travel_companion_groups(spark, data_dir),
        reference_connected_components(parties),
    )


def test_travel_records_match_reference_components(spark, data_dir, hot_keys):
    linked_events = [
        events for (events,) in fetch_sql_rows(passengers_sql.LINKED_EVENTS, data_dir)
    ]
    assert_rows_equal(
        passengers.link_events_to_records(spark, data_dir),
        reference_connected_components(linked_events),
    )


def test_pagerank_handles_cycle_dangling_node_and_disconnected_component(spark):
    edges = [(0, 1, 5), (1, 2, 1), (2, 0, 1), (2, 3, 9), (7, 8, 1), (8, 7, 2)]
    scores = pagerank(spark.createDataFrame(edges, ["source", "target", "weight"]))
    assert dict(collect_rows(scores)) == pytest.approx(
        reference_pagerank(edges), rel=1e-8
    )


def test_airport_importance_matches_reference_pagerank(spark, sample_dir):
    expected = reference_pagerank(
        fetch_sql_rows(network_sql.PASSENGER_FLOWS, sample_dir)
    )
    scores = collect_rows(network.airport_importance(spark, sample_dir))
    assert len(scores) == len(expected) and dict(scores) == pytest.approx(
        expected, rel=1e-8
    )


def test_shortest_routes_match_dijkstra(spark, data_dir):
    flights = fetch_sql_rows(network_sql.TIMETABLE, data_dir)
    home_codes = [code for (code,) in fetch_sql_rows(network_sql.HOME_CODES, data_dir)]
    hops = dijkstra(home_codes, ((a, b, 1) for a, b, _, _ in flights))
    minutes = dijkstra(
        home_codes, ((a, b, (end - start) / MINUTE) for a, b, start, end in flights)
    )
    expected = [
        (code, hops[code], minutes[code]) if code in hops else (code, None, None)
        for code in {code for flight in flights for code in flight[:2]}
    ]
    assert_rows_equal(network.shortest_routes_from_home(spark, data_dir), expected)


def test_earliest_arrivals_match_connection_scan(spark, data_dir):
    home_codes = {code for (code,) in fetch_sql_rows(network_sql.HOME_CODES, data_dir)}
    min_layover = 45 * MINUTE
    ready_at = dict.fromkeys(home_codes, datetime(2019, 7, 1))
    for origin, destination, departure, arrival in fetch_sql_rows(
        network_sql.TIMETABLE, data_dir
    ):
        if ready_at.get(origin, datetime.max) <= departure:
            ready_at[destination] = min(
                ready_at.get(destination, datetime.max), arrival + min_layover
            )
    expected = [
        (code, time - min_layover)
        for code, time in ready_at.items()
        if code not in home_codes
    ]
    assert_rows_equal(network.earliest_arrivals_from_home(spark, data_dir), expected)


def test_detects_planted_communities_with_linked_hubs(spark, hot_keys):
    regions = [range(first, first + 6) for first in (0, 10, 20)]
    edges = [(a, b, 2) for region in regions for a, b in combinations(region, 2)]
    edges += [(hub, spoke, 7) for hub, *spokes in regions for spoke in spokes]
    edges += [(0, 10, 5), (10, 20, 5), (20, 0, 5)]
    communities = modularity_communities(
        spark.createDataFrame(edges, ["source", "target", "weight"])
    )
    assert_rows_equal(
        communities.select("node", "group", "size"),
        reference_connected_components(regions),
    )


def test_merging_airport_communities_does_not_increase_modularity(spark, sample_dir):
    members = network.airport_communities(spark, sample_dir).collect()
    community_by_airport = {row.airport: row.community_id for row in members}
    legs = Counter()
    volume = Counter()
    pair_weights = Counter()
    for *endpoints, count in fetch_sql_rows(network_sql.PASSENGER_FLOWS, sample_dir):
        for source, target in (endpoints, endpoints[::-1]):
            legs[source] += count
            volume[community_by_airport[source]] += count
            pair_weights[
                community_by_airport[source], community_by_airport[target]
            ] += count

    assert sorted((row.airport, row.legs) for row in members) == sorted(legs.items())
    modularity_terms = {
        (a, b): n * legs.total() - volume[a] * volume[b]
        for (a, b), n in pair_weights.items()
    }
    assert len(volume) > 1
    assert all((term > 0) == (a == b) for (a, b), term in modularity_terms.items())
