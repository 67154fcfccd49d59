"""Route searches on small graphs against a walk over every combination of edges."""

import itertools
import random

import pytest

from skyway.operators import routes as rt

EDGES = "src string, dst string, duration double"
REQUESTS = "request_id bigint, origin string, destination string, max_legs int"


@pytest.fixture(scope="module")
def graph(spark):
    rng = random.Random(2)
    edges = [(a, b, float(rng.randrange(1, 20))) for a in "ABCDE" for b in "ABCDE" if a != b and rng.random() < 0.6]
    requests = [(1, " a", "B ", 4), (2, "C", "C", 3), (3, "D", "A", 1), (4, "E", "B", 3), (5, "A", "Z", 2), (6, "B", "E", 0)]
    return edges, requests, spark.createDataFrame(edges, EDGES), spark.createDataFrame(requests, REQUESTS)


def walks(edges, requests):
    """Every walk from origin to destination, as its vertices and hours."""
    hours = {(a, b): h for a, b, h in edges}
    for request, origin, destination, legs in requests:
        origin, destination = origin.strip().upper(), destination.strip().upper()
        for n in range(1, legs + 1):
            for inner in itertools.product("ABCDE", repeat=n - 1):
                stops = (origin, *inner, destination)
                steps = list(itertools.pairwise(stops))
                if all(s in hours for s in steps):
                    yield request, stops, steps, sum(hours[s] for s in steps)


def test_paths_never_reuse_an_edge(graph):
    edges, requests, edge_table, request_table = graph
    wanted = sorted((r, stops, len(steps), hours) for r, stops, steps, hours in walks(edges, requests) if len(set(steps)) == len(steps))
    found = rt.route_paths(edge_table, request_table).collect()
    assert wanted and sorted((r[0], tuple(r[1]), r[2], r[3]) for r in found) == wanted


def test_routes_touch_both_ends_once_and_are_ranked_by_hours(graph):
    edges, requests, edge_table, request_table = graph
    wanted = {}
    for r, stops, steps, hours in walks(edges, requests):
        if stops.count(stops[0]) == stops.count(stops[-1]) == 1 and len(set(steps)) == len(steps):
            wanted.setdefault(r, []).append((hours, len(steps), " || ".join(" -> ".join(s) for s in steps)))
    found = {}
    for row in rt.routes_between(edge_table, request_table).orderBy("request_id", "rank").collect():
        found.setdefault(row["request_id"], []).append((row["duration_hours"], row["num_flights"], row["route"]))
    assert found == {r: sorted(rows) for r, rows in wanted.items()}


def test_transfers_may_reuse_edges_but_never_return_to_the_origin(graph):
    edges, requests, edge_table, request_table = graph
    wanted = sorted((r, "->".join(stops), len(steps) - 1) for r, stops, steps, _ in walks(edges, requests) if stops[0] not in stops[1:])
    assert sorted(map(tuple, rt.routes_by_transfers(edge_table, request_table).collect())) == wanted


def test_no_requests_give_no_paths(spark, graph):
    assert rt.route_paths(graph[2], spark.createDataFrame([], REQUESTS)).count() == 0
