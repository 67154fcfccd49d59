"""Route graph and multi-leg route search.

The graph is ``vertices(id)`` and ``edges(src, dst, duration, route)``, one
edge per directed airport pair with its mean scheduled hours.  Searches take
a DataFrame of requests, so one job answers every search at once.  A search
grows a frontier of partial paths one leg per step, seeded from the origins
only and bounded by each request's leg limit.  The edge table holds pairs of
served airports; pass a written table, so that every step reads it instead of
computing it and Spark can broadcast it while it is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyway.functions.codes import clean_code


def build_route_graph(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` from routes ``(departure_airport_code, arrival_airport_code, avg...)``."""
    edges = routes.select(F.col("departure_airport_code").alias("src"), F.col("arrival_airport_code").alias("dst"),
                          F.col("avg_flight_duration_hours").alias("duration"),
                          F.concat_ws(" -> ", "departure_airport_code", "arrival_airport_code").alias("route"))
    return route_vertices(edges), edges


def route_vertices(edges: DataFrame) -> DataFrame:
    """The airports at either end of an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def merge_route_graph(vertices: DataFrame, edges: DataFrame, changed_routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge changed routes: add missing vertices and edges, update durations, delete nothing."""
    new_vertices, changed = build_route_graph(changed_routes)
    merged_vertices = vertices.unionByName(new_vertices.join(vertices, "id", "left_anti"))
    merged_edges = edges.join(changed.select("src", "dst"), ["src", "dst"], "left_anti").unionByName(changed)
    return merged_vertices, merged_edges


def clean_requests(requests: DataFrame) -> DataFrame:
    """Trip requests with trimmed, upper-cased codes."""
    return requests.select("request_id", clean_code("origin").alias("origin"),
                           clean_code("destination").alias("destination"), "max_legs")


def search_paths(edges: DataFrame, requests: DataFrame, *, reuse_edges: bool, revisit_origin: bool,
                 through_destination: bool) -> DataFrame:
    """All walks from each request's origin ending at its destination with 1..max_legs legs.

    ``reuse_edges`` allows an edge twice; ``revisit_origin`` allows the origin
    as an intermediate or final stop; ``through_destination`` lets a walk go
    on after passing the destination.  Returns ``request_id, vertices, legs,
    total_hours``.

    The walks that arrive with their next leg come from joining the walks so far
    with the one edge into the destination; all other edges are only followed
    where a request allows yet another leg.  So the walks of the last leg, by far
    the most, are never made unless they arrive.
    """
    reqs = requests.filter(F.col("max_legs") >= 1)
    max_legs = reqs.agg(F.max("max_legs")).first()[0] or 0
    frontier = reqs.select("request_id", "origin", "destination", "max_legs", F.col("origin").alias("at"),
                           F.array("origin").alias("vertices"), F.array().cast("array<string>").alias("used"),
                           F.lit(0.0).alias("total_hours"))
    steps = edges.select("src", "dst", "duration", F.concat_ws(">", "src", "dst").alias("edge"))
    allowed = F.lit(True) if reuse_edges else ~F.array_contains("used", F.col("edge"))
    if not revisit_origin:
        allowed = allowed & (F.col("dst") != F.col("origin"))

    def walk(frontier: DataFrame, arriving: bool) -> DataFrame:
        into = F.col("at") == F.col("src")
        if arriving:
            into = into & (F.col("destination") == F.col("dst"))
        return frontier.join(steps, into).filter(allowed).select(
            "request_id", "origin", "destination", "max_legs", F.col("dst").alias("at"),
            F.concat("vertices", F.array("dst")).alias("vertices"), F.concat("used", F.array("edge")).alias("used"),
            (F.col("total_hours") + F.col("duration")).alias("total_hours"))

    found = [walk(frontier, arriving=True).withColumn("legs", F.lit(1))] if max_legs else [
        frontier.withColumn("legs", F.lit(0)).limit(0)]
    for leg in range(2, max_legs + 1):
        frontier = walk(frontier.filter(F.col("max_legs") >= leg), arriving=False)
        if not through_destination:
            frontier = frontier.filter(F.col("at") != F.col("destination"))
        found.append(walk(frontier, arriving=True).withColumn("legs", F.lit(leg)))
    return reduce(DataFrame.unionByName, found).select("request_id", "vertices", "legs", "total_hours")


def route_paths(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Paths that never reuse an edge (airports may repeat)."""
    return search_paths(edges, clean_requests(requests), reuse_edges=False, revisit_origin=True,
                        through_destination=True)


def routes_between(edges: DataFrame, requests: DataFrame, simple: bool = False) -> DataFrame:
    """Ranked routes touching origin and destination once each, as ``A -> B || B -> C``.

    ``simple=True`` also forbids repeated intermediate airports.
    """
    paths = search_paths(edges, clean_requests(requests), reuse_edges=False, revisit_origin=False,
                         through_destination=False)
    if simple:
        paths = paths.filter(F.size(F.array_distinct("vertices")) == F.size("vertices"))
    legs = F.transform(F.sequence(F.lit(1), F.size("vertices") - 1),
                       lambda i: F.concat_ws(" -> ", F.element_at("vertices", i), F.element_at("vertices", i + 1)))
    routes = paths.select("request_id", F.col("legs").alias("num_flights"),
                          F.array_join(legs, " || ").alias("route"), F.col("total_hours").alias("duration_hours"))
    order = Window.partitionBy("request_id").orderBy(F.asc_nulls_last(F.round("duration_hours", 6)), "num_flights", "route")
    return routes.select("request_id", F.row_number().over(order).alias("rank"), "num_flights", "route",
                         "duration_hours")


def routes_by_transfers(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Walks that never return to the origin, written ``A->B->C``, with their transfer count."""
    walks = search_paths(edges, clean_requests(requests), reuse_edges=True, revisit_origin=False,
                         through_destination=True)
    return walks.select("request_id", F.array_join("vertices", "->").alias("path"),
                        (F.col("legs") - 1).cast("int").alias("transfers"))


def route_neighbourhood(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct edges leaving the origin or its successors, or entering the destination or its predecessors."""
    reqs = clean_requests(requests)
    e = edges.select("src", "dst", "duration")
    from_origin = reqs.join(e, reqs["origin"] == e["src"]).select("request_id", "src", "dst", "duration")
    into_dest = reqs.join(e, reqs["destination"] == e["dst"]).select("request_id", "src", "dst", "duration")
    successors = from_origin.select("request_id", F.col("dst").alias("via")).distinct()
    predecessors = into_dest.select("request_id", F.col("src").alias("via")).distinct()
    from_succ = successors.join(e, successors["via"] == e["src"]).select("request_id", "src", "dst", "duration")
    into_pred = predecessors.join(e, predecessors["via"] == e["dst"]).select("request_id", "src", "dst", "duration")
    return from_origin.unionByName(into_dest).unionByName(from_succ).unionByName(into_pred).distinct()
