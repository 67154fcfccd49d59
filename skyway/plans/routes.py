"""Route graph and route search jobs over the scheduled routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyway.operators import routes as rt
from skyway.plans.context import FlightData
from skyway.plans.schedules import scheduled_routes


def route_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edges of the route graph, written to ``business/route_edges``; the vertices go to ``business/route_vertices``."""
    warehouse = FlightData(spark, source_dir).warehouse
    edges = warehouse.publish(rt.build_route_graph(scheduled_routes(spark, source_dir))[1], "business", "route_edges")
    warehouse.write(rt.route_vertices(edges), "business", "route_vertices")
    return edges


def route_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    requests = FlightData(spark, source_dir).table("trip_requests")
    return rt.route_paths(route_graph(spark, source_dir), requests)


def routes_between(spark: SparkSession, source_dir: str) -> DataFrame:
    requests = FlightData(spark, source_dir).table("trip_requests")
    return rt.routes_between(route_graph(spark, source_dir), requests)


def routes_by_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    requests = FlightData(spark, source_dir).table("trip_requests")
    return rt.routes_by_transfers(route_graph(spark, source_dir), requests)


def route_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    requests = FlightData(spark, source_dir).table("trip_requests")
    return rt.route_neighbourhood(route_graph(spark, source_dir), requests)


def route_graph_merge(spark: SparkSession, source_dir: str, vertices: DataFrame, edges: DataFrame,
                      changed_routes: DataFrame) -> DataFrame:
    """Merge changed routes into a graph; writes the merged vertices and edges as new tables."""
    wh = FlightData(spark, source_dir).warehouse
    merged_vertices, merged_edges = rt.merge_route_graph(vertices, edges, changed_routes)
    wh.write(merged_vertices, "business", "route_vertices_merged")
    wh.write(merged_edges, "business", "route_edges_merged")
    return wh.read("business", "route_edges_merged").select("src", "dst", "duration", "route")
