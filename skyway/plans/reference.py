"""Reference-data jobs: load the five dimensions, their names and the views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway.operators import refdata as rd
from skyway.operators import requests as rq
from skyway.plans.context import FlightData


def reference_data_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all reference pages into validated dimension tables; return the airports dimension.

    Writes ``norm/reference_data_load`` (the airports) and
    ``norm/dim_{countries,cities,airlines,aircraft,names,languages}``, and ``norm/reference_rejects`` (records failing key or type checks, with
    reasons).  Each table is replaced as a whole, so a rerun changes nothing.
    """
    ctx = FlightData(spark, source_dir)
    wh = ctx.warehouse
    wh.write(ctx.countries, "norm", "dim_countries")
    wh.write(ctx.cities, "norm", "dim_cities")
    wh.write(ctx.airlines, "norm", "dim_airlines")
    wh.write(ctx.aircraft, "norm", "dim_aircraft")
    wh.write(ctx.names, "norm", "dim_names")
    wh.write(rd.dim_languages(ctx.reference_parsed), "norm", "dim_languages")
    wh.write(rd.reference_rejects(ctx.reference_parsed), "norm", "reference_rejects")
    wh.write(ctx.airports, "norm", "reference_data_load")
    return wh.read("norm", "reference_data_load").select(*rd.AIRPORT_COLUMNS)


def unwrap_reference_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).reference_records


def dim_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).aircraft


def dim_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).airlines


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).countries


def dim_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).cities


def dim_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).names


def dim_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.dim_languages(FlightData(spark, source_dir).reference_parsed)


def language_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.language_coverage(FlightData(spark, source_dir).reference_parsed)


def airport_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.airport_labels(FlightData(spark, source_dir).reference_parsed)


def view_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = FlightData(spark, source_dir)
    return rd.view_countries(ctx.countries, ctx.names)


def view_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = FlightData(spark, source_dir)
    return rd.view_cities(ctx.cities, ctx.names)


def view_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).airports_view


def watched_airports_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airports view of the watched airports alone, as the reporting layer reads it."""
    ctx = FlightData(spark, source_dir)
    watched = rq.watch_list(ctx.table("watch_airports")).select(F.col("iata").alias("airport"))
    return ctx.airports_view.join(watched, "airport", "left_semi")


def view_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = FlightData(spark, source_dir)
    return rd.view_airlines(ctx.airlines, ctx.names)


def view_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = FlightData(spark, source_dir)
    return rd.view_aircraft(ctx.aircraft, ctx.names)


def cities_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of cities per country code (NULL is a group)."""
    return rd.count_by(FlightData(spark, source_dir).cities, ["country"], name="cities")


def airports_missing_french_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: airports without a French name, with their English name."""
    view = FlightData(spark, source_dir).airports_view
    return rd.select_rows(view, ["airport", "airport_name_en"], {"airport_name_fr": "is.null"})


def reference_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference records left out of the dimensions, with every reason (what a source repair must fix)."""
    return rd.reference_rejects(FlightData(spark, source_dir).reference_parsed)
