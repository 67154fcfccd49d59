"""The nightly load: every warehouse table from the raw tables, in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway.operators import refdata as rd
from skyway.operators import schedules as sc
from skyway.operators import stats as st
from skyway.plans.context import FlightData
from skyway.plans.flight_status import by_departure_date
from skyway.plans.schedules import load_schedules

LAYERS = {"raw": "raw", "norm": "normalized", "business": "business"}


def warehouse_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace all fifteen warehouse tables, each built from the ones written before it.

    Raw records come first, then the dimensions, the flights and schedules facts
    and last the reporting tables.  Rejected records go to
    ``norm/reference_rejects``, ``norm/flight_rejects`` and
    ``norm/schedule_rejects``, with reasons.  Every table is replaced as a whole
    when it is complete, so a rerun never doubles rows and leaves none of an
    older state.

    Returns ``table_name``, ``layer`` and ``row_count``, as read back.
    """
    ctx = FlightData(spark, source_dir)
    tables: dict[str, tuple[str, DataFrame]] = {}

    def build(layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        tables[name] = layer, ctx.warehouse.publish(df, layer, name, partition_by)
        return tables[name][1]

    ctx.reference_records = build("raw", "unwrap_reference_records", ctx.reference_records)
    ctx.flight_records = build("raw", "unwrap_flight_records", ctx.flight_records, ["load_id"])

    ctx.warehouse.write(rd.reference_rejects(ctx.reference_parsed), "norm", "reference_rejects")
    ctx.countries = build("norm", "dim_countries", ctx.countries)
    ctx.cities = build("norm", "dim_cities", ctx.cities)
    ctx.airports = build("norm", "reference_data_load", ctx.airports)
    ctx.airlines = build("norm", "dim_airlines", ctx.airlines)
    ctx.aircraft = build("norm", "dim_aircraft", ctx.aircraft)
    ctx.names = build("norm", "dim_names", ctx.names)
    build("norm", "dim_languages", rd.dim_languages(ctx.reference_parsed))

    ctx.flat_flights = ctx.warehouse.publish(ctx.flat_flights, "norm", "checked_flights")
    ctx.warehouse.write(ctx.flight_rejects, "norm", "flight_rejects")
    build("norm", "flight_status_load", by_departure_date(ctx.flights), ["departure_date"])

    schedules, rejects, accepted = load_schedules(ctx.table("schedule_staging"), ctx.airports, ctx.airlines)
    ctx.warehouse.write(rejects, "norm", "schedule_rejects")
    schedules = build("norm", "schedule_load", schedules)
    build("norm", "schedule_time_dimension", sc.schedule_time_dimension(accepted))

    build("business", "scheduled_routes", sc.scheduled_routes(schedules))
    build("business", "bird_strike_geocode", ctx.bird_strikes)
    build("business", "half_hour_punctuality", st.half_hour_punctuality(ctx.departures))

    counts = [table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), F.lit(LAYERS[layer]).alias("layer"), "row_count")
              for name, (layer, table) in tables.items()]
    return reduce(DataFrame.unionByName, counts)
