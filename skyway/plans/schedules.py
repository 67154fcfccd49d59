"""Schedule jobs: normalize, quarantine, time dimension and route means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway.operators import connections as co
from skyway.operators import forecast as fc
from skyway.operators import schedules as sc
from skyway.operators.ml import train_test_split
from skyway.plans.context import FlightData
from skyway.sources.tables import written
from skyway.warehouse import Warehouse

STAGING_COLUMNS = list(sc.LOADER_COLUMNS) + list(sc.BUSINESS_COLUMNS)


def load_schedules(staging: DataFrame, airports: DataFrame, airlines: DataFrame,
                   existing: DataFrame | None = None, compat: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(new schedule rows, rejects, accepted rows)`` for one batch of staged rows.

    Rejects keep the staged columns unchanged plus ``reasons``.  New rows are
    the first accepted row of every key absent from ``existing``.
    """
    checked = sc.check_schedules(sc.normalize_schedules(staging, compat),
                                 airports.select("airport"),
                                 airlines.select("airline_id"))
    accepted = checked.filter(F.size("reasons") == 0)
    rejects = checked.filter(F.size("reasons") > 0).select(*staging.columns, "reasons")
    first = sc.first_per_key(accepted)
    if existing is not None:
        first = first.join(existing.select(*sc.KEY_COLUMNS), sc.KEY_COLUMNS, "left_anti")
    return first.select(*sc.SCHEDULE_COLUMNS), rejects, accepted


def schedule_load(spark: SparkSession, source_dir: str, compat: bool = False) -> DataFrame:
    """Normalize the staged schedules into ``norm/schedule_load``.

    Also writes ``norm/schedule_time_dimension`` (times of accepted rows only) and
    ``norm/schedule_rejects`` (staged rows unchanged, with reasons).  Each
    table is replaced, so a rerun gives the same tables.
    """
    ctx = FlightData(spark, source_dir)
    staging = ctx.table("schedule_staging")
    schedules, rejects, accepted = load_schedules(staging, ctx.airports, ctx.airlines, compat=compat)
    wh = ctx.warehouse
    wh.write(sc.schedule_time_dimension(accepted), "norm", "schedule_time_dimension")
    wh.write(rejects, "norm", "schedule_rejects")
    wh.write(schedules, "norm", "schedule_load")
    return wh.read("norm", "schedule_load").select(*sc.SCHEDULE_COLUMNS)


def load_schedule_pages(warehouse: Warehouse, pages: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the schedules of fetched API pages (``page_id, load_id, body``) to the warehouse and return all of them.

    The flattened records are appended to ``raw/schedule_records``, schedules
    with new keys to ``norm/schedule_load`` and rejected records, with reasons,
    to ``norm/schedule_rejects``.  Pages without records give no row.  Loading a
    page again appends its raw records again but no schedule.
    """
    folder = warehouse.write(sc.flatten_schedules(pages), "raw", "schedule_records", append=True)
    staging = warehouse.spark.read.parquet(folder)
    known = warehouse.read("norm", "schedule_load") if warehouse.versions("norm", "schedule_load") else None
    schedules, rejects, _ = load_schedules(staging, airports, airlines, existing=known)
    warehouse.write(rejects, "norm", "schedule_rejects", append=True)
    warehouse.write(schedules, "norm", "schedule_load", append=True)
    return warehouse.read("norm", "schedule_load").select(*sc.SCHEDULE_COLUMNS)


def schedule_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged schedule rows the load quarantines, unchanged, with every reason (the replay's input)."""
    ctx = FlightData(spark, source_dir)
    return load_schedules(ctx.table("schedule_staging"), ctx.airports, ctx.airlines)[1]


def schedules_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The schedule_load result as a lazy plan (nothing written)."""
    ctx = FlightData(spark, source_dir)
    return load_schedules(ctx.table("schedule_staging"), ctx.airports, ctx.airlines)[0]


def earliest_connections(spark: SparkSession, source_dir: str, change_minutes: int = 60) -> DataFrame:
    """The earliest arrival for every requested trip and day of departure."""
    requests = FlightData(spark, source_dir).table("trip_requests")
    return co.earliest_connections(schedules_frame(spark, source_dir), requests, change_minutes)


def schedule_delay_forecast(spark: SparkSession, source_dir: str, longest: float = 200) -> DataFrame:
    """The expected departure delay of every scheduled flight, learnt from past delays of up to ``longest`` minutes.

    A fifth of the past flights, the same in every run, is kept from learning.
    These are written to ``business/delay_forecast_check`` with actual and
    predicted delay.
    """
    ctx = FlightData(spark, source_dir)
    past = fc.with_local_time(ctx.delays.where(F.col("departure_delay") <= longest), ctx.airport_lookup)
    past = fc.with_factors(past, F.col("departs")).withColumnRenamed("operating_airline_id", "airline_code")
    past = written(train_test_split(past, "record_key").select(
        "departure_airport_code", "arrival_airport_code", "airline_code", "departs", "hour", "weekday", "departure_delay", "is_test"))
    mean, effects = fc.learn_delays(past.where("not is_test"), "departure_delay")
    effects = [written(levels) for levels in effects]
    held = fc.forecast(past.where("is_test"), mean, effects).withColumnRenamed("forecast", "predicted_delay")
    ctx.warehouse.write(held.drop("is_test"), "business", "delay_forecast_check")
    planned = schedules_frame(spark, source_dir)
    planned = fc.with_factors(planned, F.to_timestamp_ntz("departure_date_idx", F.lit("yyyyMMddHHmmss")))
    return fc.forecast(planned, mean, effects).select(*sc.KEY_COLUMNS, F.col("forecast").alias("predicted_delay"))


def schedule_time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = FlightData(spark, source_dir)
    accepted = load_schedules(ctx.table("schedule_staging"), ctx.airports, ctx.airlines)[2]
    return sc.schedule_time_dimension(accepted)


def scheduled_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.scheduled_routes(schedules_frame(spark, source_dir))


def dedup_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.dedup_schedules(FlightData(spark, source_dir).table("schedule_staging"))


def replay_quarantine(quarantine: DataFrame, airports: DataFrame, airlines: DataFrame,
                      schedules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Re-check quarantined rows against repaired dimensions.

    Returns ``(rows to append to schedules, rows still rejected with fresh reasons)``;
    rows that pass follow the load rules (first row per key, existing keys ignored).
    """
    staged = quarantine.drop("reasons")
    new_rows, still, _ = load_schedules(staged, airports, airlines, existing=schedules)
    return new_rows, still


def quarantine_replay_job(spark: SparkSession, source_dir: str, quarantine: DataFrame, airports: DataFrame,
                          airlines: DataFrame, schedules: DataFrame) -> DataFrame:
    """Replay a quarantine: append newly valid rows to ``norm/schedule_load``, keep the rest in ``norm/schedule_rejects``.

    Both are written as new versions, so nothing overwrites what it reads.  Returns the rows still rejected.
    """
    wh = FlightData(spark, source_dir).warehouse
    new_rows, still = replay_quarantine(quarantine, airports, airlines, schedules)
    wh.write(schedules.select(*new_rows.columns).unionByName(new_rows), "norm", "schedule_load")
    wh.write(still, "norm", "schedule_rejects")
    return wh.read("norm", "schedule_rejects").select("row_id", "reasons")
