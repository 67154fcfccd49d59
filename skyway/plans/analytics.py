"""Airport profile, bird strikes, feature table and delay statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway.operators import airports as ap
from skyway.operators import incidents as inc
from skyway.operators import stats as st
from skyway.plans.context import FlightData


def facility_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.facility_counts(FlightData(spark, source_dir).movements)


def facility_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.facility_lists(FlightData(spark, source_dir).movements)


def airport_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.airport_traffic(FlightData(spark, source_dir).movements)


def delay_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.delay_statistics(FlightData(spark, source_dir).movements)


def bird_strike_geocode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geocoded bird strikes, written as the business table ``business/bird_strike_geocode``."""
    ctx = FlightData(spark, source_dir)
    ctx.warehouse.write(ctx.bird_strikes, "business", "bird_strike_geocode")
    return ctx.warehouse.read("business", "bird_strike_geocode").select(*inc.GEOCODE_COLUMNS)


def bird_strike_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).bird_pivot


def airport_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).airport_statistics


def airport_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightData(spark, source_dir).airport_rates


def flight_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model feature table, written to ``business/flight_features``."""
    ctx = FlightData(spark, source_dir)
    ctx.warehouse.write(ctx.features_keyed, "business", "flight_features")
    return ctx.warehouse.read("business", "flight_features").select(*ap.FEATURE_COLUMNS)


def top_delayed_airports(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return ap.top_airports(FlightData(spark, source_dir).airport_statistics, "departure_delayed_flights", k)


def top_delayed_share_airports(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` airports with the highest share of delayed departures."""
    rates = FlightData(spark, source_dir).airport_rates.filter(F.col("direction") == "departure")
    return ap.top_airports(rates, "delayed_share", k)


def top_bird_accident_airports(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` airports with the most geocoded bird-strike accidents."""
    return ap.top_airports(FlightData(spark, source_dir).airport_statistics, "accident", k)


def first_flights_per_airport(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    return ap.first_flights_per_airport(FlightData(spark, source_dir).delays, n)


def punctuality_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.punctuality_by(FlightData(spark, source_dir).departures, F.floor("actual_hour").cast("int"))


def punctuality_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.punctuality_by(FlightData(spark, source_dir).departures, "day")


def punctuality_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.punctuality_by(FlightData(spark, source_dir).departures, "operating_airline_id")


def punctuality_by_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.punctuality_by(FlightData(spark, source_dir).departures, "equipment_aircraft_code")


def half_hour_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """48 half-hour slots of actual departure, written to ``business/half_hour_punctuality``."""
    ctx = FlightData(spark, source_dir)
    ctx.warehouse.write(st.half_hour_punctuality(ctx.departures), "business", "half_hour_punctuality")
    return ctx.warehouse.read("business", "half_hour_punctuality")


def describe_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.describe_delays(FlightData(spark, source_dir).departures)


def delay_histogram(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    return st.histogram(FlightData(spark, source_dir).departures, "delay_minutes", bins, "is_on_time")


def delay_density(spark: SparkSession, source_dir: str, points: int = 200) -> DataFrame:
    return st.density_curve(FlightData(spark, source_dir).departures, "delay_minutes", points)


def delay_box_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.box_statistics(FlightData(spark, source_dir).departures, "delay_minutes", "is_on_time")


def delay_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    variables = {
        "delay_minutes": F.col("delay_minutes"),
        "actual_hour": F.col("actual_hour"),
        "day": F.col("day"),
        "is_on_time": F.col("is_on_time").cast("int"),
    }
    return st.correlation_matrix(FlightData(spark, source_dir).departures, variables)


def delay_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    out = st.with_delay_classes(FlightData(spark, source_dir).departures)
    return out.select("airport_code", "delay_minutes", "delay_class", "hour_label", "weekday_name")


def trim_delay_outliers(spark: SparkSession, source_dir: str, max_minutes: float = 200) -> DataFrame:
    return st.trim_delay_outliers(FlightData(spark, source_dir).features, max_minutes)
