"""Bird-strike reports linked to cities, airports and airlines by English name.

The best match of a report is the lowest matching city code, then that
city's lowest ``Airport``-type site, then the lowest matching airline code.
City and airline matches are independent, so each is resolved once per name
into a dimension-sized lookup and joined by broadcast: no per-report fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags of the register, as counted per airport.
EVENT_TAGS = ("Accident", "Incident", "Report", "Crash")

EVENT_COLUMNS = ["event_day", "aircraft_model", "event_tag", "airline", "event_location", "event_description",
                 "ac_model_extracted"]

GEOCODE_COLUMNS = ["event_day", "aircraft_model", "event_tag", "airline", "airline_code", "city", "city_code",
                   "airport_code", "event_description", "ac_model_extracted", "latitude", "longitude"]


def parse_event_day(col: str = "event_date"):
    """``yyyy-MM-dd`` text as a date; any other spelling gives NULL."""
    c = F.col(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))


def location_lookup(cities: DataFrame, airports: DataFrame, names: DataFrame) -> DataFrame:
    """English city name -> lowest city code, its lowest Airport-type site and that site's position."""
    english = names.filter((F.col("entity") == "cities") & (F.col("lang") == "EN")).select(
        F.col("code").alias("city_code"), F.col("name").alias("city"))
    known = cities.select(F.col("city").alias("city_code"))
    city = (english.join(known, "city_code").groupBy("city").agg(F.min("city_code").alias("city_code")))
    sites = (airports.filter(F.col("location_type") == "Airport")
             .groupBy(F.col("city").alias("city_code"))
             .agg(F.min(F.struct(F.col("airport").alias("airport_code"), "latitude", "longitude")).alias("s"))
             .select("city_code", "s.airport_code", "s.latitude", "s.longitude"))
    return city.join(sites, "city_code", "left")


def airline_lookup(airlines: DataFrame, names: DataFrame) -> DataFrame:
    """English airline name -> lowest airline code."""
    english = names.filter((F.col("entity") == "airlines") & (F.col("lang") == "EN")).select(
        F.col("code").alias("airline_code"), F.col("name").alias("airline"))
    known = airlines.select(F.col("airline_id").alias("airline_code"))
    return english.join(known, "airline_code").groupBy("airline").agg(F.min("airline_code").alias("airline_code"))


def geocode_bird_strikes(reports: DataFrame, cities: DataFrame, airports: DataFrame, airlines: DataFrame,
                         names: DataFrame) -> DataFrame:
    """One row per distinct report (seven columns) with its best city, airport and airline match."""
    events = reports.select(parse_event_day().alias("event_day"), *EVENT_COLUMNS[1:]).distinct()
    places = location_lookup(cities, airports, names).withColumnRenamed("city", "event_location")
    carriers = airline_lookup(airlines, names)
    out = (events.join(places, "event_location", "left")
           .join(carriers, "airline", "left")
           .withColumn("city", F.when(F.col("city_code").isNotNull(), F.col("event_location"))))
    return out.select(*GEOCODE_COLUMNS)


def bird_strike_pivot(geocoded: DataFrame) -> DataFrame:
    """Accident, Incident, Report and Crash counts per matched airport; 0 where none."""
    rows = geocoded.filter(F.col("airport_code").isNotNull())
    return rows.groupBy("airport_code").agg(
        *[F.count_if(F.coalesce(F.col("event_tag") == tag, F.lit(False))).alias(tag.lower()) for tag in EVENT_TAGS])
