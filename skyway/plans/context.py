"""Lazy frames of one source folder, shared by the jobs of one run.

Nothing is computed when a property is first read: each property is a
DataFrame plan built from the ones it depends on, so a job only pays for the
part of the chain it uses, and Catalyst sees the whole chain at once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway.functions.jsontext import original_text
from skyway.operators import airports as ap
from skyway.operators import flights as fl
from skyway.operators import incidents as inc
from skyway.operators import refdata as rd
from skyway.sources.tables import read_table
from skyway.warehouse import Warehouse


class FlightData:
    """Derived frames over the raw tables of ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, threshold: float = 15, mode: str = "zone"):
        self.spark = spark
        self.source_dir = source_dir
        self.threshold = threshold
        self.mode = mode

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.for_source(self.spark, self.source_dir)

    # reference data ---------------------------------------------------------
    @cached_property
    def reference_records(self) -> DataFrame:
        return rd.unwrap_reference_records(self.table("refdata_pages"))

    @cached_property
    def reference_parsed(self) -> DataFrame:
        return rd.parse_reference_records(self.reference_records)

    @cached_property
    def countries(self) -> DataFrame:
        return rd.dim_countries(self.reference_parsed)

    @cached_property
    def cities(self) -> DataFrame:
        return rd.dim_cities(self.reference_parsed)

    @cached_property
    def airports(self) -> DataFrame:
        return rd.dim_airports(self.reference_parsed)

    @cached_property
    def airlines(self) -> DataFrame:
        return rd.dim_airlines(self.reference_parsed)

    @cached_property
    def aircraft(self) -> DataFrame:
        return rd.dim_aircraft(self.reference_parsed)

    @cached_property
    def names(self) -> DataFrame:
        return rd.dim_names(self.reference_parsed)

    @cached_property
    def airports_view(self) -> DataFrame:
        return rd.view_airports(self.airports, self.names)

    @cached_property
    def airport_lookup(self) -> DataFrame:
        """Airport zones and offsets."""
        return self.airports.select("airport", "time_zone_id", "utc_offset_minutes")

    @cached_property
    def airline_lookup(self) -> DataFrame:
        return self.airlines.select("airline_id")

    # flight status ------------------------------------------------------------
    @cached_property
    def flight_records(self) -> DataFrame:
        return fl.unwrap_flight_records(self.table("status_pages"))

    @cached_property
    def flat_flights(self) -> DataFrame:
        """One flattened, checked row per distinct JSON value (its earliest copy)."""
        unique = fl.first_copies(fl.parse_flights(self.flight_records))
        return fl.flatten_flights(unique, self.airport_lookup, self.airline_lookup, self.mode)

    @cached_property
    def sightings(self) -> DataFrame:
        """Every valid flight record of every page, copies too, with ``fetched_at``, ``page_id`` and ``position``."""
        checked = fl.flatten_flights(fl.parse_flights(self.flight_records), self.airport_lookup, self.airline_lookup, self.mode)
        return checked.filter(F.size("reasons") == 0).select("fetched_at", "page_id", "position", *fl.FLIGHT_COLUMNS)

    @cached_property
    def flights_keyed(self) -> DataFrame:
        """Valid flights with their ``record_key`` (a stable id of the JSON value)."""
        return self.flat_flights.filter(F.size("reasons") == 0).select("record_key", *fl.FLIGHT_COLUMNS)

    @cached_property
    def flights(self) -> DataFrame:
        return self.flights_keyed.select(*fl.FLIGHT_COLUMNS)

    @cached_property
    def flight_rejects(self) -> DataFrame:
        """Failing records with every reason and their text as it came in."""
        rejects = self.flat_flights.filter(F.size("reasons") > 0).select("page_id", "position", "reasons", "record")
        raw = F.coalesce(original_text(F.col("body"), fl.FLIGHT_PATH, F.col("position")), "record")
        return (rejects.join(self.table("status_pages").select("page_id", "body"), "page_id")
                .select("page_id", "position", "reasons", raw.alias("raw")).dropDuplicates(["page_id", "position"]))

    @cached_property
    def delays(self) -> DataFrame:
        """Completed flights with delays, flags, hours and weekdays; keeps ``record_key``."""
        return fl.with_delays(fl.completed_flights(self.flights_keyed), self.threshold)

    @cached_property
    def stored_delays(self) -> DataFrame:
        """The delays, written once for jobs that start several steps from them; so the pages are parsed once."""
        self.delays = self.warehouse.publish(self.delays, "norm", "flight_delays")
        return self.delays

    @cached_property
    def movements(self) -> DataFrame:
        return fl.stack_movements(self.delays)

    @cached_property
    def departures(self) -> DataFrame:
        """The departure side of each completed flight."""
        return ap.one_side(self.delays)

    # bird strikes ---------------------------------------------------------------
    @cached_property
    def bird_strikes(self) -> DataFrame:
        return inc.geocode_bird_strikes(self.table("bird_strike_reports"), self.cities, self.airports,
                                        self.airlines, self.names)

    @cached_property
    def bird_pivot(self) -> DataFrame:
        return inc.bird_strike_pivot(self.bird_strikes)

    # airport profile and features ------------------------------------------------
    @cached_property
    def airport_statistics(self) -> DataFrame:
        return ap.airport_statistics(fl.stack_movements(self.stored_delays), self.bird_pivot, self.airports_view)

    @cached_property
    def airport_rates(self) -> DataFrame:
        """Rates from the airport profile, which is written first since its own averages fill its gaps."""
        self.warehouse.write(self.airport_statistics, "business", "airport_statistics")
        return ap.airport_rates(self.warehouse.read("business", "airport_statistics"))

    @cached_property
    def features_keyed(self) -> DataFrame:
        """Departure-side feature rows with ``row_key`` (the flight's record key)."""
        keyed = self.stored_delays.withColumnRenamed("record_key", "row_key")
        return ap.flight_features(keyed, self.airport_rates, self.airports_view, keep=["row_key"])

    @cached_property
    def features(self) -> DataFrame:
        return self.features_keyed.select(*ap.FEATURE_COLUMNS)

    @cached_property
    def stored_features(self) -> DataFrame:
        """The keyed feature table, written once to ``business/model_features`` and read back.

        Model fitting passes over its input many times (indexers, imputers,
        one pass per tree level, one fit per fold and grid point).  Reading a
        written table cuts the lineage, so the JSON parsing, deduplication and
        airport profile behind the features run once per job, not per pass.
        """
        self.warehouse.write(self.features_keyed, "business", "model_features")
        return self.warehouse.read("business", "model_features")
