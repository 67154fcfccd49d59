"""Flight status: from fetched API pages to the validated flights fact.

A status page holds one flight object or an array of them under
``FlightInformation.Flights.Flight``.  The same record often arrives more than
once (re-fetched pages, reordered keys, other white space), so records are
identified by their JSON *value*.  Different snapshots of one flight are
different values and all stay.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyway.functions.codes import clean_code, strip_space
from skyway.functions.jsontext import json_node_array, json_value_key

FLIGHT_PATH = "$.FlightInformation.Flights.Flight"

#: Allowed status codes of the flights table, per status column.
DEPARTURE_STATUS = ("FE", "NI", "OT", "DL", "DP", "NO")
ARRIVAL_STATUS = ("FE", "OT", "DL", "LD", "NO")
OVERALL_STATUS = ("CD", "DP", "LD", "RT", "DV", "HD", "FE", "DL", "OT", "NI", "NA")

# Fields are in alphabetical order, as ``json_value_key`` needs them.
_TIME = "struct<Date: string, DateTime: string, Time: string>"
_STATUS = "struct<Code: string, Description: string>"
_ENDPOINT = (f"struct<Actual: {_TIME}, AirportCode: string, Estimated: {_TIME}, Scheduled: {_TIME}, "
             f"Status: {_STATUS}, Terminal: struct<Gate: string, Name: string>>")
FLIGHT_SCHEMA = (f"Arrival {_ENDPOINT}, Departure {_ENDPOINT}, Equipment struct<AircraftCode: string>, "
                 f"OperatingCarrier struct<AirlineID: string, FlightNumber: string>, Status {_STATUS}")

FLIGHT_COLUMNS = [
    "departure_airport_code", "departure_scheduled_datetime", "departure_estimated_datetime",
    "departure_actual_datetime", "departure_terminal_name", "departure_terminal_gate",
    "departure_status_code", "departure_status_description",
    "arrival_airport_code", "arrival_scheduled_datetime", "arrival_estimated_datetime",
    "arrival_actual_datetime", "arrival_terminal_name", "arrival_terminal_gate",
    "arrival_status_code", "arrival_status_description",
    "operating_airline_id", "operating_flight_nb", "equipment_aircraft_code",
    "overall_status_code", "overall_status_description",
]

#: Reasons a flight record is rejected, in the order the checks are listed.
REJECT_REASONS = (
    "missing_departure", "missing_arrival", "null_departure_airport", "null_arrival_airport",
    "null_airline", "bad_flight_number", "bad_departure_status", "bad_arrival_status",
    "bad_overall_status", "unknown_departure_airport", "unknown_arrival_airport", "unknown_airline",
)


def unwrap_flight_records(pages: DataFrame) -> DataFrame:
    """One raw row per flight record of every 200 page, with lineage and 0-based position."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    # The flight node is extracted in its own projection so the page body is scanned for it once.
    nodes = ok.select("page_id", "load_id", "source_file", "fetched_at",
                      F.get_json_object("body", FLIGHT_PATH).alias("node"))
    return (nodes.select("page_id", "load_id", "source_file", "fetched_at",
                         F.posexplode(json_node_array(F.col("node"))).alias("position", "record"))
            .select("page_id", F.col("position").cast("int").alias("position"), "load_id", "source_file",
                    "fetched_at", "record"))


def with_record_key(records: DataFrame) -> DataFrame:
    """Add ``record_key``: equal exactly when two records hold the same JSON value."""
    parsed = records if "f" in records.columns else parse_flights(records)
    return parsed.withColumn("record_key", json_value_key(F.col("record"), F.col("f"))).select(*records.columns, "record_key")


def document_copies(records: DataFrame) -> DataFrame:
    """Per JSON value: its first ``(page_id, position)`` and the number of copies."""
    keyed = with_record_key(records)
    return (keyed.groupBy("record_key")
            .agg(F.min(F.struct("page_id", "position")).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("record_key", F.col("first.page_id").alias("page_id"),
                    F.col("first.position").alias("position"), "copies"))


def first_copies(records: DataFrame) -> DataFrame:
    """Keep the earliest copy of each JSON value (``row_number`` gets a map-side group limit)."""
    keyed = with_record_key(records)
    order = Window.partitionBy("record_key").orderBy("page_id", "position")
    return keyed.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).drop("_rn")


def _local_time(t: Column) -> Column:
    return F.concat_ws(" ", t["Date"], t["Time"]).try_cast("timestamp_ntz")


def local_clock(zone: Column, offset_minutes: Column, mode: str = "zone") -> tuple[Column, Column]:
    """Zone and minutes that :func:`resolve_time` needs: an airport's zone id, else UTC and its offset."""
    if mode == "compat":
        return zone, offset_minutes
    return F.coalesce(zone, F.lit("UTC")), F.when(zone.isNull() & offset_minutes.isNotNull(), offset_minutes).otherwise(0)


def resolve_time(t: Column, zone: Column, offset_minutes: Column, mode: str = "zone") -> Column:
    """UTC time of one ``{DateTime} | {Date, Time} | {Date}`` node.

    ``DateTime`` is already UTC.  A local ``Date`` and ``Time`` is converted
    with ``zone`` and by subtracting ``offset_minutes``, as :func:`local_clock`
    gives them.  A lone ``Date`` gives midnight.  ``mode='compat'`` keeps the
    older rule of *adding* the airport's whole-hour offset and ignoring zones.
    """
    text = t["DateTime"]
    utc = F.when(text.endswith("Z"), F.left(text, F.length(text) - 1)).otherwise(text).try_cast("timestamp_ntz")
    local = F.when(t["Date"].isNotNull() & t["Time"].isNotNull(), _local_time(t))
    if mode == "compat":
        shifted = F.when(offset_minutes.isNotNull(),
                         F.timestamp_add("HOUR", F.round(offset_minutes / 60.0).cast("int"), local)
                         ).otherwise(local)
    else:
        shifted = F.timestamp_add("MINUTE", -offset_minutes, F.convert_timezone(zone, F.lit("UTC"), local))
    midnight = t["Date"].try_cast("date").cast("timestamp_ntz")
    return F.coalesce(utc, shifted, midnight)


def parse_flights(records: DataFrame) -> DataFrame:
    """Parse each record once into the nested flight struct ``f``."""
    return records.withColumn("f", F.from_json("record", FLIGHT_SCHEMA))


def flatten_flights(parsed: DataFrame, airports: DataFrame, airlines: DataFrame,
                    mode: str = "zone") -> DataFrame:
    """Flat flight rows plus ``reasons`` (empty when the row is valid).

    ``airports`` (``airport, time_zone_id, utc_offset_minutes``) and
    ``airlines`` (``airline_id``) are dimension-sized and must already be
    broadcast-safe; Spark broadcasts them while they are small.
    """
    dep_zone = airports.select(F.col("airport").alias("_dep_code"), F.col("time_zone_id").alias("_dep_zone"),
                               F.col("utc_offset_minutes").alias("_dep_offset"),
                               F.lit(True).alias("_dep_known"))
    arr_zone = airports.select(F.col("airport").alias("_arr_code"), F.col("time_zone_id").alias("_arr_zone"),
                               F.col("utc_offset_minutes").alias("_arr_offset"),
                               F.lit(True).alias("_arr_known"))
    known_airlines = airlines.select(F.col("airline_id").alias("_airline_code"),
                                     F.lit(True).alias("_airline_known"))
    f = F.col("f")
    dep, arr = f["Departure"], f["Arrival"]
    base = parsed.select(
        "*",
        clean_code(dep["AirportCode"]).alias("departure_airport_code"),
        clean_code(arr["AirportCode"]).alias("arrival_airport_code"),
        clean_code(f["OperatingCarrier"]["AirlineID"]).alias("operating_airline_id"),
    )
    joined = (base.join(dep_zone, base["departure_airport_code"] == dep_zone["_dep_code"], "left")
              .join(arr_zone, F.col("arrival_airport_code") == arr_zone["_arr_code"], "left")
              .join(known_airlines, F.col("operating_airline_id") == known_airlines["_airline_code"], "left"))

    # Worked out once for all times of a side, which keeps their compiled code small enough to run fast.
    clocks = {}
    for side_zone, side_offset in (("_dep_zone", "_dep_offset"), ("_arr_zone", "_arr_offset")):
        clocks[side_zone], clocks[side_offset] = local_clock(F.col(side_zone), F.col(side_offset), mode)
    joined = joined.withColumns(clocks)

    def side(prefix: str, node: Column, zone: str, offset: str) -> dict[str, Column]:
        gate = clean_code(node["Terminal"]["Gate"])
        return {
            f"{prefix}_scheduled_datetime": resolve_time(node["Scheduled"], F.col(zone), F.col(offset), mode),
            f"{prefix}_estimated_datetime": resolve_time(node["Estimated"], F.col(zone), F.col(offset), mode),
            f"{prefix}_actual_datetime": resolve_time(node["Actual"], F.col(zone), F.col(offset), mode),
            f"{prefix}_terminal_name": clean_code(node["Terminal"]["Name"]),
            f"{prefix}_terminal_gate": F.when(gate != "", gate),
            f"{prefix}_status_code": clean_code(node["Status"]["Code"]),
            f"{prefix}_status_description": node["Status"]["Description"],
        }

    cols = {}
    cols.update(side("departure", dep, "_dep_zone", "_dep_offset"))
    cols.update(side("arrival", arr, "_arr_zone", "_arr_offset"))
    flight_number = strip_space(f["OperatingCarrier"]["FlightNumber"])
    cols.update({
        "operating_flight_nb": flight_number.try_cast("int"),
        "equipment_aircraft_code": clean_code(f["Equipment"]["AircraftCode"]),
        "overall_status_code": clean_code(f["Status"]["Code"]),
        "overall_status_description": f["Status"]["Description"],
    })
    flat = joined.withColumns(cols)

    def bad_status(column: str, allowed: tuple[str, ...]) -> Column:
        return F.col(column).isNotNull() & ~F.col(column).isin(*allowed)

    def blank(column: str) -> Column:
        return F.coalesce(F.col(column) == "", F.lit(True))

    checks = {
        "missing_departure": dep.isNull(),
        "missing_arrival": arr.isNull(),
        "null_departure_airport": blank("departure_airport_code"),
        "null_arrival_airport": blank("arrival_airport_code"),
        "null_airline": blank("operating_airline_id"),
        "bad_flight_number": F.col("operating_flight_nb").isNull() & flight_number.isNotNull(),
        "bad_departure_status": bad_status("departure_status_code", DEPARTURE_STATUS),
        "bad_arrival_status": bad_status("arrival_status_code", ARRIVAL_STATUS),
        "bad_overall_status": bad_status("overall_status_code", OVERALL_STATUS),
        "unknown_departure_airport": ~blank("departure_airport_code") & F.col("_dep_known").isNull(),
        "unknown_arrival_airport": ~blank("arrival_airport_code") & F.col("_arr_known").isNull(),
        "unknown_airline": ~blank("operating_airline_id") & F.col("_airline_known").isNull(),
    }
    found = F.array_sort(F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in REJECT_REASONS])))
    # Spark doesn't compile functions of arrays, so only the few failing rows go through them.
    reasons = F.when(reduce(or_, checks.values()), found).otherwise(F.array().cast("array<string>"))
    return flat.withColumn("reasons", reasons).drop(
        "_dep_code", "_dep_zone", "_dep_offset", "_dep_known", "_arr_code", "_arr_zone", "_arr_offset",
        "_arr_known", "_airline_code", "_airline_known", "f")


def split_flights(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid flights, rejects)`` from :func:`flatten_flights` output."""
    valid = flat.filter(F.size("reasons") == 0)
    rejects = flat.filter(F.size("reasons") > 0).select("page_id", "position", "reasons", F.col("record").alias("raw"))
    return valid, rejects


def completed_flights(flights: DataFrame) -> DataFrame:
    """Flights with scheduled and actual times at both ends.

    A plain filter would be moved to before the times are resolved, and so resolve them twice.
    """
    times = ["departure_scheduled_datetime", "departure_actual_datetime", "arrival_scheduled_datetime", "arrival_actual_datetime"]
    known = F.when(reduce(and_, [F.col(t).isNotNull() for t in times]), F.array(F.struct(*times)))
    others = [c for c in flights.columns if c not in times]
    return flights.select(*others, F.inline(known)).select(*flights.columns)


def _minutes_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end) / F.lit(60.0)


def _decimal_hour(ts: Column) -> Column:
    return F.hour(ts) + F.minute(ts) / F.lit(60.0)


def with_delays(flights: DataFrame, threshold: float = 15) -> DataFrame:
    """Delays in minutes, on-time flags, decimal hour and weekday (Monday = 0) of both actual times.

    The arrival delay is net of any positive departure delay; a side is on
    time when its delay is strictly below ``threshold``.
    """
    dep_delay = _minutes_between(F.col("departure_scheduled_datetime"), F.col("departure_actual_datetime"))
    arr_total = _minutes_between(F.col("arrival_scheduled_datetime"), F.col("arrival_actual_datetime"))
    out = flights.withColumn("departure_delay", dep_delay)
    out = out.withColumn("arrival_delay", arr_total - F.greatest(F.col("departure_delay"), F.lit(0.0)))
    return out.withColumns({
        "departure_on_time": F.col("departure_delay") < F.lit(threshold),
        "arrival_on_time": F.col("arrival_delay") < F.lit(threshold),
        "departure_hour": _decimal_hour(F.col("departure_actual_datetime")),
        "arrival_hour": _decimal_hour(F.col("arrival_actual_datetime")),
        "departure_weekday": F.weekday(F.col("departure_actual_datetime")),
        "arrival_weekday": F.weekday(F.col("arrival_actual_datetime")),
    })


DELAY_COLUMNS = [
    "departure_airport_code", "arrival_airport_code", "operating_airline_id", "operating_flight_nb",
    "equipment_aircraft_code", "departure_scheduled_datetime", "departure_delay", "arrival_delay",
    "departure_on_time", "arrival_on_time", "departure_hour", "arrival_hour", "departure_weekday",
    "arrival_weekday",
]


def stack_movements(delays: DataFrame) -> DataFrame:
    """Departure and arrival sides stacked as movements, in one scan (``inline`` of two structs).

    Columns: ``airport_code, direction, terminal_name, gate, scheduled, actual, delay, on_time``.
    """
    def side(prefix: str, direction: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_airport_code").alias("airport_code"),
            F.lit(direction).alias("direction"),
            F.col(f"{prefix}_terminal_name").alias("terminal_name"),
            F.col(f"{prefix}_terminal_gate").alias("gate"),
            F.col(f"{prefix}_scheduled_datetime").alias("scheduled"),
            F.col(f"{prefix}_actual_datetime").alias("actual"),
            F.col(f"{prefix}_delay").alias("delay"),
            F.col(f"{prefix}_on_time").alias("on_time"),
        )
    return delays.select(F.inline(F.array(side("departure", "departure"), side("arrival", "arrival"))))
