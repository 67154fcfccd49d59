"""Future flight schedules: staged loader rows to the schedules fact.

Staged rows are flattened API records whose column names join nesting levels
with ``__``.  A row is loaded, ignored because its key already exists, or
quarantined because a key part is missing or a foreign key is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyway.functions.codes import clean_code
from skyway.functions.durations import duration_hours, duration_hours_compat
from skyway.functions.jsontext import unwrap_json_node
from skyway.functions.weekdays import WEEKDAYS, weekday_flags

LOADER_COLUMNS = ("row_id", "load_id")

#: The sixteen business columns of a staged schedule row.
BUSINESS_COLUMNS = (
    "total_journey__duration",
    "flight__departure__airport_code",
    "flight__departure__scheduled_time_local__date_time",
    "flight__departure__terminal__name",
    "flight__arrival__airport_code",
    "flight__arrival__scheduled_time_local__date_time",
    "flight__arrival__terminal__name",
    "flight__marketing_carrier__airline_id",
    "flight__marketing_carrier__flight_number",
    "flight__operating_carrier__airline_id",
    "flight__equipment__aircraft_code",
    "flight__equipment__on_board_equipment__inflight_entertainment",
    "flight__details__stops__stop_quantity",
    "flight__details__days_of_operation",
    "flight__details__date_period__effective",
    "flight__details__date_period__expiration",
)

KEY_COLUMNS = ["departure_date_idx", "departure_airport_code", "arrival_date_idx", "arrival_airport_code",
               "airline_code"]
SCHEDULE_COLUMNS = KEY_COLUMNS + ["flight_duration_hours", *WEEKDAYS]

#: Reasons a staged schedule row is quarantined, in the order they are checked.
SCHEDULE_REASONS = ("null_time", "null_airport", "null_airline", "unknown_departure_airport",
                    "unknown_arrival_airport", "unknown_airline")

_TYPES = {
    "flight__departure__scheduled_time_local__date_time": "timestamp_ntz",
    "flight__arrival__scheduled_time_local__date_time": "timestamp_ntz",
    "flight__equipment__on_board_equipment__inflight_entertainment": "boolean",
    "flight__details__stops__stop_quantity": "bigint",
}


def flatten_schedules(pages: DataFrame, load_id: Column | str = "load_id") -> DataFrame:
    """Schedule API pages (``page_id, body``) to staged rows with the flat ``a__b__c`` columns.

    Records sit under ``ScheduleResource.Schedule`` (one object or an array).
    Each PascalCase source key becomes snake case; ``row_id`` is made of page_id
    and position, so reloading a page gives the same ids, in the pages' order.
    """
    fields = {c: c.split("__") for c in BUSINESS_COLUMNS}
    schema_parts: dict = {}
    for parts in fields.values():
        node = schema_parts
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = None

    def pascal(snake: str) -> str:
        return "".join("ID" if w == "id" else w.capitalize() for w in snake.split("_"))  # AirlineID

    def ddl(node: dict) -> str:
        items = []
        for k, v in node.items():
            items.append(f"`{pascal(k)}`: " + ("string" if v is None else f"struct<{ddl(v)}>"))
        return ", ".join(items)

    records = pages.select("page_id", F.col(load_id).alias("load_id") if isinstance(load_id, str) else load_id.alias("load_id"),
                           F.posexplode(unwrap_json_node(F.col("body"), "$.ScheduleResource.Schedule"))
                           .alias("position", "record"))
    parsed = records.withColumn("s", F.from_json("record", f"struct<{ddl(schema_parts)}>"))
    cols = [F.format_string("%019d-%06d", F.col("page_id").cast("long"), "position").alias("row_id"),
            F.col("load_id")]
    for name, parts in fields.items():
        c = F.col("s")
        for p in parts:
            c = c[pascal(p)]
        if name in _TYPES:
            c = F.regexp_replace(c, "Z$", "").try_cast(_TYPES[name]) if _TYPES[name] == "timestamp_ntz" \
                else c.try_cast(_TYPES[name])
        cols.append(c.alias(name))
    return parsed.select(*cols)


def dedup_schedules(staging: DataFrame) -> DataFrame:
    """One row per distinct business content (NULLs equal), with its lowest ``row_id`` and count."""
    return (staging.groupBy(*BUSINESS_COLUMNS)
            .agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("rows"))
            .select("row_id", "rows"))


def time_key(time: Column) -> Column:
    """14-digit key of a local time, taken from its text so that the session's time zone has no say."""
    return F.regexp_replace(F.substring(time.cast("string"), 1, 19), "[^0-9]", "")


def normalize_schedules(staging: DataFrame, compat: bool = False) -> DataFrame:
    """Staged rows with the normalized schedule columns added (``dep_time``, ``arr_time`` too)."""
    dep_time = F.col("flight__departure__scheduled_time_local__date_time")
    arr_time = F.col("flight__arrival__scheduled_time_local__date_time")
    airline = clean_code(F.coalesce(F.col("flight__operating_carrier__airline_id"),
                                    F.col("flight__marketing_carrier__airline_id")))
    duration = (duration_hours_compat if compat else duration_hours)(F.col("total_journey__duration"))
    cols = {
        "dep_time": dep_time,
        "arr_time": arr_time,
        "departure_date_idx": time_key(dep_time),
        "arrival_date_idx": time_key(arr_time),
        "departure_airport_code": clean_code("flight__departure__airport_code"),
        "arrival_airport_code": clean_code("flight__arrival__airport_code"),
        "airline_code": airline,
        "flight_duration_hours": duration,
    }
    cols.update(weekday_flags("flight__details__days_of_operation"))
    return staging.withColumns(cols)


def check_schedules(normalized: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted, each once) from NULL checks and airport/airline lookups.

    Spark broadcasts the lookups while they are small; the aircraft code is not checked.
    """
    dep = airports.select(F.col("airport").alias("_dep"), F.lit(True).alias("_dep_ok"))
    arr = airports.select(F.col("airport").alias("_arr"), F.lit(True).alias("_arr_ok"))
    carriers = airlines.select(F.col("airline_id").alias("_al"), F.lit(True).alias("_al_ok"))
    joined = (normalized.join(dep, F.col("departure_airport_code") == F.col("_dep"), "left")
              .join(arr, F.col("arrival_airport_code") == F.col("_arr"), "left")
              .join(carriers, F.col("airline_code") == F.col("_al"), "left"))
    dep_code, arr_code, al = F.col("departure_airport_code"), F.col("arrival_airport_code"), F.col("airline_code")
    checks = {
        "null_time": F.col("dep_time").isNull() | F.col("arr_time").isNull(),
        "null_airport": dep_code.isNull() | arr_code.isNull(),
        "null_airline": al.isNull(),
        "unknown_departure_airport": dep_code.isNotNull() & F.col("_dep_ok").isNull(),
        "unknown_arrival_airport": arr_code.isNotNull() & F.col("_arr_ok").isNull(),
        "unknown_airline": al.isNotNull() & F.col("_al_ok").isNull(),
    }
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in SCHEDULE_REASONS])))
    return joined.withColumn("reasons", reasons).drop("_dep", "_dep_ok", "_arr", "_arr_ok", "_al", "_al_ok")


def first_per_key(accepted: DataFrame) -> DataFrame:
    """The first accepted row of each schedule key in ``row_id`` order."""
    order = Window.partitionBy(*KEY_COLUMNS).orderBy("row_id")
    return accepted.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).drop("_rn")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target``; for a repeated new key the first row wins.

    Returns only the rows to append, so the caller can write them to a new
    partition instead of rewriting the table it reads.
    """
    if order:
        w = Window.partitionBy(*keys).orderBy(*order)
        batch = batch.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    else:
        batch = batch.dropDuplicates(keys)
    return batch.join(target.select(*keys), keys, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """New keys inserted, matching keys overwritten by ``batch``, nothing deleted."""
    return target.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def schedule_time_dimension(accepted: DataFrame) -> DataFrame:
    """Distinct departure and arrival local times with their 14-digit key."""
    times = accepted.select(F.explode(F.array("dep_time", "arr_time")).alias("scheduled_time")).distinct()
    return times.select(time_key(F.col("scheduled_time")).alias("date_idx"), "scheduled_time")


def route_mean(total: Column, count: Column) -> Column:
    """Mean hours from an exact sum and count; NULL without any duration."""
    return F.try_divide(total.cast("double"), count)


def scheduled_routes(schedules: DataFrame) -> DataFrame:
    """Mean of the rounded durations per directed airport pair: their exact sum over their number."""
    return (schedules.groupBy("departure_airport_code", "arrival_airport_code")
            .agg(route_mean(F.sum("flight_duration_hours"), F.count("flight_duration_hours"))
                 .alias("avg_flight_duration_hours")))
