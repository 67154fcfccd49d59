"""Airport profiles built from flight movements.

Every aggregation here groups movements by airport.  A hub airport carries a
large share of all movements, so only aggregates with a map-side partial step
are used (counts, min/max, exact percentiles over whole-minute delays, which
keep one counter per distinct value); per-airport results are dimension-sized
and joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyway.operators.common import one_row_join


def _named(col: str) -> Column:
    return F.when(F.col(col).isNotNull() & (F.col(col) != ""), F.col(col))


def facility_counts(movements: DataFrame) -> DataFrame:
    """Distinct terminals and gates per airport over both directions; none seen is NULL."""
    terminals = F.nullif(F.count_distinct(_named("terminal_name")), F.lit(0))
    gates = F.nullif(F.count_distinct(_named("gate")), F.lit(0))
    return (movements.groupBy("airport_code").agg(terminals.alias("terminals"), gates.alias("gates"))
            .withColumn("gates_per_terminal", F.try_divide(F.col("gates").cast("double"), F.col("terminals"))))


def facility_lists(movements: DataFrame) -> DataFrame:
    """Sorted distinct terminal and gate names per airport (empty arrays when none)."""
    return movements.groupBy("airport_code").agg(
        F.sort_array(F.collect_set(_named("terminal_name"))).alias("terminal_names"),
        F.sort_array(F.collect_set(_named("gate"))).alias("gate_names"))


def airport_traffic(movements: DataFrame) -> DataFrame:
    """Flights, delayed flights and first/last actual time per airport and direction."""
    return movements.groupBy("airport_code", "direction").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(~F.col("on_time")).alias("delayed_flights"),
        F.min("actual").alias("first_actual"),
        F.max("actual").alias("last_actual"))


def delay_statistics(movements: DataFrame) -> DataFrame:
    """Min, exact quartiles (linear interpolation), mean, max and sample deviation of delays."""
    d = F.col("delay")
    return movements.groupBy("airport_code", "direction").agg(
        F.min(d).alias("delay_min"),
        F.percentile(d, 0.25).alias("delay_q1"),
        F.avg(d).alias("delay_mean"),
        F.percentile(d, 0.75).alias("delay_q3"),
        F.max(d).alias("delay_max"),
        F.stddev_samp(d).alias("delay_std"))


def airport_statistics(movements: DataFrame, bird_pivot: DataFrame, airports_view: DataFrame) -> DataFrame:
    """One wide row per airport with movements.

    The movements are read three times, so they should be stored.  Distinct names and delays are found before they are
    counted: exact quartiles and distinct counts in one grouping would sort several copies of every movement.
    """
    dep = F.col("direction") == "departure"
    arr = F.col("direction") == "arrival"

    def on(cond: Column, col: str) -> Column:
        return F.when(cond, F.col(col))

    profile = movements.groupBy("airport_code").agg(
        F.count_if(dep).alias("departure_flights"),
        F.count_if(dep & ~F.col("on_time")).alias("departure_delayed_flights"),
        F.min(on(dep, "actual")).alias("departure_first_actual"),
        F.max(on(dep, "actual")).alias("departure_last_actual"),
        F.avg(on(dep, "delay")).alias("departure_delay_mean"),
        F.stddev_samp(on(dep, "delay")).alias("departure_delay_std"),
        F.count_if(arr).alias("arrival_flights"),
        F.count_if(arr & ~F.col("on_time")).alias("arrival_delayed_flights"),
        F.min(on(arr, "actual")).alias("arrival_first_actual"),
        F.max(on(arr, "actual")).alias("arrival_last_actual"),
        F.avg(on(arr, "delay")).alias("arrival_delay_mean"))
    facilities = facility_counts(movements.select("airport_code", "terminal_name", "gate").distinct())
    quartiles = (movements.filter(dep).groupBy("airport_code", "delay").agg(F.count(F.lit(1)).alias("times"))
                 .groupBy("airport_code").agg(F.percentile("delay", 0.25, F.col("times")).alias("departure_delay_q1"),
                                              F.percentile("delay", 0.75, F.col("times")).alias("departure_delay_q3")))
    names = airports_view.select(F.col("airport").alias("airport_code"), "airport_name_en", "latitude", "longitude")
    out = (profile.join(facilities, "airport_code", "left").join(quartiles, "airport_code", "left")
           .join(bird_pivot, "airport_code", "left")
           .join(names, "airport_code", "left")
           .fillna(0, subset=["accident", "incident", "report", "crash"]))
    return out.select(
        "airport_code", "airport_name_en", "latitude", "longitude", "terminals", "gates", "gates_per_terminal",
        "departure_flights", "departure_delayed_flights", "departure_first_actual", "departure_last_actual",
        "departure_delay_mean", "departure_delay_q1", "departure_delay_q3", "departure_delay_std",
        "arrival_flights", "arrival_delayed_flights", "arrival_first_actual", "arrival_last_actual",
        "arrival_delay_mean",
        F.col("accident").cast("bigint").alias("accident"), F.col("incident").cast("bigint").alias("incident"),
        F.col("report").cast("bigint").alias("report"), F.col("crash").cast("bigint").alias("crash"))


def impute_facilities(stats: DataFrame) -> DataFrame:
    """Fill missing facility counts, in order.

    Terminals get the most frequent value over airports (smallest on ties, 0
    when none is known); the gates-per-terminal ratio gets the mean known
    ratio; gates get terminals times that mean.
    """
    fills = stats.agg(
        F.coalesce(F.mode("terminals", True), F.lit(0)).alias("_mode_terminals"),
        F.avg("gates_per_terminal").alias("_mean_ratio"))
    joined = one_row_join(stats, fills)
    terminals = F.coalesce(F.col("terminals").cast("double"), F.col("_mode_terminals").cast("double"))
    ratio = F.coalesce(F.col("gates_per_terminal"), F.col("_mean_ratio"))
    return (joined.withColumn("terminals_imputed", terminals)
            .withColumn("gates_per_terminal_imputed", ratio)
            .withColumn("gates_imputed", F.coalesce(F.col("gates").cast("double"),
                                                    F.col("terminals_imputed") * F.col("_mean_ratio")))
            .drop("_mode_terminals", "_mean_ratio"))


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, F.try_divide(num.cast("double"), den.cast("double")))


def airport_rates(stats: DataFrame) -> DataFrame:
    """Daily flight rates, bird events per flight and delayed share per airport and direction."""
    imputed = impute_facilities(stats)

    def side(direction: str) -> Column:
        p = direction
        days = F.timestamp_diff("DAY", F.col(f"{p}_first_actual"), F.col(f"{p}_last_actual"))
        flights = F.col(f"{p}_flights")
        per_day = _safe_div(flights, days)
        return F.struct(
            F.lit(direction).alias("direction"),
            flights.alias("flights"),
            per_day.alias("flights_per_day"),
            _safe_div(per_day, F.col("gates_imputed")).alias("flights_per_day_per_gate"),
            _safe_div(per_day, F.col("terminals_imputed")).alias("flights_per_day_per_terminal"),
            _safe_div(F.col("accident"), flights).alias("accident_per_flight"),
            _safe_div(F.col("incident"), flights).alias("incident_per_flight"),
            _safe_div(F.col("crash"), flights).alias("crash_per_flight"),
            _safe_div(F.col(f"{p}_delayed_flights"), flights).alias("delayed_share"),
        )
    sides = imputed.select("airport_code", F.inline(F.array(side("departure"), side("arrival"))))
    return sides.filter(F.col("flights") > 0).drop("flights")


FEATURE_COLUMNS = [
    "airport_code", "operating_airline_id", "equipment_aircraft_code", "is_on_time", "day", "delay_minutes",
    "actual_hour", "airport_latitude", "airport_longitude", "nb_flight_per_day", "nb_flight_per_day_per_gate",
    "nb_flight_per_day_per_terminal", "bird_event_accident_per_flight", "bird_event_incident_per_flight",
]


def one_side(delays: DataFrame, side: str = "departure", keep: list[str] | None = None) -> DataFrame:
    """The ``side`` of each flight with side-neutral names."""
    return delays.select(
        *(keep or []),
        F.col(f"{side}_airport_code").alias("airport_code"), "operating_airline_id", "equipment_aircraft_code",
        F.col(f"{side}_on_time").alias("is_on_time"), F.col(f"{side}_weekday").alias("day"),
        F.col(f"{side}_delay").alias("delay_minutes"), F.col(f"{side}_hour").alias("actual_hour"))


def flight_features(delays: DataFrame, rates: DataFrame, airports_view: DataFrame,
                    side: str = "departure", keep: list[str] | None = None) -> DataFrame:
    """Each flight's ``side`` joined with its airport's rates, renamed to side-neutral names."""
    flights = one_side(delays, side, keep)
    side_rates = rates.filter(F.col("direction") == side).select(
        "airport_code",
        F.col("flights_per_day").alias("nb_flight_per_day"),
        F.col("flights_per_day_per_gate").alias("nb_flight_per_day_per_gate"),
        F.col("flights_per_day_per_terminal").alias("nb_flight_per_day_per_terminal"),
        F.col("accident_per_flight").alias("bird_event_accident_per_flight"),
        F.col("incident_per_flight").alias("bird_event_incident_per_flight"))
    position = airports_view.select(F.col("airport").alias("airport_code"),
                                    F.col("latitude").alias("airport_latitude"),
                                    F.col("longitude").alias("airport_longitude"))
    out = (flights.join(position, "airport_code", "left")
           .join(side_rates, "airport_code", "left"))
    return out.select(*(keep or []), *FEATURE_COLUMNS)


def top_airports(stats: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """The ``k`` airports with the highest ``metric`` (NULL last, ties by code), ranked from 1."""
    top = stats.orderBy(F.desc_nulls_last(metric), F.asc("airport_code")).limit(k)
    order = Window.orderBy(F.desc_nulls_last(metric), F.asc("airport_code"))
    return top.select(F.row_number().over(order).alias("rank"), "airport_code", metric)


def first_flights_per_airport(delays: DataFrame, n: int = 2, codes: list[str] | None = None) -> DataFrame:
    """The first ``n`` completed departures of each airport by scheduled time.

    Ties are broken by airline, flight number and the record key, so the
    answer does not depend on partitioning; ``row_number <= n`` is planned
    with a map-side group limit, so the hub's many rows are cut before the
    shuffle.
    """
    rows = delays if not codes else delays.filter(F.col("departure_airport_code").isin(*codes))
    order = Window.partitionBy("departure_airport_code").orderBy(
        "departure_scheduled_datetime", "operating_airline_id", "operating_flight_nb", "record_key")
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select(F.col("departure_airport_code").alias("airport_code"), "rank",
                         "departure_scheduled_datetime", "operating_airline_id", "operating_flight_nb",
                         "arrival_airport_code", "departure_delay", "departure_on_time")
