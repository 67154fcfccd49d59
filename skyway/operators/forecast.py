"""Forecast delays from what is known when a flight is scheduled: airports, airline and time of departure.

The forecast is the mean delay plus one effect for each factor in turn, such as
the hour or the airport.  An effect is the mean of what the factors before it
leave unexplained, drawn towards zero as far as chance could have made it.  So
rare airports and airlines add little, unknown ones nothing, and a factor
without influence falls away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Factors in the order in which they explain delays.
FACTORS = (("hour",), ("departure_airport_code",), ("airline_code",), ("arrival_airport_code",), ("weekday",),
           ("departure_airport_code", "hour"))


def with_local_time(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``departs``, the scheduled departure on the clock of its airport, which past flights have in UTC."""
    zones = airports.select(F.col("airport").alias("departure_airport_code"), "time_zone_id", "utc_offset_minutes")
    utc = F.col("departure_scheduled_datetime")
    local = (F.when(F.col("time_zone_id").isNotNull(), F.convert_timezone(F.lit("UTC"), F.col("time_zone_id"), utc))
             .when(F.col("utc_offset_minutes").isNotNull(), F.timestamp_add("MINUTE", F.col("utc_offset_minutes"), utc)).otherwise(utc))
    return flights.join(zones, "departure_airport_code", "left").withColumn("departs", local).drop("time_zone_id", "utc_offset_minutes")


def with_factors(flights: DataFrame, departs: Column) -> DataFrame:
    """Add ``hour`` and ``weekday`` of the local departure."""
    return flights.withColumns({"hour": F.hour(departs), "weekday": F.weekday(departs)})


def learn_delays(flights: DataFrame, delay: str) -> tuple[float, list[DataFrame]]:
    """Mean of ``delay`` and the effects of each of ``FACTORS``; pass a written table, it is read once for each."""
    mean = flights.agg(F.avg(delay)).first()[0] or 0.0
    effects: list[DataFrame] = []
    for factor in FACTORS:
        left = forecast(flights, mean, effects).withColumn("left", F.col(delay) - F.col("forecast"))
        levels = left.groupBy(*factor).agg(F.count("left").alias("n"), F.avg("left").alias("effect"))
        chance = left.agg(F.var_samp("left")).first()[0] or 0.0
        spread, groups, rows, squares = levels.agg(F.sum(F.col("n") * F.pow("effect", F.lit(2))), F.count("*"), F.sum("n"),
                                                   F.sum(F.pow("n", F.lit(2)))).first()
        free = rows - squares / rows if rows else 0
        real = max(0.0, (spread - (groups - 1) * chance) / free) if free > 0 else 0.0  # variance between the levels beyond chance
        if real > 0:
            effects.append(levels.select(*factor, (F.col("effect") * F.col("n") / (F.col("n") + chance / real)).alias("effect")))
    return mean, effects


def forecast(flights: DataFrame, mean: float, effects: list[DataFrame]) -> DataFrame:
    """Add ``forecast``: the mean plus the effects that are known for a flight."""
    result = flights.withColumn("forecast", F.lit(float(mean)))
    for levels in effects:
        factor = [c for c in levels.columns if c != "effect"]
        result = (result.join(levels, factor, "left").withColumn("forecast", F.col("forecast") + F.coalesce("effect", F.lit(0.0)))
                  .drop("effect"))
    return result
