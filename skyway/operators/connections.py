"""Changing planes: journeys planned from the timetable, and planned changes that delays broke."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyway.operators.routes import clean_requests
from skyway.sources.tables import written

TRIP = ["request_id", "departure_date"]


def timetable(schedules: DataFrame) -> DataFrame:
    """Scheduled flights as ``src, dst, departure, arrival``, each in its airport's local time."""
    def time(key: str) -> Column:
        return F.to_timestamp_ntz(F.col(key), F.lit("yyyyMMddHHmmss"))
    return schedules.select(F.col("departure_airport_code").alias("src"), F.col("arrival_airport_code").alias("dst"),
                            time("departure_date_idx").alias("departure"), time("arrival_date_idx").alias("arrival"))


def next_arrivals(ready: DataFrame, flights: DataFrame) -> DataFrame:
    """For each row of ``ready`` (``src, dst, time``) the earliest ``arrival`` of a flight leaving then or later.

    Both are laid out by time on each route; going back in time, the earliest
    arrival so far is what a traveller ready at that moment can reach.
    """
    columns = [c for c in ready.columns if c not in ("src", "dst", "time")]
    both = ready.withColumn("arrival", F.lit(None).cast("timestamp_ntz")).withColumn("waits", F.lit(True)).unionByName(
        flights.withColumnRenamed("departure", "time").withColumn("waits", F.lit(False)), allowMissingColumns=True)
    later = Window.partitionBy("src", "dst").orderBy(F.desc("time"), "waits").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("arrival", F.min("arrival").over(later)).where("waits and arrival is not null").select(
        "src", "dst", "arrival", *columns)


def earliest_connections(schedules: DataFrame, requests: DataFrame, change_minutes: int = 60) -> DataFrame:
    """The earliest arrival for each request and day of departure, with up to ``max_legs`` flights.

    A journey touches origin and destination only at its ends, and every change
    takes ``change_minutes`` or more at the airport, without upper limit.  The
    search goes leg by leg.  As waiting is free, who reaches an airport earlier
    can take every flight that a later one can; so of all journeys of a request
    and day only the earliest to each airport goes on, and only if no journey
    with fewer legs was there as early.

    Returns ``request_id, departure_date, arrival, legs, route``: the earliest
    local arrival, the fewest flights that reach it, and the airports of one such
    journey.  Requests with equal ends, unknown airports or no journey give no row.
    """
    flights = written(timetable(schedules))
    routes = written(flights.select("src", "dst").distinct())
    reqs = clean_requests(requests).where("origin <> destination and max_legs >= 1")
    max_legs = reqs.agg(F.max("max_legs")).first()[0] or 0
    useful = (F.col("dst") != F.col("origin")) & ((F.col("dst") == F.col("destination")) | (F.col("max_legs") > F.col("legs")))

    def earliest(arrivals: DataFrame) -> DataFrame:
        best = F.min(F.struct("arrival", "route")).alias("best")
        return arrivals.groupBy(*TRIP, "origin", "destination", "max_legs", "dst", "legs").agg(best).select(
            *TRIP, "origin", "destination", "max_legs", F.col("dst").alias("at"), "legs", "best.*")

    first = (reqs.join(flights, F.col("origin") == F.col("src")).withColumn("legs", F.lit(1)).where(useful)
             .withColumn("departure_date", F.to_date("departure")).withColumn("route", F.concat_ws("->", "src", "dst")))
    reached = [written(earliest(first))]
    for leg in range(2, max_legs + 1):
        waiting = (reached[-1].where((F.col("at") != F.col("destination")) & (F.col("max_legs") >= leg)).withColumn("legs", F.lit(leg))
                   .join(routes, F.col("at") == F.col("src")).where(useful)
                   .withColumn("time", F.timestamp_add("MINUTE", F.lit(change_minutes), F.col("arrival")))
                   .select(*TRIP, "origin", "destination", "max_legs", "legs", "src", "dst", "time",
                           F.concat_ws("->", "route", "dst").alias("route")))
        arrived = earliest(next_arrivals(waiting, flights))
        before = (reduce(DataFrame.unionByName, reached).groupBy(*TRIP, "at").agg(F.min("arrival").alias("before")))
        reached.append(written(arrived.join(before, [*TRIP, "at"], "left").where("before is null or arrival < before").drop("before")))
    there = reduce(DataFrame.unionByName, reached).where(F.col("at") == F.col("destination"))
    return (there.groupBy(*TRIP).agg(F.min(F.struct("arrival", "legs", "route")).alias("best"))
            .select(*TRIP, "best.arrival", "best.legs", "best.route"))


def missed_connections(flights: DataFrame, shortest: int = 60, longest: int = 240, needed: int = 30) -> DataFrame:
    """Planned changes between two flights at each airport, and how many failed because of delays.

    A change is planned if the second flight is scheduled to leave ``shortest``
    to ``longest`` minutes after the first arrives and doesn't go back to where
    the first came from.  It is missed if fewer than ``needed`` minutes were left
    in the end.  Flights meet by airport and stretch of time, so that a busy
    airport is spread over many tasks; pairs are counted, never kept.
    """
    def minute(column: str) -> Column:
        return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column)) / 60.0

    width = max(1, longest - shortest)
    arrivals = flights.select(F.col("arrival_airport_code").alias("airport_code"), F.col("departure_airport_code").alias("came_from"),
                              minute("arrival_scheduled_datetime").alias("due"), minute("arrival_actual_datetime").alias("landed"))
    stretches = F.sequence(F.floor((F.col("due") + shortest) / width), F.floor((F.col("due") + longest) / width))
    departures = flights.select(F.col("departure_airport_code").alias("airport_code"), F.col("arrival_airport_code").alias("goes_to"),
                                minute("departure_scheduled_datetime").alias("leaves"), minute("departure_actual_datetime").alias("left"))
    pairs = arrivals.withColumn("stretch", F.explode(stretches)).join(
        departures.withColumn("stretch", F.floor(F.col("leaves") / width)), ["airport_code", "stretch"])
    planned = pairs.where((F.col("leaves") - F.col("due")).between(shortest, longest) & (F.col("goes_to") != F.col("came_from")))
    return (planned.groupBy("airport_code")
            .agg(F.count(F.lit(1)).alias("planned"), F.count_if(F.col("left") - F.col("landed") < needed).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("planned")))
